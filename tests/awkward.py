"""A small city dataset of edge cases. All data, including the malformed text, is synthetic.

The city surrounds the origin, so cell indexes change sign, and its boundaries run along grid lines and through
grid corners. The data is skewed: a third of the crimes share one location, one date or one report ID.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.support import square_ring_wkt

COORDINATE_UNIT = 1 / 128

_HOURS = [
    "SD",
    "",
    " 7",
    "7.0",
    "-1",
    "+3",
    "24",
    "7\n",
    "７",
    "0" * 21 + "7",
    "9" * 22,
    "07",
    None,
]
_COORDINATES = [
    "SD",
    "sd",
    "",
    "NaN",
    "Infinity",
    "0,001",
    "1e999",
    "0.001d",
    "0x1p-9",
    "\t0.001",
    None,
]
_COORDINATES += [" 0.001 ", "1e-3", "+.002", "0."]
_TYPE_SUBTYPE_PAIRS = [
    *[("Theft", None)] * 6,
    *[
        ("Theft", "Of a car"),
        ("Robbery", "Of a car"),
        ("Robbery", "Armed"),
        ("Robbery", None),
    ]
    * 2,
    ("theft ", 'Said "no", twice\nand left'),
    ("Daño", ""),
    ("Daño", None),
    ("", None),
    (None, None),
    (None, "Armed"),
    (None, "Only without a type"),
]
_LABELS = ["WEST", " west ", "EAST", "ñandú", "ÑANDÚ", "Nowhere", "", None]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of each raw table, keyed by table name."""
    rng = random.Random(7)
    return {
        "communes": _communes(),
        "neighborhoods": _neighborhoods(),
        "subway_stations": _subway_stations(),
        "police_stations": _police_stations(),
        "school_paths": _school_paths(rng),
        "crimes_v1": [_random_crime_v1(rng) for _ in range(1500)],
        "crimes_v2": [_random_crime_v2(rng) for _ in range(900)],
        "crime_lines": _crime_lines(),
    }


def _communes() -> list[dict]:
    return [
        {
            "commune": 1,
            "multipolygon": f"POLYGON({square_ring_wkt(-COORDINATE_UNIT, -COORDINATE_UNIT, 2 * COORDINATE_UNIT)})",
            "neighborhoods": "a; b",
        },
        {
            "commune": 2,
            "multipolygon": f"POLYGON({square_ring_wkt(40, 40, COORDINATE_UNIT)})",
            "area": 2e6,
        },
        {"commune": 3, "multipolygon": "POLYGON EMPTY"},
        {"commune": 4},
    ]


def _neighborhoods() -> list[dict]:
    u = COORDINATE_UNIT
    rows = [
        (
            "WEST",
            f"POLYGON ({square_ring_wkt(-u, 0, u)}, {square_ring_wkt(-u * 0.75, u / 4, u / 4)})",
            1,
            6e5,
        ),
        ("ENCLAVE", f"polygon( {square_ring_wkt(-u * 0.75, u / 4, u / 4)} )", 1, 0.0),
        (
            "EAST",
            f"MULTIPOLYGON(({square_ring_wkt(0, 0, u)}),\n({square_ring_wkt(3 * u, 0, u / 2)}))",
            1,
            7e5,
        ),
        ("ÑANDÚ", f"POLYGON(({-u} 0, 0 0, 0 0, {u} 0, 0 {-u}, {-u} 0))", None, 5e5),
        ("OVERLAP", f"POLYGON({square_ring_wkt(u / 2, u / 2, u)})", 9, None),
        ("QUIET", f"POLYGON({square_ring_wkt(40, 40, u)})", 2, 4e5),
        ("UNREADABLE", "POLYGON((0 0, 1", 2, 1e5),
        ("SHAPELESS", None, 2, 1e5),
    ]
    return [
        dict(zip(("neighborhood", "multipolygon", "commune", "area"), row))
        for row in rows
    ]


def _subway_stations() -> list[dict]:
    rows = [
        (0.002, 0.002, "Central", "A"),
        (0.0025, 0.002, "Central", "A"),
        (0.002, 0.002, "Central", "B"),
        (0.006, 0.006, "In two neighborhoods", "A"),
        (-0.001, 0.006, None, None),
        (0.001, -0.002, 'The "South", lower', "B"),
        (-0.005, 0.003, "Enclave", "B"),
        (0.0, 0.003, "On a border", "A"),
        (1.0, 1.0, "Outside", "A"),
        (None, 0.002, "Unplaced", "A"),
        (math.nan, 0.002, "Not a number", "A"),
    ]
    return [
        {"id": 2**53 + i, **dict(zip(("lon", "lat", "station", "line"), row))}
        for i, row in enumerate(rows)
    ]


def _police_stations() -> list[dict]:
    rows = [
        ("b", -0.006, 0.006, "WEST"),
        ("B", -0.006, 0.006, "EAST"),
        ("Órgano", 0.011, 0.011, "OVERLAP"),
        ("Undeclared", 0.024, 0.002, None),
        ("Idle", 41.0, -41.0, "QUIET"),
        ("Unplaced", None, 0.0, "WEST"),
        ("Not a number", math.nan, 0.0, "WEST"),
        ("Twice", 0.0, 0.0, "WEST"),
        ("Twice", 0.001, 0.0, "EAST"),
        ("Misspelled", 0.0, 0.0, "west"),
        (None, 200.0, None, "WEST"),
    ]
    remark = 'Closed on "Sundays",\nsee notice'
    return [
        {
            "id": i,
            "observaciones": remark,
            "calle": "",
            **dict(zip(("nombre", "lon", "lat", "barrio"), row)),
        }
        for i, row in enumerate(rows)
    ]


def _school_paths(rng: random.Random) -> list[dict]:
    ring_rows = [
        (
            "ring",
            "EAST",
            0.004 + 0.002 * math.cos(k * 0.7),
            0.004 + 0.002 * math.sin(k * 0.7),
        )
        for k in range(9)
    ]
    random_rows = [
        (
            rng.choice(["P1", "P2", None]),
            rng.choice(["WEST", "OVERLAP", "ÑANDÚ", None]),
            *_random_point(rng),
        )
        for _ in range(25)
    ]
    edge_cases = [("P1", "WEST", -0.002, 0.002)] * 2 + [
        ("P3", "Nowhere", 0.001, 0.001),
        ("P3", "EAST", None, 0.001),
    ]
    rows = [
        {
            "cue": i // 2,
            "school_name": f"School {i}",
            **dict(zip(("path_id", "barrio", "lon", "lat"), row)),
        }
        for i, row in enumerate(ring_rows + random_rows + edge_cases)
    ]
    return [
        *rows,
        rows[12],
        *[{**rows[13], "cue": None}] * 2,
        {**rows[14], "school_name": None, "lon": 5.0},
    ]


def _random_point(rng: random.Random) -> tuple[float, float]:
    return round(rng.uniform(-0.009, 0.014), 6), round(rng.uniform(-0.009, 0.013), 6)


def _random_crime(rng: random.Random, first_year: int, num_years: int) -> dict:
    grid_point = (
        rng.randint(-9, 28) * COORDINATE_UNIT / 8,
        rng.randint(-9, 13) * COORDINATE_UNIT / 8,
    )
    edge_case_point = rng.choice(
        [
            (-0.0, 0.001),
            (0.0, 0.001),
            (0.002, -3e7),
            (181.0, 0.0),
            (math.nan, 0.0),
            (0.0, None),
        ]
    )
    lon, lat = rng.choices(
        [(0.0021, 0.0022), _random_point(rng), grid_point, edge_case_point],
        [33, 44, 20, 3],
    )[0]
    random_date = date(first_year, 1, 1) + timedelta(rng.randrange(365 * num_years))
    edge_case_date = rng.choice(
        [
            None,
            date(2015, 12, 31),
            date(2016, 1, 1),
            date(2021, 12, 31),
            date(2022, 1, 1),
        ]
    )
    skewed_date = date(first_year, 12, 28) + timedelta(
        rng.choice([0, 0, 0, 0, 3, 7, 8])
    )
    crime_type, subtype = rng.choice(_TYPE_SUBTYPE_PAIRS)
    return {
        "fecha": rng.choices([random_date, skewed_date, edge_case_date], [46, 50, 4])[
            0
        ],
        "franja_horaria": (
            rng.choice(_HOURS)
            if rng.random() < 0.1
            else str(min(23, rng.randrange(30)))
        ),
        "tipo_delito": crime_type,
        "subtipo_delito": subtype,
        "barrio": rng.choice(_LABELS),
        "lon": lon,
        "lat": lat,
    }


def _random_crime_v1(rng: random.Random) -> dict:
    return {
        "id": rng.choice([7, 7, None, 2**40, *rng.sample(range(2000), 2)]),
        **_random_crime(rng, 2016, 4),
    }


def _random_crime_v2(rng: random.Random) -> dict:
    row = _random_crime(rng, 2020, 2)
    for axis in ("lon", "lat"):
        row[axis] = (
            rng.choice(_COORDINATES)
            if rng.random() < 0.08 or row[axis] is None
            else repr(row[axis])
        )
    return {
        "id_mapa": rng.choice(["7", "7-B", None, str(rng.randrange(2000))]),
        "anio": rng.choice([2020, 2021, 2021, None]),
        "uso_armas": rng.choice(["SI", "NO", "NO", "si", "SD", None]),
        **row,
    }


def _crime_lines() -> list[dict]:
    files = {
        ("reports_2016_00001.csv", 1): [
            "﻿id,fecha,franja,tipo,subtipo,cantidad,comuna,barrio,lat,lon",
            "7,2016-03-01,5,Theft,,1,1,WEST,0.001,0.002",
            '7,2016-03-02,6,"Theft, petty","",1,1,WEST,1e-3,+.5\r',
            '9001,,SD,"Said ""no""",,,,,,',
            ",2016-03-01,5,Theft,,1,1,WEST,0.001,0.002",
            "007,2016-03-01, 5 ,Theft,,1,1,WEST,0.001,0.002",
            "",
            "id,fecha,franja,tipo,subtipo,cantidad,comuna,barrio,lat,lon",
            "8,2016-02-30,5,Theft,,1,1,WEST,0.001,0.002",
            "8,2016-3-1,5,Theft,,1,1,WEST,0.001,0.002",
            "8,2016-03-01,5,Theft,,1,1,WEST,NaN,0.002",
            '8,2016-03-01,5,Theft,,1,1,WEST,"",0.002',
            "8,2016-03-01,5,Theft,,1,1,WEST,0.001,0.002,",
            '8,2016-03-01,5,Theft,,1,1,WEST,0.001,"0.002',
            '8,2016-03-01,5,"The"ft,,1,1,WEST,0.001,0.002',
            "9223372036854775808,2016-03-01,5,Theft,,1,1,WEST,0.001,0.002",
        ],
        ("reports_2016_00002.csv", 1): [
            "header",
            "9001,2016-04-01,1,Robbery,Armed,1,1,EAST,0.001,0.002",
        ],
        ("reports_2020_00001.csv", 2): [
            "header",
            '"7-B",2020,"enero","lunes",2020-01-06,"3","Theft",,"NO","WEST","1","SD","0,5",',
            "7-C,2020,enero,lunes,2020-01-06,3,Theft,,NO,WEST,1,0.001,0.002,2",
            "7,2020,enero,lunes,2020-01-06,3,Theft,,NO,WEST,1,0.001,0.002,2147483648",
        ],
        ("reports_2021_00001.csv", 3): [
            "header",
            "7,2016-03-01,5,Theft,,1,1,WEST,0.001,0.002",
        ],
    }
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "layout": layout,
            "line_text": text,
        }
        for (file_name, layout), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
