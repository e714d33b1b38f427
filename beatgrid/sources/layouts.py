"""Source schemas and CSV dialects. Columns are mapped by position, so they are declared in file order."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()


@dataclass(frozen=True)
class Layout:
    """A source's name, schema and CSV dialect.

    `fractional_ids` lists integer columns formatted like `1.0`. With `binary_shapes`, geometries are encoded as
    hex WKB instead of WKT. `record_lines` is the maximum number of lines a record with quoted line breaks may span.
    """

    name: str
    schema: StructType
    separator: str = ","
    line_end: str = "\n"
    date_format: str = "yyyy-MM-dd"
    fractional_ids: tuple[str, ...] = ()
    binary_shapes: bool = False
    record_lines: int = 256

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return self.schema.fieldNames()

    def starting_with(self, *columns: str) -> Layout:
        """Return a copy of the layout with the given columns first and the rest in their original order."""
        column_order = [
            *columns,
            *(name for name in self.columns if name not in columns),
        ]
        return replace(
            self, schema=StructType([self.schema[name] for name in column_order])
        )


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COMMUNES = Layout(
    "raw_communes",
    build_schema(
        multipolygon=TEXT,
        id=BIGINT,
        object_kind=TEXT,
        commune=BIGINT,
        neighborhoods=TEXT,
        perimeter=DOUBLE,
        area=DOUBLE,
    ),
    separator=";",
)

NEIGHBORHOODS = Layout(
    "raw_neighborhoods",
    build_schema(
        multipolygon=TEXT,
        neighborhood=TEXT,
        commune=BIGINT,
        perimeter=DOUBLE,
        area=DOUBLE,
        object_kind=TEXT,
    ),
    separator=";",
)

SUBWAY_STATIONS = Layout(
    "raw_subway_stations",
    build_schema(lon=DOUBLE, lat=DOUBLE, id=BIGINT, station=TEXT, line=TEXT),
    line_end="\r\n",
    fractional_ids=("id",),
)

POLICE_STATIONS = Layout(
    "raw_police_stations",
    build_schema(
        lon=DOUBLE,
        lat=DOUBLE,
        id=BIGINT,
        nombre=TEXT,
        calle=TEXT,
        altura=TEXT,
        calle2=TEXT,
        direccion=TEXT,
        telefonos=TEXT,
        observaciones=TEXT,
        observaciones_2=TEXT,
        barrio=TEXT,
        comuna=TEXT,
        codigo_postal=TEXT,
        codigo_postal_largo=TEXT,
    ),
)

SCHOOL_PATHS = Layout(
    "raw_school_paths",
    build_schema(
        cue=BIGINT,
        school_name=TEXT,
        address=TEXT,
        path_id=TEXT,
        school_scope=TEXT,
        barrio=TEXT,
        comuna=TEXT,
        de=TEXT,
        x=DOUBLE,
        y=DOUBLE,
        lat=DOUBLE,
        lon=DOUBLE,
    ),
)

CRIMES_V1 = Layout(
    "raw_crimes_v1",
    build_schema(
        id=BIGINT,
        fecha=DATE,
        franja_horaria=TEXT,
        tipo_delito=TEXT,
        subtipo_delito=TEXT,
        cantidad_registrada=TEXT,
        comuna=TEXT,
        barrio=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
    ),
)

CRIMES_V2 = Layout(
    "raw_crimes_v2",
    build_schema(
        id_mapa=TEXT,
        anio=INT,
        mes=TEXT,
        dia=TEXT,
        fecha=DATE,
        franja_horaria=TEXT,
        tipo_delito=TEXT,
        subtipo_delito=TEXT,
        uso_armas=TEXT,
        barrio=TEXT,
        comuna=TEXT,
        lat=TEXT,
        lon=TEXT,
        victimas=INT,
    ),
)

CRIME_LINES = Layout(
    "raw_crime_lines",
    build_schema(file_name=TEXT, line_no=BIGINT, layout=INT, line_text=TEXT),
)

# Crime layouts keyed by the value of the `layout` column in reports and deliveries.
CRIME_LAYOUTS = {1: CRIMES_V1, 2: CRIMES_V2}

WAREHOUSE_SOURCES = (
    COMMUNES,
    NEIGHBORHOODS,
    SUBWAY_STATIONS,
    POLICE_STATIONS,
    CRIMES_V1,
    CRIMES_V2,
    SCHOOL_PATHS,
)
