"""Test results that SQL cannot express against brute-force references or their guaranteed properties."""

from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest

from beatgrid.jobs.maps import boundary_wkb_exchange
from beatgrid.jobs.marts import approx_distinct_locations
from beatgrid.plans.paths import path_union_outline
from beatgrid.plans.police import (
    approx_police_coverage,
    approx_police_distance_quantiles,
)
from beatgrid.plans.quality import approx_repeat_locations
from beatgrid.plans.siting import (
    neighborhood_median_centers,
    new_police_posts,
    police_site_relocation,
)
from tests import plain
from tests.support import (
    query_definitions,
    assert_rows_equal,
    run_sql_definition,
    collect_rows,
)


def load_city_points(folder):
    return plain.as_points(
        query_definitions(
            folder,
            "reports, located_points",
            "SELECT x, y FROM reports SEMI JOIN located_points USING (x, y)",
        )
    )


def load_police_stations(folder):
    rows = query_definitions(
        folder,
        "police_stations",
        "SELECT name, x, y FROM police_stations WHERE x IS NOT NULL ORDER BY name",
    )
    return [row[0] for row in rows], plain.as_points([row[1:] for row in rows])


def load_outlines(folder):
    query = """SELECT neighborhood, CASE WHEN square_degrees IS NOT NULL THEN multipolygon END
        FROM raw_neighborhoods LEFT JOIN shape_sizes ON layer = 'neighborhood' AND name = neighborhood"""
    return {
        name: plain.parse_wkt(wkt) if wkt else []
        for name, wkt in query_definitions(folder, "shape_sizes", query)
    }


def group_rows(rows, num_keys):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_keys]].append(row[num_keys:])
    return groups


def points_by_neighborhood(folder):
    return group_rows(
        collect_rows(
            run_sql_definition(folder, "crime_neighborhood_join").select(
                ["neighborhood", "x", "y"]
            )
        ),
        1,
    )


def test_relocation_matches_ten_kmeans_iterations(spark, dataset):
    folder, city = dataset
    points, (names, initial_sites) = load_city_points(folder), load_police_stations(
        folder
    )
    sites = initial_sites.copy()
    assignments = np.array([])
    for _ in range(10 if names else 0):
        assignments = plain.squared_distances(points, sites).argmin(axis=1)
        for site in np.unique(assignments):
            sites[site] = points[assignments == site].mean(axis=0)
    actual = {
        name: rest for name, *rest in collect_rows(police_site_relocation(spark, city))
    }
    assert sorted(actual) == names
    for i, name in enumerate(names):
        assert actual[name] == pytest.approx(
            [
                *sites[i],
                math.dist(sites[i], initial_sites[i]),
                (assignments == i).sum(),
            ],
            abs=1e-10,
        )


def test_new_posts_match_greedy_max_coverage(spark, dataset):
    folder, city = dataset
    demand = load_city_points(folder)
    demand = demand[~plain.in_buffers(demand, load_police_stations(folder)[1], 0.005)]
    cells = np.unique(np.floor(demand * 256).astype(int), axis=0)
    coverage = np.array(
        [plain.in_buffers(demand, [(cell + 0.5) / 256], 0.005) for cell in cells]
    )
    uncovered = np.ones(len(demand), bool)
    expected = []
    while uncovered.any() and len(expected) < 10:
        gains = (coverage & uncovered).sum(axis=1)
        uncovered &= ~coverage[gains.argmax()]
        expected.append(
            (
                len(expected) + 1,
                *cells[gains.argmax()].tolist(),
                int(gains.max()),
                int(uncovered.sum()),
            )
        )
    assert_rows_equal(new_police_posts(spark, city), expected)


def test_median_centers_are_within_tolerance_of_optimum(spark, dataset):
    folder, city = dataset
    groups = points_by_neighborhood(folder)
    actual = collect_rows(neighborhood_median_centers(spark, city))
    assert sorted(row[:2] for row in actual) == sorted(
        (*key, len(points)) for key, points in groups.items()
    )
    for name, _, x, y, mean_distance in actual:
        points = np.array(groups[name,])
        assert mean_distance == pytest.approx(
            np.hypot(*(points - (x, y)).T).mean(), rel=1e-9
        )
        median = points.mean(axis=0)
        for _ in range(500):
            median = np.average(
                points,
                axis=0,
                weights=1 / np.maximum(np.hypot(*(points - median).T), 1e-15),
            )
        assert mean_distance <= 1.001 * np.hypot(*(points - median).T).mean()


def test_outlines_match_buffer_union_boundary(spark, dataset):
    folder, city = dataset
    query = "SELECT path_id, neighborhood, x, y FROM schools WHERE linked AND x NOTNULL"
    schools = group_rows(query_definitions(folder, "schools", query), 2)
    areas = {
        row[:2]: row[3]
        for row in collect_rows(run_sql_definition(folder, "path_union_area"))
    }
    actual = collect_rows(path_union_outline(spark, city))
    assert Counter(row[:2] for row in actual) == Counter(list(areas))
    for *zone, outline, num_polygons, num_holes, perimeter in actual:
        polygons = plain.parse_wkt(outline)
        rings = [ring for polygon in polygons for ring in polygon]
        assert (num_polygons, num_holes) == (len(polygons), len(rings) - len(polygons))
        assert all(
            ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
            for ring in rings
        )
        area = sum(
            plain.ring_area(shell) - sum(map(plain.ring_area, holes))
            for shell, *holes in polygons
        )
        assert area * 1e10 == pytest.approx(areas[tuple(zone)], rel=1e-9)
        starts, ends = np.split(np.array(plain.polygon_edges(polygons)), 2, axis=1)
        assert perimeter == pytest.approx(np.hypot(*(ends - starts).T).sum(), rel=1e-9)
        boundary_points = np.concatenate([starts, (starts + ends) / 2])
        depths = np.max(
            [
                plain.buffer_depth(boundary_points, center, 0.001)
                for center in schools[tuple(zone)]
            ],
            axis=0,
        )
        assert np.abs(depths).max() < 1e-11


def test_exported_boundaries_are_standard_wkb(spark, dataset):
    folder, city = dataset
    expected = []
    for name, polygons in load_outlines(folder).items():
        rings = [ring for polygon in polygons for ring in polygon]
        wkb = bytes.fromhex("0106000000") + struct.pack("<I", len(polygons))
        for polygon in polygons:
            wkb += bytes.fromhex("0103000000") + struct.pack("<I", len(polygon))
            wkb += b"".join(
                struct.pack("<I", len(ring)) + np.array(ring, "<f8").tobytes()
                for ring in polygon
            )
        wkb_hex = wkb.hex().upper() if polygons else None
        expected.append(
            (name, wkb_hex, len(polygons), len(rings), sum(map(len, rings)))
        )
    assert_rows_equal(boundary_wkb_exchange(spark, city), expected)


def test_distance_quantiles_are_within_rank_error_bound(spark, dataset):
    folder, city = dataset
    query = "SELECT neighborhood, year(fecha), distance FROM nearest_police_station"
    groups = group_rows(query_definitions(folder, "nearest_police_station", query), 2)
    actual = collect_rows(approx_police_distance_quantiles(spark, city))
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for neighborhood, year, group_size, *estimates in actual:
        distances = np.ravel(groups[neighborhood, year])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in distances
            assert (distances < estimate).sum() <= (quantile + 0.005) * group_size + 1
            assert (distances <= estimate).sum() >= (quantile - 0.005) * group_size - 1


def test_distinct_location_counts_are_within_five_percent(spark, dataset):
    folder, city = dataset
    query = """SELECT neighborhood, year(fecha) AS year, count(*), count(DISTINCT (x, y))
        FROM crime_neighborhood_join GROUP BY GROUPING SETS ((neighborhood, year), (neighborhood), (year))"""
    exact_counts = {
        row[:3]: row[3]
        for row in query_definitions(folder, "crime_neighborhood_join", query)
    }
    actual = collect_rows(approx_distinct_locations(spark, city))
    assert len(actual) == len(exact_counts)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_repeat_locations_include_all_heavy_hitters_and_exclude_rare_points(
    spark, dataset
):
    folder, city = dataset
    counts = Counter(query_definitions(folder, "reports", "SELECT x, y FROM reports"))
    actual = collect_rows(approx_repeat_locations(spark, city))
    assert len({row[:2] for row in actual}) == len(actual)
    assert {
        point for point, count in counts.items() if count >= 0.001 * counts.total()
    } <= {row[:2] for row in actual}
    for x, y, estimate, total in actual:
        assert total == counts.total()
        assert counts[x, y] >= 0.0005 * total >= abs(estimate - counts[x, y])


def test_police_coverage_is_within_tolerance(spark, dataset):
    folder, city = dataset
    stations = load_police_stations(folder)[1]
    shapes = load_outlines(folder)
    reports = points_by_neighborhood(folder)
    actual = collect_rows(approx_police_coverage(spark, city))
    assert sorted(row[0] for row in actual) == sorted(
        name for name, polygons in shapes.items() if polygons
    )
    lattice = np.modf(
        np.arange(1, 60_001)[:, None] * [0.7548776662466927, 0.5698402909980532]
    )[0]
    for name, coverage_ratio, num_reports, num_covered in actual:
        vertices = np.array(plain.polygon_edges(shapes[name]))[:, :2]
        samples = vertices.min(axis=0) + lattice * np.ptp(vertices, axis=0)
        samples = samples[plain.in_shape(shapes[name], samples)]
        assert coverage_ratio == pytest.approx(
            plain.in_buffers(samples, stations, 0.005).mean(), abs=0.005
        )
        points = plain.as_points(reports[name,])
        assert (num_reports, num_covered) == (
            len(points),
            plain.in_buffers(points, stations, 0.005).sum(),
        )
