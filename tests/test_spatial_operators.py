"""Test spatial operators against brute-force results on degenerate and dense inputs."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from beatgrid.frames import create_small_dataframe
from beatgrid.functions.buffers import buffer_area_m2
from beatgrid.functions.geometry import shape_area
from beatgrid.functions.wkt import shape_from_wkt
from beatgrid.operators.clusters import (
    cluster_adjacent_cells,
    cluster_nearby_points,
    connected_components,
)
from beatgrid.operators.containment import ZoneIndex, grid_cover
from beatgrid.operators.coverage import compute_area_coverage
from beatgrid.operators.dissolve import union_area, union_shape
from beatgrid.operators.frequent import find_frequent_points
from beatgrid.operators.nearest import NearestIndex
from beatgrid.operators.neighbors import filter_with_neighbor
from beatgrid.operators.proximity import BufferIndex, BufferUnionIndex, CoverageIndex
from beatgrid.operators.siting import geometric_medians
from tests import plain
from tests.support import assert_rows_equal, collect_rows, square_ring_wkt

POINT_SCHEMA = "id bigint, x double, y double"


def create_points_df(spark, points, id_column="id"):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(points)]
    return create_small_dataframe(spark, rows, POINT_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def create_zones_df(spark, wkt_by_zone):
    wkt_df = create_small_dataframe(
        spark, list(wkt_by_zone.items()), "zone string, text string"
    )
    return wkt_df.selectExpr("zone", f"{shape_from_wkt('text')} AS shape")


def assert_zone_join_matches_expected(spark, wkt_by_zone, points):
    shapes = {zone: plain.parse_wkt(wkt) for zone, wkt in wkt_by_zone.items()}
    pairs = itertools.product(range(len(points)), shapes)
    expected = [
        (i, zone)
        for i, zone in pairs
        if plain.contains_exactly(shapes[zone], *points[i])
    ]
    for scale in (256, 2048):
        joined_df = ZoneIndex(create_zones_df(spark, wkt_by_zone), "zone", scale).join(
            create_points_df(spark, points)
        )
        assert_rows_equal(joined_df.select("id", "zone"), expected)


def get_cluster_members(clustered_df, member_column):
    return sorted(
        sorted(row[1])
        for row in clustered_df.groupBy("cluster")
        .agg({member_column: "collect_list"})
        .collect()
    )


@pytest.mark.parametrize("seed", range(3))
def test_containment_is_exact_for_self_intersecting_rings(spark, seed):
    """Vertices and points share a lattice, so rings intersect and overlap, and many points lie on a boundary."""
    rng, step = random.Random(seed), 1 / 4096

    def make_random_ring():
        vertex_count = rng.randint(3, 9)
        vertices = [
            f"{rng.randint(-6, 6) * 2 * step} {rng.randint(-6, 6) * 2 * step}"
            for _ in range(vertex_count)
        ]
        return f"({', '.join([*vertices, vertices[0]])})"

    wkt_by_zone = {
        f"zone {i}": f"POLYGON({', '.join(make_random_ring() for _ in range(1 + i % 3))})"
        for i in range(12)
    }
    points = [
        (i * step, j * step) for i, j in itertools.product(range(-13, 14), repeat=2)
    ]
    assert_zone_join_matches_expected(spark, wkt_by_zone, points)


@pytest.mark.parametrize("seed", range(3))
def test_containment_is_exact_for_simple_polygons_with_horizontal_edges_and_sharp_vertices(
    spark, seed
):
    rng, step = random.Random(seed), 1 / 8192

    def make_monotone_ring():
        x_coords = sorted(rng.choices(range(-10, 11), k=14))
        upper = [(x, rng.randint(1, 5) * 2) for x in sorted(set(x_coords))]
        lower = [
            (x, rng.randint(-4, 0) * 2) for x in sorted(set(x_coords), reverse=True)
        ]
        return ", ".join(
            f"{2 * x * step} {y * step}" for x, y in upper + lower + upper[:1]
        )

    wkt_by_zone = {f"zone {i}": f"POLYGON(({make_monotone_ring()}))" for i in range(8)}
    points = [
        (i * step, j * step)
        for i, j in itertools.product(range(-21, 22), range(-9, 12))
    ]
    assert_zone_join_matches_expected(spark, wkt_by_zone, points)


def test_zone_index_handles_very_large_and_small_zones_together(spark):
    wkt_by_zone = {
        "block": f"POLYGON({square_ring_wkt(0, 0, 0.01)})",
        "vast": "POLYGON((0.005 0, 3e7 0, 0.005 3e7, 0.005 0))",
    }
    index = ZoneIndex(create_zones_df(spark, wkt_by_zone), "zone")
    points_df = create_points_df(
        spark, [(0.001, 0.001), (0.006, 0.001), (1e7, 1e7), (-1, 0), (1e300, -1e300)]
    )
    joined_df = index.join(points_df, keep_outside=True).select("id", "zone")
    assert_rows_equal(
        joined_df,
        [(0, "block"), (1, "block"), (1, "vast"), (2, "vast"), (3, None), (4, None)],
    )
    assert_rows_equal(index.inside(points_df).select("id"), [(0,), (1,), (2,)])


def test_grid_cover_of_grid_aligned_square_includes_adjacent_cells(spark):
    cover_df = grid_cover(
        create_zones_df(
            spark, {"a": f"POLYGON({square_ring_wkt(-1, -1, 3)})", "none": None}
        ),
        "zone",
        1,
    )
    assert_rows_equal(
        cover_df,
        [
            ("a", i, j, (i, j) == (0, 0))
            for i, j in itertools.product(range(-2, 3), repeat=2)
        ],
    )


def test_buffers_are_32_gons_and_not_circles(spark):
    rng = np.random.default_rng(1)
    center = np.array([-27.5, -33.4])
    angles = rng.uniform(0, math.tau, 3000)
    radii = rng.uniform(0.00099, 0.001001, 3000)
    points = center + radii[:, None] * np.array([np.cos(angles), np.sin(angles)]).T
    inside_mask = plain.in_buffers(points, [center], 0.001)
    assert (radii[~inside_mask] < 0.001).sum() > 500
    sites_df = create_small_dataframe(
        spark,
        [("a", *center), ("a", *center), ("b", None, None)],
        "site string, x double, y double",
    )
    points_df = create_points_df(spark, points)
    inside_ids = np.flatnonzero(inside_mask).tolist()
    assert_rows_equal(
        BufferIndex(sites_df, 0.001).join(points_df).select("id", "site"),
        [(i, "a") for i in inside_ids] * 2,
    )
    assert_rows_equal(
        BufferUnionIndex(sites_df, ["site"], 0.001)
        .join(points_df)
        .select("id", "sites"),
        [(i, 2) for i in inside_ids],
    )
    assert_rows_equal(
        CoverageIndex(sites_df, 0.001).flag(points_df, "near").select("id", "near"),
        enumerate(inside_mask.tolist()),
    )


@pytest.mark.parametrize(
    "layout", ["single", "line", "lattice", "clumps", "ring", "thousands"]
)
def test_nearest_site_matches_brute_force(spark, layout):
    rng = np.random.default_rng(2)
    sites = {
        "single": np.array([[3.0, 4.0]] * 2),
        "line": np.array([[i, 2.0] for i in range(9)]),
        "lattice": rng.permutation(
            np.array(list(itertools.product(range(0, 12, 2), repeat=2)), float)
        ),
        "clumps": np.concatenate(
            [rng.normal(5, 0.01, (400, 2)), rng.uniform(0, 10, (700, 2)), [[500, -900]]]
        ),
        "ring": np.array(make_circle_points(200, 4)) + (5.001, 5.002),
        "thousands": rng.uniform(0, 10, (7000, 2)),
    }[layout]
    tie_points = np.array(list(itertools.product(range(-3, 15), repeat=2)), float)
    distant_points = rng.normal(0, 1, (300, 2)) * 10.0 ** rng.integers(1, 6, (300, 2))
    points = np.concatenate([tie_points, distant_points, rng.normal(5, 0.02, (300, 2))])
    squared_distances = plain.squared_distances(points, sites)
    nearest_df = (
        NearestIndex(create_points_df(spark, sites, "site"))
        .join(create_points_df(spark, points))
        .select("id", "site", "distance")
    )
    assert_rows_equal(
        nearest_df,
        zip(
            range(len(points)),
            squared_distances.argmin(axis=1).tolist(),
            np.sqrt(squared_distances.min(axis=1)).tolist(),
        ),
    )


def test_nearest_index_keeps_candidate_lists_small_for_distant_cities(spark):
    rng = np.random.default_rng(5)
    city_centers = rng.uniform(-50, 50, (6, 1, 2))
    sites, points = (
        (city_centers + rng.normal(0, 0.02, (6, size, 2))).reshape(-1, 2)
        for size in (500, 200)
    )
    index = NearestIndex(create_points_df(spark, sites, "site"))
    nearest_site_ids = plain.squared_distances(points, sites).argmin(axis=1).tolist()
    assert_rows_equal(
        index.join(create_points_df(spark, points)).select("id", "site"),
        enumerate(nearest_site_ids),
    )
    assert (
        index._with_lists(create_points_df(spark, points))
        .selectExpr("max(size(_sites))")
        .first()[0]
        <= 64
    )


def make_circle_points(count, radius):
    return [
        (
            radius * math.cos(math.tau * k / count),
            radius * math.sin(math.tau * k / count),
        )
        for k in range(count)
    ]


def test_buffer_union_has_expected_polygons_and_holes(spark):
    edge_direction = (math.cos(math.pi / 32), math.sin(math.pi / 32))
    cases = {
        "repeated": ([(0, 0)] * 3, 1, 0),
        "almost repeated": ([(0, 0), (1e-11, 0), (0, 3e-10)], 1, 0),
        "apart": ([(0, 0), (3, 0)], 2, 0),
        "overlapping": ([(0, 0), (1.5, 0)], 1, 0),
        "with sides on one line": (
            [(0, 0), (0.1 * edge_direction[0], 0.1 * edge_direction[1])],
            1,
            0,
        ),
        "touching in a point": ([(0, 0), (2, 0)], 2, 0),
        "touching around a gap": ([(0, 0), (2, 0), (0, 2), (2, 2)], 4, 0),
        "ring": (make_circle_points(12, 3), 1, 1),
        "ring closed in a point": (
            [(0, 0), (2, 0), (-0.5, 1.8), (2.5, 1.8), (0.2, 3.4), (1.8, 3.4)],
            1,
            1,
        ),
        "ring within a ring": (
            make_circle_points(12, 3) + make_circle_points(30, 7) + [(0, 0)],
            3,
            2,
        ),
    }
    rows = [
        (name, -27.5 + x / 1000, -33.4 + y / 1000)
        for name, (centers, *_) in cases.items()
        for x, y in centers
    ]
    sites_df = create_small_dataframe(spark, rows, "name string, x double, y double")
    shapes_df = union_shape(sites_df, ["name"], 0.001)
    counts_df = shapes_df.selectExpr(
        "name", "size(shape)", "size(flatten(shape)) - size(shape)"
    )
    assert_rows_equal(
        counts_df,
        [
            (name, polygon_count, hole_count)
            for name, (_, polygon_count, hole_count) in cases.items()
        ],
    )
    areas = dict(
        collect_rows(union_area(sites_df, ["name"], 0.001).select("name", "area_m2"))
    )
    assert dict(
        collect_rows(shapes_df.selectExpr("name", f"{shape_area('shape')} * 1e10"))
    ) == pytest.approx(areas, rel=1e-8)
    assert areas["repeated"] == buffer_area_m2(0.001) == pytest.approx(31214.45152)
    assert areas["touching around a gap"] == pytest.approx(
        4 * areas["repeated"], rel=1e-9
    )


def test_union_area_of_dense_cluster_matches_sampled_estimate(spark):
    centers = np.random.default_rng(3).normal(0, 0.0004, (3000, 2))
    sites_df = create_points_df(spark, centers).selectExpr("1 AS crowd", "x", "y")
    [(_, site_count, area)] = collect_rows(union_area(sites_df, ["crowd"], 0.001))
    samples = (
        np.modf(
            np.arange(1, 100_001)[:, None] * [0.7548776662466927, 0.5698402909980532]
        )[0]
        - 0.5
    ) * 0.006
    outer_centers = centers[np.argsort(-np.hypot(*centers.T))[:100]]
    covered_mask = plain.in_buffers(samples, outer_centers, 0.001) | (
        np.hypot(*samples.T) < 0.001
    )
    assert site_count == 3000 and area == pytest.approx(
        covered_mask.mean() * 0.006**2 * 1e10, rel=0.002
    )


def test_neighbor_filter_is_exact_for_dense_clusters_near_distance_threshold(spark):
    rng = np.random.default_rng(4)
    query_points = rng.normal(0, 2e-5, (2500, 2))
    candidates = rng.normal(0, 2e-5, (2500, 2)) + (0.00076, 0.00076)
    expected_ids = np.flatnonzero(
        np.sqrt(plain.squared_distances(query_points, candidates).min(axis=1)) < 0.001
    )
    assert 100 < len(expected_ids) < 2400
    matched_df = filter_with_neighbor(
        create_points_df(spark, query_points),
        create_points_df(spark, candidates).drop("id"),
        [],
        0.001,
    )
    assert_rows_equal(matched_df.select("id"), [(i,) for i in expected_ids.tolist()])


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    edges = [(i, i + 1) for i in range(1999)] + [(2000, i) for i in range(2001, 2999)]
    nodes_df = spark.range(3000).selectExpr("id", "id AS node")
    clustered_df = connected_components(
        nodes_df,
        create_small_dataframe(spark, edges, "a bigint, b bigint").repartition(8),
    )
    assert get_cluster_members(clustered_df, "id") == [
        list(range(2000)),
        list(range(2000, 2999)),
        [2999],
    ]


def test_clusters_diagonally_adjacent_cells(spark):
    cells = [(0, -1, -1), (1, 0, 0), (2, 1, -1), (3, 3, -1), (4, 3, 0)]
    clustered_df = cluster_adjacent_cells(
        create_small_dataframe(spark, cells, "id int, cell_x bigint, cell_y bigint")
    )
    assert get_cluster_members(clustered_df, "id") == [[0, 1, 2], [3, 4]]


def test_clusters_points_only_below_distance_threshold(spark):
    points = [
        (0, 0),
        (0, 0),
        (1.9, 0),
        (3.2, 1.4),
        (10, 0),
        (12, 0),
        (1e17, 0),
        (2e17, 0),
    ]
    assert get_cluster_members(
        cluster_nearby_points(create_points_df(spark, points), 2.0), "id"
    ) == [[0, 1, 2, 3], [4], [5], [6], [7]]


def test_geometric_medians_of_degenerate_groups(spark):
    groups = {
        "one point": ([(0.1, 0.7)] * 3, 0.0),
        "majority": ([(5.0, 5.0)] * 3 + [(6.0, 5.0), (5.0, 7.0)], 3 / 5),
        "even pair": ([(0.0, 0.0), (2.0, 0.0)], 1.0),
        "narrow majority": ([(0.0, 0.0)] * 501 + [(0.0, 1.0)] * 499, 0.499),
        "far outlier": ([(1.0, 1.0)] * 999 + [(1.0, 1e6 + 1)], 1000.0),
        "square": ([(0.0, 0.0), (0.0, 2.0), (2.0, 0.0), (2.0, 2.0)], math.sqrt(2)),
    }
    rows = [(name, *point) for name, (points, _) in groups.items() for point in points]
    rows += [
        ("neighboring doubles", 1 + i * math.ulp(1), 1 + j * math.ulp(1))
        for i, j in ((0, 0), (0, 1), (1, 0))
    ]
    medians_df = geometric_medians(
        create_small_dataframe(spark, rows, "name string, x double, y double"), "name"
    )
    medians_by_name = {row.name: row for row in medians_df.collect()}
    assert (medians_by_name["one point"].x, medians_by_name["one point"].y) == (
        0.1,
        0.7,
    )
    for name, (_, min_mean_distance) in groups.items():
        assert (
            min_mean_distance * (1 - 1e-12)
            <= medians_by_name[name].mean_distance
            <= min_mean_distance * 1.001
        )


def test_area_coverage_of_slivers_and_distant_multipolygon_parts(spark):
    wkt_by_zone = {
        "flat sliver": "POLYGON((0 0, 0.02 0, 0.02 1e-9, 0 1e-9, 0 0))",
        "upright sliver": "POLYGON((0 0, 1e-9 0, 1e-9 0.01, 0 0.01, 0 0))",
        "islands": f"MULTIPOLYGON(({square_ring_wkt(0, 0, 0.0001)}), ({square_ring_wkt(30, 40, 0.0002)}))",
        "around": f"POLYGON({square_ring_wkt(-0.01, -0.01, 0.02)})",
        "wild vertex": "POLYGON((0 0, 0.005 0, 0.005 0.005, 5800000 3400000, 0.005 0.005, 0 0.005, 0 0))",
        "no area": "POLYGON((0 0, 1 1, 0 0))",
    }
    coverage_df = compute_area_coverage(
        create_zones_df(spark, wkt_by_zone),
        "zone",
        create_points_df(spark, [(0, 0)] * 2),
        0.005,
    )
    expected = {
        "flat sliver": 0.25,
        "upright sliver": 0.5,
        "islands": 0.2,
        "around": buffer_area_m2(0.005) / 4e6,
    }
    expected["wild vertex"] = buffer_area_m2(0.005) / 1e6
    assert dict(collect_rows(coverage_df)) == pytest.approx(expected, abs=1e-6)


def test_finds_frequent_points_in_high_cardinality_input(spark):
    points_df = spark.range(900_000, numPartitions=2).selectExpr(
        "double(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 ELSE id END) AS x",
        "0D AS y",
    )
    frequent_by_x = {
        row.x: row for row in find_frequent_points(points_df, 0.001).collect()
    }
    assert set(frequent_by_x) == {-1, -2} and frequent_by_x[-1].total == 900_000
    assert (
        300_000 - 225 <= frequent_by_x[-1].estimate <= 300_000
        and 1500 - 225 <= frequent_by_x[-2].estimate <= 1500
    )
