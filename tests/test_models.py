"""Test that models beat their baselines on a holdout year, avoid data leakage, and handle edge cases."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from beatgrid.models.blocks import _fit_poisson, predict_hot_cells, proximity_risk_model
from beatgrid.models.forecast import forecast_neighborhood_months
from beatgrid.models.outbreaks import space_time_clusters
from beatgrid.models.reports import predict_crime_type, predict_weapon_use
from beatgrid.models.rhythms import neighborhood_hour_clusters
from tests import plain
from tests.awkward import build_edge_case_tables
from tests.support import (
    query_definitions,
    assert_rows_equal,
    assert_results_equal,
    make_crime_row,
    collect_rows,
    square_ring_wkt,
    write_city,
)


def test_forecast_covers_every_neighborhood_and_month(spark, dataset):
    folder, city = dataset
    query = """SELECT n.neighborhood, m, count(*) FILTER (year(fecha) = 2021), count(*) FILTER (year(fecha) = 2020)
        FROM (SELECT neighborhood, unnest(range(1, 13)) AS m FROM raw_neighborhoods) n
        LEFT JOIN crime_neighborhood_join r ON r.neighborhood = n.neighborhood AND month(fecha) = m GROUP BY ALL"""
    result = forecast_neighborhood_months(spark, city).toArrow()
    assert_rows_equal(
        result.drop_columns("forecast"),
        query_definitions(folder, "crime_neighborhood_join", query),
    )
    assert all(0 <= value < math.inf for value in result["forecast"].to_pylist())


@pytest.mark.parametrize("year", [2019, 2021])
def test_forecast_beats_seasonal_naive_baseline(spark, generated_city, year):
    result = forecast_neighborhood_months(spark, generated_city, year).toPandas()
    assert (result.forecast - result.actual).abs().mean() <= 0.95 * (
        result.previous - result.actual
    ).abs().mean()


def test_hot_cells_flag_top_five_percent_by_risk(spark, dataset):
    folder, city = dataset
    query = """SELECT cell_x, cell_y, count(*) FILTER (year < 2021), count(*) FILTER (year = 2021)
        FROM (SELECT DISTINCT cell_x, cell_y FROM city_blocks)
        LEFT JOIN block_reports USING (cell_x, cell_y) GROUP BY ALL"""
    result = predict_hot_cells(spark, city).toArrow()
    assert_rows_equal(
        result.drop_columns(["risk", "flagged"]),
        query_definitions(folder, "city_blocks, block_reports", query),
    )
    ranked = sorted(collect_rows(result), key=lambda row: (-row[4], row[0], row[1]))
    assert [row[5] for row in ranked] == [
        20 * rank < len(ranked) for rank in range(len(ranked))
    ]
    assert all(math.isfinite(row[4]) for row in ranked)


@pytest.mark.parametrize("year", [2020, 2021])
def test_hot_cells_match_or_beat_historical_count_baseline(spark, generated_city, year):
    result = predict_hot_cells(spark, generated_city, year).toPandas()
    baseline_ranking = result.sort_values(
        ["past_reports", "cell_x", "cell_y"], ascending=[False, True, True]
    )
    assert (
        result.actual[result.flagged].sum()
        >= baseline_ranking.actual[: result.flagged.sum()].sum()
    )


def test_every_holdout_report_gets_a_weapon_probability(spark, dataset):
    folder, city = dataset
    query = """SELECT source_id, fecha, hour, x, y, type,
        CASE uso_armas WHEN 'SI' THEN true WHEN 'NO' THEN false END
        FROM reports WHERE layout = 2 AND year = 2021"""
    result = predict_weapon_use(spark, city).toArrow()
    assert_rows_equal(
        result.drop_columns("probability"), query_definitions(folder, "reports", query)
    )
    assert all(0 <= value <= 1 for value in result["probability"].to_pylist())


def test_weapon_brier_score_beats_base_rate_baseline(spark, generated, generated_city):
    query = "SELECT avg((uso_armas = 'SI')::INT) FROM reports WHERE year < 2021 AND uso_armas IN ('SI', 'NO')"
    [(base_rate,)] = query_definitions(generated, "reports", query)
    result = (
        predict_weapon_use(spark, generated_city).where("armed IS NOT NULL").toPandas()
    )
    assert ((result.probability - result.armed) ** 2).mean() <= 0.85 * (
        (base_rate - result.armed) ** 2
    ).mean()


def test_every_holdout_report_gets_a_type_seen_in_training(spark, dataset):
    folder, city = dataset
    result = predict_crime_type(spark, city).toArrow()
    query = "SELECT layout, source_id, fecha, hour, x, y, type FROM reports WHERE year = 2021"
    expected = query_definitions(folder, "reports", query)
    assert_rows_equal(result.drop_columns("predicted_type"), expected)
    training_types = {
        label
        for (label,) in query_definitions(
            folder,
            "reports",
            "SELECT type FROM reports WHERE year < 2021 AND type NOTNULL",
        )
    }
    rows = collect_rows(result)
    assert {row[7] for row in rows} <= training_types
    assert len({(row[2:6], row[7]) for row in rows}) == len({row[2:6] for row in rows})


def test_crime_type_accuracy_beats_majority_class_baseline(
    spark, generated, generated_city
):
    [(majority_class,)] = query_definitions(
        generated, "reports", "SELECT mode(type) FROM reports WHERE year < 2021"
    )
    result = (
        predict_crime_type(spark, generated_city).where("type IS NOT NULL").toPandas()
    )
    assert (result.predicted_type == result.type).mean() >= (
        result.type == majority_class
    ).mean() + 0.06


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    row = {
        **make_crime_row(0, 0, date(2021, 5, 5)),
        "lon": "0.1",
        "lat": "0.1",
        "uso_armas": "SI",
    }
    folder = write_city(tmp_path, crimes_v2=[row])
    assert collect_rows(
        predict_weapon_use(spark, folder).select("armed", "probability")
    ) == [(True, None)]
    assert collect_rows(
        predict_crime_type(spark, folder).select("type", "predicted_type")
    ) == [("Theft", None)]


@pytest.mark.parametrize(
    ("model", "changes", "affected"),
    [
        (forecast_neighborhood_months, {"lon": "-0.001", "lat": "0.001"}, "actual"),
        (predict_hot_cells, {"lon": "-0.001", "lat": "0.001"}, "actual"),
        (predict_weapon_use, {"uso_armas": "SI"}, "armed"),
        (predict_crime_type, {"tipo_delito": "Arson", "subtipo_delito": "New"}, "type"),
    ],
)
def test_no_data_leakage_from_holdout_year(
    spark, awkward_city, tmp_path, model, changes, affected
):
    tables = build_edge_case_tables()
    for row in tables["crimes_v2"]:
        if row["fecha"] and row["fecha"].year == 2021:
            row.update(changes)
    assert_results_equal(
        model(spark, write_city(tmp_path, **tables)).drop(affected),
        model(spark, awkward_city).drop(affected),
    )


def test_rate_ratios_solve_the_likelihood_equations(spark, dataset):
    folder, city = dataset
    cells = query_definitions(
        folder,
        "grid_hotspot_scores",
        "SELECT cell_x, cell_y, reports FROM grid_hotspot_scores",
    )
    centers = (plain.as_points([cell[:2] for cell in cells]) + 0.5) / 1024
    columns = [np.ones(len(cells))]
    for table, radius in (
        ("subway_stations", 0.001),
        ("police_stations", 0.005),
        ("schools", 0.001),
    ):
        sites = query_definitions(
            folder, table, f"SELECT x, y FROM {table} WHERE x NOTNULL"
        )
        columns.append(plain.in_buffers(centers, plain.as_points(sites), radius))
    design_matrix = np.array(columns).T
    terms, cell_counts, rate_ratios = zip(
        *collect_rows(proximity_risk_model(spark, city))
    )
    assert terms == ("intercept", "subway", "police", "school")
    assert cell_counts == tuple(design_matrix.sum(axis=0))
    if cells:
        fitted = np.exp(design_matrix @ np.log(rate_ratios))
        observed = [cell[2] for cell in cells]
        assert design_matrix.T @ fitted == pytest.approx(
            design_matrix.T @ observed, rel=1e-9
        )
    else:
        assert rate_ratios == (None,) * 4


def test_poisson_fit_returns_none_unless_solution_is_finite_and_unique():
    design_matrix = np.array(
        [(1, *flags) for flags in itertools.product((0, 1), repeat=3)], float
    )
    exposure = np.ones(8)
    assert _fit_poisson(design_matrix[:4], exposure[:4], np.ones(4)) is None
    assert _fit_poisson(design_matrix, exposure, design_matrix[:, 1]) is None
    assert _fit_poisson(design_matrix, exposure, 1 - design_matrix[:, 2]) is None
    assert _fit_poisson(design_matrix, exposure, np.zeros(8)) is None
    opposite_corner_counts = np.array([4.0, 0, 0, 0, 0, 0, 0, 4])
    assert _fit_poisson(
        design_matrix, exposure, opposite_corner_counts
    ) == pytest.approx(np.zeros(4), abs=1e-9)


def test_hour_clusters_assign_each_neighborhood_to_nearest_centroid(spark, dataset):
    folder, city = dataset
    counts = Counter(
        query_definitions(
            folder,
            "crime_neighborhood_join",
            "SELECT neighborhood, hour FROM crime_neighborhood_join",
        )
    )
    result = neighborhood_hour_clusters(spark, city).toPandas()
    assert sorted(result.neighborhood) == sorted({name for name, _ in counts})
    if counts:
        hourly_counts = np.array(
            [[counts[name, hour] for hour in range(24)] for name in result.neighborhood]
        )
        assert (result.reports == hourly_counts.sum(axis=1)).all() and (
            result.peak_hour == hourly_counts.argmax(axis=1)
        ).all()
        assert set(result.cluster) == {1, 2, 3}
        profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
        centroids = np.array(
            [profiles[result.cluster == cluster].mean(axis=0) for cluster in (1, 2, 3)]
        )
        distances = np.sqrt(plain.squared_distances(profiles, centroids))
        assert result.distance.to_numpy() == pytest.approx(
            distances[np.arange(len(hourly_counts)), result.cluster - 1]
        )
        assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1))


def test_identical_hourly_profiles_share_a_cluster(spark, tmp_path):
    neighborhoods = [
        {
            "neighborhood": name,
            "multipolygon": f"POLYGON({square_ring_wkt(i, 0, 0.01)})",
        }
        for i, name in enumerate("abc")
    ]
    crimes = [
        make_crime_row(0.005, 0.005),
        make_crime_row(1.005, 0.005),
        make_crime_row(1.005, 0.005),
        make_crime_row(2.005, 0.005, franja_horaria="3"),
    ]
    result = neighborhood_hour_clusters(
        spark, write_city(tmp_path, neighborhoods=neighborhoods, crimes_v1=crimes)
    )
    clusters = dict(collect_rows(result.select("neighborhood", "cluster")))
    assert clusters["a"] == clusters["b"] and set(clusters.values()) == {1, 2}


def test_scan_detects_injected_outbreak_and_ignores_persistent_hotspot_and_citywide_spike(
    spark, tmp_path
):
    rng = random.Random(3)

    def sample_date():
        in_spike = rng.random() >= 0.8
        return date(2016, 1, 1) + timedelta(
            rng.randrange(900, 907) if in_spike else rng.randrange(2192)
        )

    baseline_rows = [
        make_crime_row(rng.uniform(0, 0.05), rng.uniform(0, 0.05), sample_date())
        for _ in range(4000)
    ]
    hotspot_rows = [make_crime_row(0.04, 0.04, sample_date()) for _ in range(2000)]
    outbreak_rows = [
        make_crime_row(0.0117 + rng.gauss(0, 4e-4), 0.01, date(2019, 3, 4 + i % 10))
        for i in range(40)
    ]
    neighborhoods = [
        {
            "neighborhood": "CITY",
            "multipolygon": f"POLYGON({square_ring_wkt(0, 0, 0.05)})",
        }
    ]
    folder = write_city(
        tmp_path,
        neighborhoods=neighborhoods,
        crimes_v1=baseline_rows + hotspot_rows + outbreak_rows,
    )
    [cluster] = space_time_clusters(spark, folder).collect()
    assert (cluster.neighborhood, cluster.first_date, cluster.last_date) == (
        "CITY",
        date(2019, 3, 4),
        date(2019, 3, 17),
    )
    assert max(abs(cluster.x - 0.0117), abs(cluster.y - 0.01)) < cluster.side / 2
    assert cluster.observed >= 40 > 20 * cluster.expected and cluster.p_value < 1e-6


def test_scan_clusters_have_correct_counts_and_do_not_overlap(spark, dataset):
    folder, city = dataset
    query = "SELECT x, y, fecha FROM reports SEMI JOIN located_points USING (x, y)"
    reports = query_definitions(folder, "reports, located_points", query)
    clusters_per_report = Counter()
    for cluster in space_time_clusters(spark, city).toPandas().itertuples():
        member_indices = [
            i
            for i, (x, y, day) in enumerate(reports)
            if cluster.first_date <= day <= cluster.last_date
            and all(
                -cluster.side / 2 <= offset < cluster.side / 2
                for offset in (x - cluster.x, y - cluster.y)
            )
        ]
        assert (
            cluster.observed == len(member_indices)
            and cluster.relative_risk > 1
            and cluster.p_value < 0.01
        )
        clusters_per_report.update(member_indices)
    assert set(clusters_per_report.values()) <= {1}


def test_scan_detects_large_outbreak_with_moderate_relative_risk(spark, tmp_path):
    weeks = [date(2016, 1, 4) + timedelta(7 * i) for i in range(20)]
    baseline_rows = [
        make_crime_row(0.001 + 0.01 * i, 0.001, day) for i in range(4) for day in weeks
    ] * 300
    neighborhoods = [
        {
            "neighborhood": "CITY",
            "multipolygon": f"POLYGON({square_ring_wkt(0, 0, 0.05)})",
        }
    ]
    folder = write_city(
        tmp_path,
        neighborhoods=neighborhoods,
        crimes_v1=baseline_rows + [make_crime_row(0.001, 0.001, weeks[9])] * 420,
    )
    [cluster] = space_time_clusters(spark, folder).collect()
    assert (cluster.first_date, cluster.observed) == (
        weeks[9],
        720,
    ) and 1.6 < cluster.relative_risk < 1.8


def test_crime_type_model_predicts_all_sixty_balanced_classes(spark, tmp_path):
    days = [date(2016, 1, 1)] * 20 + [date(2021, 1, 1)]
    crimes = [
        make_crime_row(i / 10, 0, day, tipo_delito=f"Type {i}")
        for i in range(60)
        for day in days
    ]
    predictions_df = predict_crime_type(spark, write_city(tmp_path, crimes_v1=crimes))
    assert predictions_df.where("type = predicted_type").count() == 60


def test_forecast_beats_baseline_despite_single_day_spike_in_training_data(
    spark, generated, tmp_path
):
    table_names = ("crimes_v1", "crimes_v2", "neighborhoods")
    tables = {
        name: pq.read_table(f"{generated}/raw_{name}.parquet").to_pylist()
        for name in table_names
    }
    for row in tables["crimes_v1"][::3]:
        row["fecha"] = date(2018, 6, 15)
    result = forecast_neighborhood_months(
        spark, write_city(tmp_path, **tables)
    ).toPandas()
    assert (result.forecast - result.actual).abs().mean() < 0.95 * (
        result.previous - result.actual
    ).abs().mean()
