"""Validate approximate results against exact values and evaluate models on holdout data."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from roamledger import Store
from roamledger.models.commitment_risk import build_commitment_examples
from roamledger.models.forecast import forecast_volumes
from roamledger.models.segments import SHARE_COLUMNS
from roamledger.plans import billing, billing_sql, predictions, volumes, volumes_sql
from tests.support import builders as make
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    read_table_rows,
    values,
)
from tests.support.expected import expected_rows


def index_by_key(rows, num_key_columns):
    """Index rows by their first ``num_key_columns`` columns, which must form a unique key."""
    rows_by_key = {tuple(row.values())[:num_key_columns]: row for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def test_approx_distinct_roamers_is_close_to_exact_count(spark, tables):
    estimated = index_by_key(
        collect_rows(volumes.approx_distinct_roamers(spark, tables)), 2
    )
    exact = index_by_key(query_duckdb(tables, volumes_sql.EXACT_DISTINCT_ROAMERS), 2)
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["roamers"] == pytest.approx(
            row["roamers"], rel=0.05, abs=2
        )


def test_large_sketches_ignore_duplicates_and_merge_across_months(
    spark, tmp_path, out_dir
):
    usage_rows = [
        make.monthly_row(f"2025-0{month}-01", monthly_uuid=str(month))
        for month in (1, 2, 3)
    ]
    links = [
        {"monthly_uuid": str(month), "imsi": f"{number:015d}"}
        for month in (1, 2, 3)
        for number in range(month * 10_000, month * 10_000 + 20_000)
    ]
    unique_dir = make.write_tables(
        tmp_path / "once", monthly_usage=usage_rows, imsi_links=links
    )
    dupes_dir = make.write_tables(
        tmp_path / "repeated", monthly_usage=usage_rows, imsi_links=links[::-3] + links
    )

    assert_same_rows(
        volumes.approx_distinct_roamers(spark, unique_dir, out_dir),
        volumes.approx_distinct_roamers(spark, dupes_dir),
    )
    feb_mar_df = volumes.estimate_roamers_between(
        Store(spark, "nowhere", out_dir), date(2025, 2, 1), date(2025, 3, 1)
    )
    assert values(feb_mar_df, "roamers") == [pytest.approx(30_000, rel=0.03)]


def test_price_quantile_rank_error_is_within_one_percent(spark, tables):
    estimated = index_by_key(
        collect_rows(billing.approx_unit_price_quantiles(spark, tables)), 3
    )
    exact = index_by_key(query_duckdb(tables, billing_sql.SORTED_UNIT_PRICES), 3)
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        prices = exact[key]["prices"]
        assert row["line_count"] == len(prices)
        for pct in (10, 50, 90, 99):
            min_rank = max((pct - 1) * len(prices) // 100, 1)
            max_rank = math.ceil((pct + 1) * len(prices) / 100)
            assert prices[min_rank - 1] <= row[f"p{pct}"] <= prices[max_rank - 1]


def test_implied_tariffs_minimize_absolute_error(spark, tables):
    fitted = index_by_key(collect_rows(billing.implied_tariff_fit(spark, tables)), 4)
    groups = index_by_key(query_duckdb(tables, billing_sql.FITTED_LINES), 4)
    assert fitted.keys() == groups.keys()
    for key, row in fitted.items():
        volume, charge = np.array(groups[key]["volumes_and_charges"]).T
        min_error = min(
            np.abs(charge - price * volume).sum() for price in charge / volume
        )
        assert row["line_count"] == len(volume)
        assert (
            row["absolute_error"]
            == pytest.approx(min_error)
            == np.abs(charge - row["unit_price"] * volume).sum()
        )


def test_forecast_beats_naive_baseline_on_holdout_months(spark, sample_tables, out_dir):
    series = defaultdict(dict)
    for row in sorted(
        expected_rows("volume_trends", sample_tables),
        key=lambda row: row["usage_month"],
    ):
        series[row["hpmn"], row["vpmn"], row["service_type"]][row["usage_month"]] = row[
            "volume"
        ]
    histories = {
        key: [
            volume
            for month, volume in volume_by_month.items()
            if month < date(2025, 10, 1) and volume > 0
        ]
        for key, volume_by_month in series.items()
    }

    forecasts = index_by_key(
        collect_rows(predictions.volume_forecast(spark, sample_tables, out_dir)), 4
    )

    eligible_keys = [key for key, history in histories.items() if len(history) >= 12]
    assert forecasts.keys() == {
        (*key, date(2025, month, 1)) for key in eligible_keys for month in (10, 11, 12)
    }
    assert all(
        row["actual_volume"] == pytest.approx(series[key[:3]].get(key[3]))
        for key, row in forecasts.items()
    )
    eval_rows = [
        (row["actual_volume"], row["forecast_volume"], histories[key[:3]][-1])
        for key, row in forecasts.items()
        if (row["actual_volume"] or 0) > 0
    ]
    actual, *preds = np.array(eval_rows).T
    model_error, baseline_error = (
        np.mean(abs(pred - actual) / (pred + actual)) for pred in preds
    )
    assert model_error <= 0.6 * baseline_error
    metrics_df = Store(spark, sample_tables, out_dir).read("volume_forecast_errors")
    assert values(metrics_df, "model_error", "baseline_error") == [
        pytest.approx((model_error, baseline_error))
    ]


def test_forecast_ignores_outliers_credits_and_future_data(spark):
    months = [
        f"{year}-{month:02d}-01" for year in (2024, 2025) for month in range(1, 10)
    ]
    anomalies = {"2025-09-01": 5_000.0, "2024-03-01": -4.0, "2024-04-01": math.nan}
    rows = [make.monthly_row(month, anomalies.get(month, 100.0)) for month in months]
    rows += [
        make.monthly_row("2025-11-01", 9e9),
        *(make.monthly_row(month, math.nan, service_type="") for month in months),
    ]

    forecasts_df = forecast_volumes(
        make.make_df(spark, "monthly_usage", rows), date(2025, 10, 1), 3
    )

    assert values(forecasts_df, "forecast_volume") == pytest.approx(
        [0, 0, 0, 100, 100, 100], rel=0.01
    )


def test_risk_scores_meet_auc_threshold_on_holdout_set(
    spark, large_sample_tables, out_dir
):
    end_dates = {
        deal["contract_uuid"]: deal["end_period"]
        for deal in read_table_rows(large_sample_tables, "deals")
    }
    holdout_labels = {
        (row["contract_uuid"], row["entry_no"]): not row["met"]
        for row in expected_rows("volume_commitment_attainment", large_sample_tables)
        if row["met"] is not None
        and make.utc_datetime("2025-07-01")
        <= end_dates[row["contract_uuid"]]
        <= make.utc_datetime("2026-01-01")
    }

    scores = collect_rows(
        predictions.commitment_miss_risk(spark, large_sample_tables, out_dir)
    )

    assert {
        key: row["missed"] for key, row in index_by_key(scores, 2).items()
    } == holdout_labels
    missed, met = (
        [row["miss_probability"] for row in scores if row["missed"] is label]
        for label in (True, False)
    )
    auc = np.mean(np.sign(np.subtract.outer(missed, met)) + 1) / 2
    assert auc >= 0.85 and 0 <= min(missed + met) <= max(missed + met) <= 1
    metrics_df = Store(spark, large_sample_tables, out_dir).read(
        "commitment_risk_quality"
    )
    assert values(metrics_df, "area_under_roc") == [pytest.approx(auc, abs=0.001)]
    assert_same_rows(
        predictions.commitment_miss_risk(spark, large_sample_tables), scores
    )


def test_risk_features_exclude_usage_after_first_90_days(spark):
    terms = make.side(commitments=[make.volume_commitment("commitment")])
    usage = [("early", "2025-03-31 23:59:59"), ("late", "2025-04-01")]
    deals = [make.deal(name, inbound=terms) for name in ("early", "late", "never")]
    rows = [
        make.monthly_row(day, 500.0, contract_uuid=name, commitment_uuid="commitment")
        for name, day in usage
    ]

    df = build_commitment_examples(
        make.make_df(spark, "deals", deals), make.make_df(spark, "monthly_usage", rows)
    )

    early, late, never = df.orderBy("contract_uuid").collect()
    assert early.features != late.features == never.features
    assert [early.missed, late.missed, never.missed] == [False, False, True]


def test_risk_score_defaults_to_constant_without_training_data(spark, tmp_path):
    deal = make.deal(
        inbound=make.side(commitments=[make.volume_commitment("commitment")])
    )
    data_dir = make.write_tables(tmp_path / "data", deals=[deal])
    assert values(
        predictions.commitment_miss_risk(spark, data_dir), "missed", "miss_probability"
    ) == [(True, 0.5)]


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        distances = ((points[:, None] - rng.choice(points, 4, replace=False)) ** 2).sum(
            axis=2
        )
        for _ in range(20):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segment_clustering_is_near_optimal_and_deterministic(
    spark, tables, out_dir, settings
):
    services_by_pair = defaultdict(list)
    for line in {
        row["line_id"]: row for row in read_table_rows(tables, "usage_lines")
    }.values():
        if f"{line['service_type']}_share" in SHARE_COLUMNS:
            services_by_pair[line["home_pmn_code"], line["visitor_pmn_code"]].append(
                f"{line['service_type']}_share"
            )

    pairs = index_by_key(
        collect_rows(predictions.pair_traffic_segments(spark, tables, out_dir)), 2
    )

    assert {
        key: [row[column] for column in SHARE_COLUMNS] for key, row in pairs.items()
    } == {
        key: [services.count(column) / len(services) for column in SHARE_COLUMNS]
        for key, services in services_by_pair.items()
        if len(services) >= 20 and None not in key
    }
    points = np.array(
        [[row[column] for column in SHARE_COLUMNS] for row in pairs.values()]
    )
    labels = np.array([row["segment"] for row in pairs.values()])
    distances = squared_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1).sum() <= 1.1 * best_kmeans_cost(points)
    centroids_df = Store(spark, tables, out_dir).read("segment_centres")
    assert values(centroids_df, "segment", "pair_count") == [
        (segment, sum(labels == segment)) for segment in range(4)
    ]

    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(predictions.pair_traffic_segments(spark, tables), pairs.values())
