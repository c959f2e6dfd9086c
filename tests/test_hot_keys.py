"""Tests that skew-handling operators return exact results and distribute hot keys across partitions."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, spark_partition_id

from roamledger import Store, scaling
from roamledger.cli import jobs
from roamledger.models import segments
from roamledger.operators import repeats
from roamledger.operators.billable import select_billable_stored_rows
from roamledger.operators.graphs import find_connected_components
from roamledger.operators.medians import weighted_median
from roamledger.operators.rating import (
    find_pricing_gaps,
    rate_lines,
    build_full_rate_sheet,
)
from roamledger.plans import attainment, monthly, reports
from tests.support import builders as make
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    count_shuffled_rows,
    values,
)
from tests.support.expected import expected_rows


@pytest.fixture
def as_if_large(settings):
    """Simulate large data by disabling automatic broadcasts and lowering AQE partition size thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def test_skew_join_splits_hot_key_unlike_plain_join_to_aggregate(spark, as_if_large):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "IF(id % 8 = 0, id, 0) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key", "left"))
    assert "skew=true" in get_final_plan(
        scaling.skew_join(skewed_df, counts_df, ["key"])
    )


def test_rating_distributes_skewed_file_and_pair_across_partitions(spark, as_if_large):
    line_df = make.make_df(spark, "usage_lines", [make.line()])
    lines_df = line_df.withColumn(
        "line_id", explode(expr("sequence(1L, 100000L)"))
    ).repartition(8)
    deals_df = make.make_df(
        spark, "deals", [make.deal(inbound=make.side(iot_rates=[make.tariff("iot")]))]
    )

    by_partition = rate_lines(lines_df, deals_df).groupBy(spark_partition_id())
    partition_stats = by_partition.agg(
        count("service_uuid"), F.sum("line_id")
    ).collect()

    assert sum(row[1] for row in partition_stats) == 100_000
    assert max(row[1] for row in partition_stats) < 30_000


def rows_per_task(df):
    return values(df.groupBy(spark_partition_id()).count(), "count")


def test_large_deal_is_rated_by_equivalent_network_groups_across_partitions(spark):
    home_pmns, visitor_pmns = (
        [f"{prefix}{i:04d}" for i in range(400)] for prefix in "HV"
    )
    party_groups = [
        {"serving_party": home_pmns[i::20], "served_party": visitor_pmns[i::20]}
        for i in range(20)
    ]
    terms = make.side(
        iot_rates=[make.tariff("iot", **parties) for parties in party_groups]
    )
    deals_df = make.make_df(
        spark,
        "deals",
        [make.deal(home_pmns=home_pmns, visitor_pmns=visitor_pmns, inbound=terms)],
    )

    partition_sizes = rows_per_task(build_full_rate_sheet(deals_df))

    assert sum(partition_sizes) == 20 * 20 * 11 and len(partition_sizes) > 3
    voice_gaps_df = find_pricing_gaps(deals_df).filter("service_type = 'voice_mo'")
    assert set(values(voice_gaps_df, "covered_pairs", "pairs_without_tariff")) == {
        (160_000, 152_000)
    }


def test_segmentation_uses_multiple_partitions(spark, sample_tables):
    mix_df = segments.compute_service_mix(
        spark.read.parquet(f"{sample_tables}/usage_lines.parquet"), min_lines=20
    )
    assert len(rows_per_task(segments.segment_pairs(mix_df, 4))) > 3


def test_null_join_keys_are_distributed_across_partitions(spark, as_if_large, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(8_000).selectExpr(
        "STRING(id) AS own", "IF(id = 0, '1', NULL) AS pointer"
    )
    joined_df = scaling.join_on_nullable_key(
        df, df.selectExpr("own AS pointer", "true AS found"), "pointer", "own"
    )
    assert max(rows_per_task(joined_df)) < 2_000 and values(
        joined_df.filter("found"), "own"
    ) == ["0"]


def test_pack_ids_deduplicates_without_losing_ids(spark):
    ids = [-(2**63), -65, -64, -1, *range(640), 2**63 - 1]
    rows = [(row_id, None if row_id % 3 else "third") for row_id in ids]
    duplicated_df = spark.createDataFrame(
        rows + rows[5:6] * 1_000, "id bigint, kind string"
    )

    packed_df = repeats.pack_ids(duplicated_df, "id", ["kind"])

    assert packed_df.count() < 30
    assert values(repeats.unpack_ids(packed_df, "id"), "id", "kind") == rows
    assert packed_df.agg(repeats.count_packed()).first()[0] == len(ids)


def test_broadcasts_only_tables_known_to_be_small(spark, sample_tables, as_if_large):
    def is_broadcast(df):
        return "Broadcast" in get_final_plan(spark.range(10).join(df, "id"))

    small = spark.range(100)
    large = spark.range(1_000_000)
    assert is_broadcast(scaling.broadcast_if_small(small)) and not is_broadcast(
        scaling.broadcast_if_small(large)
    )
    assert is_broadcast(scaling.broadcast_if_few_keys(small)) and not is_broadcast(
        scaling.broadcast_if_few_keys(large)
    )


@pytest.fixture
def as_if_many_keys(as_if_large, monkeypatch):
    """Simulate large key sets by setting the broadcast key limit to zero."""
    monkeypatch.setattr(scaling, "_BROADCAST_KEYS", 0)


def read_in_storage_order(store, table):
    return [
        row
        for folder in store.folders(table)
        for row in pq.read_table(folder).to_pylist()
    ]


@pytest.mark.parametrize("words", [1, 1_000])
def test_split_by_keys_is_exact_regardless_of_filter_saturation(
    spark, as_if_many_keys, monkeypatch, words
):
    monkeypatch.setattr(scaling, "_FILTER_WORDS", words)
    df = spark.createDataFrame(
        [(key,) for key in (None, 0, 1, *range(600))], "key bigint"
    )
    keys_df = spark.createDataFrame(
        [(key,) for key in (None, 0, *range(0, 700, 2))], "key int"
    )

    matched_df, unmatched_df = scaling.split_by_keys(df, keys_df)

    assert values(matched_df, "key") == [None, 0, *range(0, 600, 2)]
    assert values(unmatched_df, "key") == [1, *range(1, 600, 2)]


@pytest.mark.parametrize("most_keys", [0, 1_000])
def test_split_by_keys_computes_keys_once(spark, monkeypatch, most_keys):
    monkeypatch.setattr(scaling, "_BROADCAST_KEYS", most_keys)
    df = spark.createDataFrame([(key,) for key in range(10)], "id bigint")

    matched_df, unmatched_df = scaling.split_by_keys(df, spark.range(4))

    assert "Range" not in get_final_plan(matched_df) + get_final_plan(unmatched_df)
    assert (matched_df.count(), unmatched_df.count()) == (4, 6)


def test_large_merge_keeps_untouched_row_order_and_clusters_upserts_by_pair(
    spark, tmp_path, out_dir, as_if_many_keys
):
    visitors = [f"XVI{i:02d}" for i in range(10)]
    untouched = [make.monthly_row(file_uuid=f"old {i}") for i in range(100)]
    stale = make.monthly_row(file_uuid="new 0", vpmn=visitors[0], volume=1.0)
    lines = [
        make.line(file_uuid=f"new {i}", visitor_pmn_code=visitors[i % 10])
        for i in range(100)
    ]
    deals = [make.deal(visitor_pmns=visitors)]
    data_dir = make.write_tables(
        tmp_path / "data",
        monthly_usage=[stale, *untouched],
        usage_lines=lines,
        deals=deals,
    )

    merged_df = monthly.usage_to_monthly_merge(spark, data_dir, out_dir)

    assert values(merged_df, "merge_action") == ["inserted"] * 99 + ["kept"] * 100 + [
        "updated"
    ]
    written_rows = read_in_storage_order(
        Store(spark, data_dir, out_dir), "monthly_usage"
    )
    old, new = (
        [row for row in written_rows if row["file_uuid"].startswith(prefix)]
        for prefix in ("old", "new")
    )
    assert [row["monthly_uuid"] for row in old] == [
        row["monthly_uuid"] for row in untouched
    ]
    num_range_boundaries = int(spark.conf.get("spark.sql.shuffle.partitions")) - 1
    assert (
        len(new) == 100
        and len(list(groupby(row["vpmn"] for row in new)))
        <= len(visitors) + num_range_boundaries
    )


def test_large_purge_preserves_order_of_remaining_rows_and_links(
    spark, tmp_path, out_dir, as_if_many_keys
):
    rows = [make.monthly_row(file_uuid=f"file {i}") for i in range(100)]
    links = [
        {
            "link_uuid": f"link of {row['file_uuid']}",
            "monthly_uuid": row["monthly_uuid"],
        }
        for row in rows
    ]
    data_dir = make.write_tables(
        tmp_path / "data", monthly_usage=rows, imsi_links=links
    )

    effects_df = monthly.file_purge_cascade(spark, data_dir, out_dir, files=["file 0"])

    assert values(effects_df, "effect") == ["deleted", "monthly_cleared"]
    store = Store(spark, data_dir, out_dir)
    remaining_uuids = [row["monthly_uuid"] for row in rows[1:]]
    assert [
        row["monthly_uuid"] for row in read_in_storage_order(store, "monthly_usage")
    ] == remaining_uuids
    foreign_keys = [
        link["monthly_uuid"] for link in read_in_storage_order(store, "imsi_links")
    ]
    assert (
        list(filter(None, foreign_keys)) == remaining_uuids
        and foreign_keys.count(None) == 1
    )


def make_reverse_line(**overrides):
    return make.line(
        **{"home_pmn_code": make.VISITOR, "visitor_pmn_code": make.HOME} | overrides
    )


def deal_with_return_tariff():
    tariff = make.tariff("iot", serving_party=[make.VISITOR], served_party=[make.HOME])
    return make.deal(outbound=make.side(iot_rates=[tariff]))


def test_billing_does_not_shuffle_lines_without_reverse_deal(
    spark, tmp_path, as_if_large
):
    lines = [
        make_reverse_line(),
        *(make.line(file_uuid=f"file {i}") for i in range(1_000)),
    ]
    data_dir = make.write_tables(
        tmp_path, deals=[deal_with_return_tariff()], usage_lines=lines
    )

    items_df = attainment.settlement_items(spark, data_dir)

    assert count_shuffled_rows(items_df) < 100
    assert items_df.collect() == [("deal", "outbound", "tariff", 0, 10.0, 0.0, 10.0)]


def test_reverse_line_edge_cases_are_billed_correctly_with_saturated_pair_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scaling, "_FILTER_WORDS", 1)
    no_terms_deal = make.deal(
        "wide", home_pmns=[None, *(f"H{i:04d}" for i in range(500))]
    )
    lines = [
        *[make_reverse_line()] * 2,
        make_reverse_line(service_type=None, volume_charged=2.0),
        make_reverse_line(visitor_pmn_code="H0007", volume_charged=3.0),
        make_reverse_line(visitor_pmn_code=None),
        make_reverse_line(file_uuid="late"),
        make_reverse_line(
            file_uuid="late", call_month="202705", called_country_code=None
        ),
        make.line(),
    ]
    data_dir = make.write_tables(
        tmp_path, deals=[deal_with_return_tariff(), no_terms_deal], usage_lines=lines
    )

    traffic_df = attainment.billable_traffic(spark, data_dir)

    assert values(
        traffic_df, "contract_uuid", "service_type", "terms", "billed_volume"
    ) == [
        ("deal", "", "none", 2.0),
        ("deal", "voice_mo", "negotiated", 10.0),
        ("wide", "voice_mo", "none", 3.0),
    ]


def test_billable_traffic_is_empty_without_deals(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path, usage_lines=[make_reverse_line()], monthly_usage=[make.monthly_row()]
    )
    assert attainment.billable_traffic(spark, data_dir).collect() == []


def test_stored_rows_with_unique_keys_are_shuffled_only_for_count_and_terms_join(
    spark, tmp_path, as_if_large
):
    rows = [make.monthly_row(vpmn=f"V{i:04d}") for i in range(1_000)]
    data_dir = make.write_tables(tmp_path, deals=[make.deal()], monthly_usage=rows)

    traffic_df = attainment.billable_traffic(spark, data_dir)

    assert count_shuffled_rows(traffic_df) < 2_100
    assert [
        (row.billed_volume, row.excluded_volume) for row in traffic_df.collect()
    ] == [(10.0, 0.0)] * 1_000


@pytest.mark.parametrize("words", [1, 100_000])
def test_stored_row_edge_cases_are_billed_correctly_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(scaling, "_FILTER_WORDS", words)
    rows = [
        *(make.monthly_row(vpmn=f"V{i // 2:04d}") for i in range(1_000)),
        make.monthly_row(service_type=None, volume=1.0),
        make.monthly_row(service_type=None, volume=2.0, file_uuid="latest"),
        *[make.monthly_row(service_type="copied")] * 2,
        make.monthly_row(service_type="no uuid", monthly_uuid=None),
        make.monthly_row(service_type="no volume", volume=None),
        make.monthly_row(service_type="outdone"),
        make.monthly_row(
            service_type="outdone", file_uuid="latest", contract_uuid=None
        ),
    ]
    registry_df = make.make_df(
        spark,
        "file_registry",
        [{"file_uuid": "latest", "uploaded_at": make.utc_datetime("2025-06-05")}] * 2,
    )

    billed_df = select_billable_stored_rows(
        make.make_df(spark, "monthly_usage", rows), registry_df
    )

    edge_cases_df = billed_df.filter(
        f"vpmn = '{make.VISITOR}' AND contract_uuid = 'deal'"
    )
    assert values(
        edge_cases_df, "service_type", "billed_volume", "excluded_volume"
    ) == [
        (None, 2.0, 1.0),
        ("copied", 20.0, 0.0),
        ("no uuid", 0.0, 10.0),
        ("no volume", None, 0.0),
        ("outdone", 0.0, 10.0),
    ]


def test_weighted_median_is_exact_when_large_groups_require_narrowing(spark):
    rng = random.Random(5)
    groups = {
        "spread": [
            (rng.lognormvariate(0, 3), rng.randint(1, 9)) for _ in range(20_000)
        ],
        "ties": [
            (rng.choice([1.0, 2.0, 2.0, rng.random(), float("inf")]), 1)
            for _ in range(3_001)
        ],
        "one heavy point": [(rng.random(), 1) for _ in range(1_000)] + [(7.0, 5_000)],
        "all equal": [(4.0, 1)] * 500,
        None: [(3.0, 1), (1.0, 1)],
    }
    rows = [
        (group, value, weight)
        for group, points in groups.items()
        for value, weight in points
    ]

    medians_df = weighted_median(
        spark.createDataFrame(rows, "key string, value double, weight long"),
        ["key"],
        128,
    )

    def compute_expected_median(points):
        sorted_values, weights = zip(*sorted(points))
        total = sum(weights)
        return (
            next(
                value
                for value, cumsum in zip(sorted_values, accumulate(weights))
                if 2 * cumsum >= total
            ),
            total,
        )

    actual = {
        key: (value, weight)
        for key, value, weight in values(medians_df, "key", "median", "total_weight")
    }
    assert actual == {
        group: compute_expected_median(points) for group, points in groups.items()
    }


def test_long_random_path_and_star_each_form_one_connected_component(spark):
    path = random.Random(7).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_300)),
        (5_000, 5_000),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1_001, 1_300), 2_000], 1_000
    )
    assert dict(values(components_df, "node", "root")) == expected


@pytest.fixture(scope="module")
def one_busy_pair(spark, tmp_path_factory):
    """Write hundreds of deals for one network pair, with durations from zero seconds to thousands of years."""
    rng, deals = random.Random(11), []
    for i in range(400):
        start = make.utc_datetime("2025-01-01") + timedelta(
            hours=6 * rng.randrange(2_000), microseconds=rng.choice([0, 0, 1])
        )
        duration = timedelta(
            seconds=rng.choice(
                [0, 1, 3_600, 21_599, 21_600, 86_400, 86_400, 9 * 86_400]
            )
        )
        deals.append(
            make.deal(f"deal {i}", start_period=start, end_period=start + duration)
        )
    deals += [
        make.deal("long ago", "1969-12-31", "1970-01-01 12:00"),
        make.deal("finishing", "2025-11-01", "2025-11-20"),
        make.deal("open-ended", "2026-03-01", "9999-12-30"),
    ]
    return make.write_tables(tmp_path_factory.mktemp("busy"), deals=deals)


@pytest.mark.parametrize(
    "name",
    [
        "deal_period_overlaps",
        "deal_coverage_gaps",
        "deal_expiry_alerts",
        "deal_renewal_chains",
    ],
)
def test_period_jobs_match_brute_force_results_for_skewed_pair(
    spark, one_busy_pair, name
):
    assert_same_rows(
        jobs()[name](spark, one_busy_pair), expected_rows(name, one_busy_pair)
    )


def test_wide_to_long_scans_once_without_python_udfs(spark, sample_tables):
    plan = get_final_plan(reports.report_wide_to_long(spark, sample_tables))
    assert plan.count("FileScan parquet [row_id") == 1 and "Python" not in plan


def test_tiered_charges_prunes_deal_schema_to_tariffs(spark, sample_tables, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_final_plan(attainment.tiered_charges(spark, sample_tables))
    assert "iot_rates" in plan and not any(
        field in plan for field in ("outbound", "addendums", "commitments")
    )
