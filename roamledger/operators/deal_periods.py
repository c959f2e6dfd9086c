"""Deal period and network analysis: overlaps, coverage gaps, expiry, renewals and operator groups.

None of these does an all-pairs comparison of a network pair's deals, so they tolerate heavily skewed pairs.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, count, expr, lit, when

from roamledger.domain import PAIR_COLUMNS
from roamledger.functions.months import MICROS_PER_DAY, MICROS_PER_SECOND
from roamledger.operators.deal_lookup import covered_pairs
from roamledger.operators.graphs import find_roots, find_connected_components
from roamledger.operators.running import compute_running_aggregate
from roamledger.scaling import skew_join
from roamledger.session import checkpointed

# Time grid cell sizes: 2**20 microseconds (about a second), 2**24, and so on, up to beyond any possible period.
_GRID_BITS = range(20, 65, 4)

# Maximum gap between the end of a deal and the start of its renewal.
_RENEWAL_GRACE_MICROS = MICROS_PER_DAY


def find_period_overlaps(deals: DataFrame) -> DataFrame:
    """Find pairs of deals that cover the same network pair at the same time.

    Two periods overlap if one contains the start of the other. This is a binned range join: each period is
    assigned to a grid sized so that it spans at most two cells, and each start probes its own cell in every
    grid. Deals are therefore compared only if their distance is on the order of the earlier deal's duration.
    """

    def cell_sql(timestamp_col: str) -> str:
        return f"shiftright(unix_micros({timestamp_col}), least(grid, 63))"

    pairs = covered_pairs(deals)
    duration_bits = "length(bin(unix_micros(end_period) - unix_micros(start_period)))"
    step = _GRID_BITS.step
    periods = pairs.withColumn(
        "grid",
        expr(
            f"greatest(CAST(ceil({duration_bits} / {step}) AS INT) * {step}, {_GRID_BITS.start})"
        ),
    ).selectExpr(
        "*",
        f"explode(sequence({cell_sql('start_period')}, {cell_sql('end_period')})) AS cell",
    )
    starts = pairs.selectExpr(
        *PAIR_COLUMNS,
        "contract_uuid AS later_uuid",
        "start_period AS later_start",
        "end_period AS later_end",
        f"explode(array({', '.join(map(str, _GRID_BITS))})) AS grid",
    ).withColumn("cell", expr(cell_sql("later_start")))
    return (
        skew_join(starts, periods, [*PAIR_COLUMNS, "grid", "cell"], "inner")
        .filter("later_start <= end_period")
        .filter(
            "start_period < later_start OR start_period = later_start AND contract_uuid < later_uuid"
        )
        .selectExpr(
            "least(contract_uuid, later_uuid) AS contract_a",
            "greatest(contract_uuid, later_uuid) AS contract_b",
            "later_start AS overlap_start",
            "least(end_period, later_end) AS overlap_end",
        )
        .groupBy("contract_a", "contract_b", "overlap_start", "overlap_end")
        .agg(count("*").alias("shared_pairs"))
    )


def _build_period_events(deals: DataFrame) -> DataFrame:
    """Build per-pair events for ``compute_running_aggregate``: deal start as ``instant``, deal end as ``value``."""
    pairs = covered_pairs(deals)
    return pairs.selectExpr(
        *PAIR_COLUMNS,
        "unix_micros(start_period) AS instant",
        "unix_micros(end_period) AS value",
    )


def find_coverage_gaps(deals: DataFrame) -> DataFrame:
    """Find gaps longer than one second between a network pair's deals, during which no deal is active."""
    return (
        compute_running_aggregate(_build_period_events(deals), PAIR_COLUMNS, "max")
        .filter(f"instant - before > {MICROS_PER_SECOND}")
        .selectExpr(
            *PAIR_COLUMNS,
            "timestamp_micros(before) AS gap_start",
            "timestamp_micros(instant) AS gap_end",
        )
    )


def build_expiry_alerts(
    deals: DataFrame, as_of: datetime, notice_period: timedelta
) -> DataFrame:
    """Return each deal's lifecycle stage and expiry risk.

    For active deals ending within ``notice_period``, count the pairs left uncovered one second after expiry.
    """
    start = col("start_period")
    end = col("end_period")
    stage = (
        when(start > as_of, "awaiting_start")
        .when(end < as_of, "finished")
        .otherwise("live")
    )
    is_expiring = (start <= as_of) & end.between(as_of, as_of + notice_period)

    expiry_probes = covered_pairs(deals.filter(is_expiring)).selectExpr(
        "contract_uuid",
        *PAIR_COLUMNS,
        f"unix_micros(end_period) + {MICROS_PER_SECOND} AS instant",
    )
    # A pair is covered at time t if the latest end among the deals started by t is at or after t.
    start_events = _build_period_events(deals.filter(end >= as_of))
    events = start_events.unionByName(
        expiry_probes.drop("contract_uuid"), allowMissingColumns=True
    )
    at_risk_counts = (
        skew_join(
            expiry_probes,
            compute_running_aggregate(events, PAIR_COLUMNS, "max"),
            [*PAIR_COLUMNS, "instant"],
        )
        .groupBy("contract_uuid")
        .agg(expr("count_if(so_far < instant) AS pairs_at_risk"))
    )
    return deals.join(at_risk_counts, "contract_uuid", "left").select(
        "contract_uuid",
        stage.alias("stage"),
        is_expiring.alias("finishing"),
        when(is_expiring, coalesce("pairs_at_risk", lit(0))).alias("pairs_at_risk"),
    )


def _compute_renewal_ranges(deals: DataFrame) -> DataFrame:
    """Rank deals by start within ``parties``; a deal's possible renewals rank from ``place`` + 1 to ``reach``."""
    party_lists = ", ".join(
        f"sort_array(array_distinct(array_compact({name})))"
        for name in ("home_pmns", "visitor_pmns")
    )
    renewal_deadline = f"unix_micros(end_period) + {_RENEWAL_GRACE_MICROS}"
    events = deals.selectExpr(
        "contract_uuid",
        f"unhex(sha2(to_json(array({party_lists})), 256)) AS parties",
        f"stack(2, unix_micros(start_period), 1, {renewal_deadline}, 0) AS (instant, value)",
    )
    return (
        skew_join(
            events,
            compute_running_aggregate(events, ["parties"], "sum"),
            ["parties", "instant"],
        )
        .groupBy("contract_uuid", "parties")
        .agg(F.min("so_far").alias("place"), F.max("so_far").alias("reach"))
    )


def find_predecessors(deals: DataFrame) -> DataFrame:
    """Find each renewal's ``predecessor_uuid``: the latest earlier deal whose renewal range includes its start.

    As in a segment tree, each renewal range is covered by aligned blocks of 1, 2, 4, ... ranks, and only the
    best candidate per block is kept. Each deal then looks up the block containing its rank at every level.
    The cost is O(n log n) even if all deals between the same parties overlap.
    """
    renewal_ranges = checkpointed(_compute_renewal_ranges(deals))
    best_candidates = (
        renewal_ranges.filter("reach > place")
        .selectExpr(
            "*", "explode(sequence(0, length(bin(reach - place)) - 1)) AS level"
        )
        .selectExpr("*", "shiftright(place, level) + 1 AS first_block")
        .selectExpr("*", "shiftright(reach + 1, level) - 1 AS last_block")
        .filter("first_block <= last_block")
        .selectExpr(
            "*", "explode(array_distinct(array(first_block, last_block))) AS block"
        )
        .groupBy("parties", "level", "block")
        .agg(expr("min(struct(-place, contract_uuid)) AS offer"))
    )
    lookup_blocks = renewal_ranges.selectExpr(
        "*", "explode(sequence(0, length(bin(place)) - 1)) AS level"
    ).withColumn("block", expr("shiftright(place, level)"))
    return (
        skew_join(
            lookup_blocks, best_candidates, ["parties", "level", "block"], "inner"
        )
        .groupBy("contract_uuid")
        .agg(F.min("offer")["contract_uuid"].alias("predecessor_uuid"))
    )


def build_renewal_chains(deals: DataFrame) -> DataFrame:
    """Return each deal with its predecessor, the root of its renewal chain and its position in that chain."""
    renewals = checkpointed(find_predecessors(deals))
    roots = find_roots(
        renewals.selectExpr("contract_uuid AS node", "predecessor_uuid AS parent")
    )
    chains = (
        deals.join(renewals, "contract_uuid", "left")
        .join(roots.withColumnRenamed("node", "contract_uuid"), "contract_uuid", "left")
        .selectExpr(
            "contract_uuid",
            "predecessor_uuid",
            "coalesce(root, contract_uuid) AS root_uuid",
            "coalesce(steps, 0) AS renewal_no",
        )
    )
    root_starts = deals.selectExpr(
        "contract_uuid AS root_uuid", "start_period AS partners_since"
    )
    return skew_join(chains, root_starts, ["root_uuid"])


def find_operator_groups(deals: DataFrame) -> DataFrame:
    """Assign each network to its negotiating group: the connected component formed by shared party lists."""
    # Linking each code to the smallest in its list gives the same components as linking all pairs.
    edges = (
        deals.selectExpr("explode(array(home_pmns, visitor_pmns)) AS codes")
        .withColumn("other", array_min("codes"))
        .selectExpr("explode(codes) AS one", "other")
        .filter("one IS NOT NULL")
    )
    membership = (
        edges.selectExpr("one AS node")
        .distinct()
        .join(find_connected_components(edges), "node", "left")
        .selectExpr("node AS pmn", "coalesce(root, node) AS group_pmn")
    )
    return skew_join(
        membership,
        membership.groupBy("group_pmn").agg(count("*").alias("group_size")),
        ["group_pmn"],
    )
