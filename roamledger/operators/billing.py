"""Reconcile and aggregate the inter-network charges reported in usage lines. Currencies are never mixed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    row_number,
)

from roamledger.domain import LINE_PAIR_COLUMNS, SERVICES, TOLERANCE
from roamledger.functions.text import sql_list
from roamledger.functions.units import round_volume
from roamledger.operators.lines import HAS_PAIR, filter_valid_keys
from roamledger.operators.repeats import deduplicate_lines

REPORTING_SIDES = ("home", "visiting")

_TRAFFIC_KEY = (*LINE_PAIR_COLUMNS, "usage_month", "service_type", "currency_code")
_MEASURES = {"volume": "volume_charged", "charge": "charge_excluding_tax"}


def _deduplicate_reported_lines(lines: DataFrame) -> DataFrame:
    reported_lines = filter_valid_keys(
        lines.filter(col("file_type").isin(*REPORTING_SIDES))
    )
    return deduplicate_lines(
        reported_lines, *_TRAFFIC_KEY, "file_type", *_MEASURES.values()
    )


def _reconciliation_aggregates(predicate: str = "true") -> list[Column]:
    """Build aggregates over lines matching ``predicate``: each side's volume and charge, with ``status`` last."""
    sum_exprs = {
        f"{side}_{measure}": f"sum(IF(file_type = '{side}' AND {predicate}, {column}, NULL))"
        for measure, column in _MEASURES.items()
        for side in REPORTING_SIDES
    }
    home_volume, visiting_volume, home_charge, visiting_charge = sum_exprs.values()
    status_sql = f"""CASE
        WHEN coalesce({home_volume}, {visiting_volume}) IS NULL THEN NULL
        WHEN {visiting_volume} IS NULL THEN 'home_only'
        WHEN {home_volume} IS NULL THEN 'visiting_only'
        WHEN abs({home_volume} - {visiting_volume}) >= {TOLERANCE} THEN 'volume_differs'
        WHEN abs({home_charge} - {visiting_charge}) >= {TOLERANCE} THEN 'charge_differs'
        ELSE 'agreed'
    END"""
    return [
        expr(sql).alias(name)
        for name, sql in (sum_exprs | {"status": status_sql}).items()
    ]


def reconcile_sides(lines: DataFrame) -> DataFrame:
    """Compare the volumes and charges that the home and visited networks report for the same traffic."""
    return (
        _deduplicate_reported_lines(lines)
        .groupBy(*_TRAFFIC_KEY)
        .agg(*_reconciliation_aggregates())
    )


def reconcile_added_lines(stored_lines: DataFrame, added_lines: DataFrame) -> DataFrame:
    """Reconcile stored and added lines as in ``reconcile_sides``, adding ``status_before`` and an ``added_lines`` count."""
    lines = (
        _deduplicate_reported_lines(stored_lines)
        .withColumn("added", lit(False))
        .union(_deduplicate_reported_lines(added_lines).withColumn("added", lit(True)))
    )
    return lines.groupBy(*_TRAFFIC_KEY).agg(
        *_reconciliation_aggregates(),
        _reconciliation_aggregates("NOT added")[-1].alias("status_before"),
        count_if("added").alias("added_lines"),
    )


def compute_net_positions(lines: DataFrame) -> DataFrame:
    """Net the mutual claims of each network pair into one payment per month and currency."""
    claims = filter_valid_keys(
        lines.filter("file_type = 'visiting' AND home_pmn_code != visitor_pmn_code")
    )
    return (
        deduplicate_lines(
            claims,
            *LINE_PAIR_COLUMNS,
            "usage_month",
            "currency_code",
            "charge_excluding_tax",
        )
        .groupBy(
            least(*LINE_PAIR_COLUMNS).alias("network_a"),
            greatest(*LINE_PAIR_COLUMNS).alias("network_b"),
            "usage_month",
            "currency_code",
        )
        .agg(
            round_volume(
                expr(
                    "sum(IF(home_pmn_code < visitor_pmn_code, charge_excluding_tax, 0))"
                )
            ).alias("a_owes"),
            round_volume(
                expr(
                    "sum(IF(home_pmn_code > visitor_pmn_code, charge_excluding_tax, 0))"
                )
            ).alias("b_owes"),
        )
        .selectExpr(
            "*",
            "abs(a_owes - b_owes) AS net_amount",
            "CASE WHEN a_owes > b_owes THEN network_a WHEN b_owes > a_owes THEN network_b END AS payer",
        )
    )


def get_top_partners(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` visited networks by charge per home network and currency, with their share of the total."""
    payer_keys = ["home_pmn_code", "currency_code"]
    payable_lines = lines.filter(
        f"file_type = 'home' AND {HAS_PAIR} AND currency_code IS NOT NULL"
    )
    charges = (
        deduplicate_lines(
            payable_lines, *payer_keys, "visitor_pmn_code", "charge_excluding_tax"
        )
        .groupBy(*payer_keys, "visitor_pmn_code")
        .agg(round_volume(F.sum("charge_excluding_tax")).alias("charge"))
    )
    # Compute totals outside the window so Spark can limit each task to its top rows before the shuffle.
    totals = charges.groupBy(*payer_keys).agg(F.sum("charge").alias("total"))
    rank_window = Window.partitionBy(*payer_keys).orderBy(
        desc("charge"), "visitor_pmn_code"
    )
    return (
        charges.withColumn("partner_rank", row_number().over(rank_window))
        .filter(col("partner_rank") <= top_n)
        .join(totals, payer_keys)
        .withColumn(
            "charge_share", expr(f"IF(total < {TOLERANCE}, NULL, charge / total)")
        )
        .select(
            *payer_keys, "partner_rank", "visitor_pmn_code", "charge", "charge_share"
        )
    )


def roll_up_usage(lines: DataFrame) -> DataFrame:
    """Roll up usage per reporting side, currency and service, with subtotals by home country, home network and partner."""
    base_keys = ("file_type", "currency_code", "service_type")
    rollup_keys = ("home_country", *LINE_PAIR_COLUMNS)
    measures = ("volume", "charge_excluding_tax", "charge_including_tax")
    # Pre-aggregate to the finest grain so that only the totals, not the lines, are replicated per grouping set.
    preaggregated = (
        deduplicate_lines(
            lines.withColumnRenamed("volume_charged", "volume"),
            *base_keys,
            *rollup_keys,
            *measures,
        )
        .groupBy(*base_keys, *rollup_keys)
        .agg(
            count("*").alias("line_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    grouping_sets = [
        [*base_keys, *rollup_keys[:level]] for level in range(len(rollup_keys) + 1)
    ]
    return (
        preaggregated.groupingSets(grouping_sets, *base_keys, *rollup_keys)
        .agg(
            (len(rollup_keys) - bit_count(grouping_id())).alias("detail_level"),
            *(F.sum(name).alias(name) for name in ("line_count", *measures)),
        )
        .select(*base_keys, "detail_level", *rollup_keys, "line_count", *measures)
    )


def partner_statements(lines: DataFrame) -> DataFrame:
    """Return the charges each partner owes a visited network per month and currency, pivoted by service."""
    statement_keys = (
        "visitor_pmn_code",
        "home_pmn_code",
        "usage_month",
        "currency_code",
    )
    claims = filter_valid_keys(lines.filter("file_type = 'visiting'"))
    service_charge_exprs = (
        f"sum(IF(service_type = '{service}', charge_excluding_tax, 0)) AS {service}_charge"
        for service in SERVICES
    )
    return (
        deduplicate_lines(
            claims,
            *statement_keys,
            "service_type",
            "charge_excluding_tax",
            "charge_including_tax",
        )
        .groupBy(*statement_keys)
        .agg(
            *map(expr, service_charge_exprs),
            expr(
                f"sum(IF(service_type IN ({sql_list(SERVICES)}), 0, charge_excluding_tax)) AS other_charge"
            ),
            F.sum("charge_including_tax").alias("total_including_tax"),
        )
    )
