"""Rate traffic by matching it to its deal's tariff, commitment and default tariff.

A network pair has only eleven traffic kinds (combinations of service and destination class). The first
matching entries are precomputed per contract, pair and kind into a lookup table, the *rate sheet*, which
is then equi-joined to the lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct

from roamledger.domain import (
    CLASSED_SERVICES,
    DESTINATION_CLASSES,
    ENTRY_LISTS,
    LINE_PAIR_COLUMNS,
    SERVICES,
)
from roamledger.operators.deal_book import get_inbound_entry_ids
from roamledger.operators.deal_lookup import (
    FILE_PAIR_KEY,
    PAIR_MONTH_KEY,
    find_deals_in_force,
    get_file_pairs,
)
from roamledger.operators.lines import HAS_PAIR, validate_lines, with_month
from roamledger.operators.repeats import deduplicate_lines, pack_ids, unpack_ids
from roamledger.scaling import broadcast_if_bounded, dealt_out, skew_join
from roamledger.session import save_with_metrics

TRAFFIC_KIND = ("service_type", "destination_class")
RATE_IDS = ("service_uuid", "commitment_uuid", "service_rate_uuid", "tap_uuid")

_TRAFFIC_KINDS = tuple(
    f"named_struct('service_type', '{service}', 'destination_class', {destination})"
    for service in SERVICES
    for destination in (
        [f"'{name}'" for name in DESTINATION_CLASSES]
        if service in CLASSED_SERVICES
        else ["NULL"]
    )
)


def _rate_candidates_sql(entries_column: str, rates_sql: str) -> str:
    """Build SQL that lists one candidate per rate of each entry matching the row's network pair, in list order."""
    return f"""flatten(transform(
        filter({entries_column}, entry ->
            array_contains(entry.serving_party, home_pmn_code)
            AND array_contains(entry.served_party, visitor_pmn_code)),
        entry -> transform({rates_sql}, rate -> named_struct(
            'uuid', entry.uuid,
            'rate_uuid', rate.uuid,
            'service', rate.service,
            'destination', entry.destination))))"""


def _first_match_sql(candidates_column: str) -> str:
    """Build SQL for the first candidate matching the row's traffic kind. VoLTE falls back to the first data rate."""
    return f"""coalesce(
        get(filter({candidates_column}, offer ->
            offer.service = service_type
            AND (destination_class IS NULL OR offer.destination IN (destination_class, 'all'))), 0),
        IF(service_type = 'volte', get(filter({candidates_column}, offer -> offer.service = 'data'), 0), NULL))"""


def _select_entry_lists(deals: DataFrame) -> DataFrame:
    # Hint a sort-merge join: Spark greatly underestimates the size of nested arrays and might broadcast all deals.
    return deals.selectExpr(
        "contract_uuid", *(f"inbound.{name}" for name in ENTRY_LISTS.values())
    ).hint("merge")


def build_rate_sheet(
    pairs_with_entries: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Resolve the rate IDs for each traffic kind, given distinct contracts and pairs with their deal's entry lists.

    The first match in list order is used, regardless of specificity. ``iot_service``, ``commitment_service``
    and ``tap_service`` are the services of the matched entries.
    """
    key = ("contract_uuid", *LINE_PAIR_COLUMNS, *passthrough_columns)
    return (
        pairs_with_entries.selectExpr(
            *key,
            f"{_rate_candidates_sql('iot_rates', 'array(entry)')} AS iot",
            f"{_rate_candidates_sql('commitments', 'entry.service_rates')} AS commitment",
            f"{_rate_candidates_sql('tap_rates', 'array(entry)')} AS tap",
        )
        .selectExpr("*", f"inline(array({', '.join(_TRAFFIC_KINDS)}))")
        .selectExpr(
            *key,
            *TRAFFIC_KIND,
            *(f"{_first_match_sql(kind)} AS {kind}" for kind in ENTRY_LISTS),
        )
        .selectExpr(
            *key,
            *TRAFFIC_KIND,
            "iot.uuid AS service_uuid",
            "commitment.uuid AS commitment_uuid",
            "commitment.rate_uuid AS service_rate_uuid",
            "tap.uuid AS tap_uuid",
            *(f"{kind}.service AS {kind}_service" for kind in ENTRY_LISTS),
        )
    )


def rate(
    traffic: DataFrame,
    file_pairs: DataFrame,
    deals: DataFrame,
    max_pairs: int | None = None,
) -> DataFrame:
    """Add ``contract_uuid`` and the rate sheet columns to ``traffic``, with nulls where there is no match.

    ``traffic`` may be lines or any aggregate of them that retains the file, pair, service and destination
    class. ``file_pairs`` is the output of ``get_file_pairs`` for all lines, including quarantined ones.
    ``max_pairs`` is an optional upper bound on its row count; if small, the lookup tables are broadcast to
    avoid shuffling the traffic.
    """
    deals_in_force = find_deals_in_force(file_pairs, deals, most_rows=max_pairs)
    contracts = skew_join(
        file_pairs, broadcast_if_bounded(deals_in_force, max_pairs), PAIR_MONTH_KEY
    )
    traffic_with_contract = skew_join(
        traffic,
        broadcast_if_bounded(
            contracts.select(*FILE_PAIR_KEY, "contract_uuid"), max_pairs
        ),
        FILE_PAIR_KEY,
    )
    contract_pairs = deals_in_force.select(
        "contract_uuid", *LINE_PAIR_COLUMNS
    ).distinct()
    rate_sheet = build_rate_sheet(
        contract_pairs.join(_select_entry_lists(deals), "contract_uuid")
    )
    max_sheet_rows = None if max_pairs is None else max_pairs * len(_TRAFFIC_KINDS)
    return skew_join(
        traffic_with_contract,
        broadcast_if_bounded(rate_sheet, max_sheet_rows),
        ["contract_uuid", *LINE_PAIR_COLUMNS, *TRAFFIC_KIND],
    )


def reverse_deal_direction(deals: DataFrame) -> DataFrame:
    """Swap the home and visitor networks and the inbound and outbound sides, so deals apply to return traffic."""
    column_swaps = {
        "home_pmns": "visitor_pmns",
        "visitor_pmns": "home_pmns",
        "inbound": "outbound",
        "outbound": "inbound",
    }
    return deals.withColumns(
        {target: col(source) for target, source in column_swaps.items()}
    )


def rate_lines(lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the contract, destination class and rate IDs for each distinct valid line that has a deal."""
    group_columns = [*FILE_PAIR_KEY, *TRAFFIC_KIND, "usage_month", "reason"]
    packed, row_count = save_with_metrics(
        pack_ids(validate_lines(lines.filter(HAS_PAIR)), "line_id", group_columns)
    )
    rated = rate(
        packed.filter("reason IS NULL"), get_file_pairs(packed), deals, row_count
    ).filter("contract_uuid IS NOT NULL")
    return unpack_ids(rated, "line_id").select(
        "line_id", "contract_uuid", "destination_class", *RATE_IDS
    )


def rate_totals(
    lines: DataFrame,
    deals: DataFrame,
    condition: str,
    *group_columns: str,
    **sum_columns: str,
) -> DataFrame:
    """Aggregate the lines matching ``condition``, then rate the totals as in ``rate_lines``.

    Returns one row per file, pair, traffic kind and ``group_columns``, with ``line_count`` and a sum for each
    item in ``sum_columns``, which maps output names to input columns.
    """
    key = (*FILE_PAIR_KEY, *TRAFFIC_KIND, *group_columns)
    totals = (
        deduplicate_lines(
            validate_lines(lines.filter(condition)).filter("reason IS NULL"),
            *key,
            *sum_columns.values(),
        )
        .groupBy(*key)
        .agg(
            count("*").alias("line_count"),
            *(F.sum(column).alias(name) for name, column in sum_columns.items()),
        )
    )
    return rate(totals, get_file_pairs(with_month(lines)), deals).filter(
        "contract_uuid IS NOT NULL"
    )


def summarize_volte_fallbacks(lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Summarize VoLTE traffic by contract, entry kind and the service of the matched entry."""
    matches_sql = ", ".join(
        f"'{kind}', coalesce({kind}_service, 'none')" for kind in ENTRY_LISTS
    )
    return (
        rate_totals(lines, deals, "service_type = 'volte'", volume="volume_charged")
        .selectExpr(
            "*", f"stack({len(ENTRY_LISTS)}, {matches_sql}) AS (kind, matched_by)"
        )
        .groupBy("contract_uuid", "kind", "matched_by")
        .agg(F.sum("line_count").alias("line_count"), F.sum("volume").alias("volume"))
    )


def _group_equivalent_codes(
    deals: DataFrame, codes_column: str, party_field: str
) -> DataFrame:
    """Return a representative ``code`` and a count for each group of equivalent network codes in a deal.

    Codes listed in the ``party_field`` of the same entries are equivalent because they are rated identically.
    """
    parties_sql = ", ".join(
        f"inbound.{name}.{party_field}" for name in ENTRY_LISTS.values()
    )
    return (
        deals.selectExpr(
            "contract_uuid",
            f"concat({parties_sql}) AS parties",
            f"explode(array_distinct({codes_column})) AS code",
        )
        .filter("code IS NOT NULL")
        .groupBy(
            "contract_uuid",
            expr(
                "transform(parties, party -> array_contains(party, code)) AS listed_in"
            ),
        )
        .agg(F.min("code").alias("code"), count("*").alias("codes"))
    )


def build_full_rate_sheet(deals: DataFrame) -> DataFrame:
    """Build the rate sheet for all covered network pairs. ``pairs`` counts the equivalent pairs each row represents.

    A deal's home codes are repartitioned across all tasks before being paired with its visitor codes.
    """
    inbound_deals = deals.filter("inbound IS NOT NULL")
    home_codes = _group_equivalent_codes(inbound_deals, "home_pmns", "serving_party")
    visitors_by_contract = _group_equivalent_codes(
        inbound_deals, "visitor_pmns", "served_party"
    ).groupBy("contract_uuid")
    pairs = (
        home_codes.join(
            visitors_by_contract.agg(
                collect_list(struct("code", "codes")).alias("visitors")
            ),
            "contract_uuid",
        )
        .join(_select_entry_lists(inbound_deals), "contract_uuid")
        .transform(dealt_out, "contract_uuid", "code")
        .selectExpr("*", "explode(visitors) AS visitor")
        .selectExpr(
            "*",
            "code AS home_pmn_code",
            "visitor.code AS visitor_pmn_code",
            "codes * visitor.codes AS pairs",
        )
    )
    return build_rate_sheet(pairs, "pairs")


def find_pricing_gaps(deals: DataFrame) -> DataFrame:
    """Count covered pairs with no tariff, and those that also lack a default tariff, per deal and traffic kind."""
    return (
        build_full_rate_sheet(deals)
        .groupBy("contract_uuid", *TRAFFIC_KIND)
        .agg(
            F.sum("pairs").alias("covered_pairs"),
            expr("sum(IF(service_uuid IS NULL, pairs, 0)) AS pairs_without_tariff"),
            expr(
                "sum(IF(service_uuid IS NULL AND tap_uuid IS NULL, pairs, 0)) AS pairs_without_price"
            ),
        )
        .filter("pairs_without_tariff > 0")
    )


def find_unreachable_entries(deals: DataFrame) -> DataFrame:
    """Return the UUIDs of inbound entries that rating never selects for any covered pair and traffic kind."""
    matches_sql = "stack(3, 'iot', service_uuid, 'commitment', commitment_uuid, 'tap', tap_uuid) AS (kind, entry_uuid)"
    reachable_entries = (
        build_full_rate_sheet(deals).selectExpr("contract_uuid", matches_sql).distinct()
    )
    return get_inbound_entry_ids(deals).join(
        reachable_entries, reachable_entries.columns, "left_anti"
    )
