"""Validate submitted deal documents, convert deals between storage and viewer form, and flatten their terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, size, struct, when

from roamledger.domain import ENTRY_LISTS, SIDES
from roamledger.functions.units import quoted_price, quoted_unit
from roamledger.operators.deal_rules import (
    ALL_RULES,
    DESTINATION_LISTS,
    SIDE_SERVICES,
    Check,
    findings,
)
from roamledger.scaling import with_column_evaluated_once, skew_join
from roamledger.session import checkpointed
from roamledger.sources.deal_json import (
    well_formed,
    with_defaults,
    with_schema_errors,
    with_terms,
)
from roamledger.sources.deal_model import SIDE, to_ddl
from roamledger.sources.tables import SCHEMAS

DEAL_COLUMNS = tuple(SCHEMAS["deals"])
NETWORK_LISTS = ("home_pmns", "visitor_pmns")

# Deal terms supplied by a document: every deal column except the contract UUID and the network lists.
TERM_COLUMNS = tuple(
    name for name in DEAL_COLUMNS if name not in ("contract_uuid", *NETWORK_LISTS)
)

# Sort key for a contract's documents, oldest first.
_VERSION = "struct(received_at, document_id)"


def entry_count(kind: str) -> Column:
    """Count a deal's entries of the given kind across all four sides."""
    return expr(
        " + ".join(
            f"coalesce(array_size({side}.{ENTRY_LISTS[kind]}), 0)" for side in SIDES
        )
    )


def get_inbound_entry_ids(deals: DataFrame) -> DataFrame:
    """Return each deal's distinct inbound ``entry_uuid`` values by ``kind``."""
    stack_args = ", ".join(
        f"'{kind}', array_distinct(inbound.{entries_field}.uuid)"
        for kind, entries_field in ENTRY_LISTS.items()
    )
    uuids_by_kind = deals.selectExpr(
        "contract_uuid", f"stack({len(ENTRY_LISTS)}, {stack_args}) AS (kind, uuids)"
    )
    return uuids_by_kind.selectExpr(
        "contract_uuid", "kind", "explode(uuids) AS entry_uuid"
    )


def violations(documents: DataFrame, rules: Check) -> DataFrame:
    """Return one row per violation of ``rules`` in each well-formed document."""
    failing_documents = with_column_evaluated_once(
        with_terms(documents), "found", findings(rules)
    ).filter("size(found) > 0")
    return well_formed(failing_documents).selectExpr("document_id", "inline(found)")


def validate_documents(documents: DataFrame) -> DataFrame:
    """Add each document's terms, its ``rejection`` (malformed, invalid or null) and the ``reasons`` for it."""
    rule_violations = when(size("schema_errors") == 0, findings(ALL_RULES))
    parsed = with_terms(with_schema_errors(documents), "size(schema_errors) = 0")
    checked = with_column_evaluated_once(parsed, "violations", rule_violations)
    reasons_sql = """array_distinct(coalesce(
        transform(violations, found -> named_struct(
            'field_path', found.field_path,
            'reason', found.rule_name,
            'detail', concat_ws(' ', found.kind, found.service, found.destination, found.found_text))),
        transform(schema_errors, error -> named_struct(
            'field_path', error.field_path, 'reason', error.problem, 'detail', ''))))"""
    rejection_sql = "CASE WHEN violations IS NULL THEN 'malformed' WHEN size(violations) > 0 THEN 'invalid' END"
    validated = checked.withColumns(
        {"rejection": expr(rejection_sql), "reasons": expr(reasons_sql)}
    )
    return validated.drop("schema_errors", "violations")


def summarise_rejections(validated: DataFrame) -> DataFrame:
    """For each rejection reason, count the affected documents and those rejected for that reason alone."""
    return (
        validated.selectExpr(
            "document_id", "rejection", "array_distinct(reasons.reason) AS all_reasons"
        )
        .distinct()
        .selectExpr("*", "explode_outer(all_reasons) AS reason")
        .filter("reason IS NOT NULL")
        .groupBy("rejection", "reason")
        .agg(
            count("*").alias("document_count"),
            expr("count_if(size(all_reasons) = 1) AS only_reason_count"),
            F.min("document_id").alias("example_document_id"),
        )
    )


def get_document_statuses(validated: DataFrame) -> DataFrame:
    """Return each distinct document's ``status`` and, for valid documents, its entry counts."""
    count_columns = {
        "iot_rate_count": "iot",
        "commitment_count": "commitment",
        "tap_rate_count": "tap",
    }
    is_valid = col("rejection").isNull()
    documents = checkpointed(
        validated.select(
            *("document_id", "contract_uuid", "received_at", "rejection"),
            *(
                when(is_valid, entry_count(kind)).alias(name)
                for name, kind in count_columns.items()
            ),
        ).distinct()
    )
    latest_versions = (
        documents.filter(is_valid)
        .groupBy("contract_uuid")
        .agg(expr(f"max({_VERSION}) AS newest"))
    )
    status_sql = "coalesce(rejection, IF(document_id = newest.document_id, 'current', 'superseded')) AS status"
    return skew_join(documents, latest_versions, ["contract_uuid"]).selectExpr(
        "document_id", "contract_uuid", status_sql, *count_columns
    )


def get_current_terms(validated: DataFrame) -> DataFrame:
    """Return the terms of each contract's latest valid document, with defaults applied."""
    document = struct("document_id", "org_uuid", "received_at", *TERM_COLUMNS)
    valid_by_contract = validated.filter("rejection IS NULL").groupBy("contract_uuid")
    latest_documents = valid_by_contract.agg(
        max_by(document, expr(_VERSION)).alias("current")
    )
    return with_defaults(latest_documents.select("contract_uuid", "current.*"))


def terms_to_deals(terms: DataFrame, deals: DataFrame) -> DataFrame:
    """Convert current terms to upsert rows for the deals table, with ``document_id`` and ``merge_action``.

    Documents do not specify which networks they cover. An existing contract keeps its network lists; a new one
    derives them from the parties of its inbound tariffs.
    """

    def build_parties_sql(role: str) -> str:
        return f"coalesce(sort_array(array_distinct(flatten(inbound.iot_rates.{role}))), array())"

    return (
        terms.join(
            deals.select("contract_uuid", *NETWORK_LISTS), "contract_uuid", "left"
        )
        .withColumns(
            {
                "merge_action": expr("IF(home_pmns IS NULL, 'inserted', 'updated')"),
                "home_pmns": expr(
                    f"coalesce(home_pmns, {build_parties_sql('serving_party')})"
                ),
                "visitor_pmns": expr(
                    f"coalesce(visitor_pmns, {build_parties_sql('served_party')})"
                ),
            }
        )
        .select(*DEAL_COLUMNS, "document_id", "merge_action")
    )


def _null_side() -> Column:
    return lit(None).cast(to_ddl(SIDE))


def _choose_side(condition: Column, side_if_true: str, side_if_false: str) -> Column:
    return when(condition, col(side_if_true)).otherwise(col(side_if_false))


def to_viewer_form(deals: DataFrame, is_client: Column) -> DataFrame:
    """Convert stored deals to the client's or partner's perspective, where inbound means towards the viewer."""
    inbound = _choose_side(is_client, "partner_to_client", "client_to_partner")
    unilateral_direction = when(inbound.isNull(), "outbound").otherwise("inbound")
    return deals.withColumns(
        {
            "inbound": inbound,
            "outbound": _choose_side(
                is_client, "client_to_partner", "partner_to_client"
            ),
            "client_to_partner": _null_side(),
            "partner_to_client": _null_side(),
            "direction": when(
                col("laterality") == "unilateral", unilateral_direction
            ).otherwise(col("direction")),
        }
    )


def to_storage_form(deals: DataFrame, is_client: Column) -> DataFrame:
    """Convert deals submitted by the client or partner to the neutral storage form. Reversed by ``to_viewer_form``."""
    return deals.withColumns(
        {
            "client_to_partner": _choose_side(is_client, "outbound", "inbound"),
            "partner_to_client": _choose_side(is_client, "inbound", "outbound"),
            "inbound": _null_side(),
            "outbound": _null_side(),
            "direction": lit(None).cast("string"),
        }
    )


def _explode_sides(deals: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}" for name in SIDES)
    sides = deals.selectExpr(
        "contract_uuid", f"stack({len(SIDES)}, {stack_args}) AS (side_name, side)"
    )
    return sides.filter("side IS NOT NULL")


def get_service_destinations(deals: DataFrame) -> DataFrame:
    """Return the destinations for each deal side, entry kind and service, in entry order."""
    stack_args = ", ".join(
        f"'{kind}', {destinations}" for kind, destinations in DESTINATION_LISTS.items()
    )
    return (
        _explode_sides(deals)
        .selectExpr("*", f"explode({SIDE_SERVICES}) AS service")
        .selectExpr(
            "*",
            f"stack({len(DESTINATION_LISTS)}, {stack_args}) AS (kind, destinations)",
        )
        .filter("size(destinations) > 0")
        .select("contract_uuid", "side_name", "kind", "service", "destinations")
    )


def rate_card(deals: DataFrame) -> DataFrame:
    """Flatten deals to one row per price, quoted per minute, message or MB, with its currency and tax flag."""

    def build_prices_sql(
        kind: str,
        entries_field: str,
        items_sql: str,
        service: str = "entry.service",
        prefix: str = "",
    ) -> str:
        terms_sql = ", ".join(
            f"'{field}', item.{prefix}{field}"
            for field in ("rate", "rate_unit", "rate_type")
        )
        price_sql = f"""named_struct('kind', '{kind}', 'entry_no', entry_no, 'item_no', item_no,
            'service', {service}, 'destination', entry.destination, 'terms', named_struct({terms_sql}))"""
        entry_prices_sql = f"transform({items_sql}, (item, item_no) -> {price_sql})"
        return f"flatten(transform(side.{entries_field}, (entry, entry_no) -> {entry_prices_sql}))"

    price_exprs = (
        build_prices_sql("tier", "iot_rates", "entry.tiers"),
        build_prices_sql(
            "balanced",
            "iot_rates",
            "IF(entry.model_type = 'balanced', array(entry), array())",
            prefix="balanced_",
        ),
        build_prices_sql(
            "commitment", "commitments", "entry.service_rates", service="item.service"
        ),
        build_prices_sql("tap", "tap_rates", "array(entry)"),
    )
    return (
        _explode_sides(deals)
        .selectExpr(
            "contract_uuid",
            "side_name",
            *(
                f"side.{field}"
                for field in (
                    "currency_code",
                    "tax",
                    "tap_rate_currency_code",
                    "tap_rate_tax",
                )
            ),
            f"concat({', '.join(price_exprs)}) AS prices",
        )
        .selectExpr("*", "inline_outer(prices)")
        .filter("kind IS NOT NULL")
        .select(
            *(
                "contract_uuid",
                "side_name",
                "kind",
                "entry_no",
                "item_no",
                "service",
                "destination",
            ),
            quoted_price(col("terms")).alias("effective_rate"),
            quoted_unit(col("terms.rate_type")).alias("per_unit"),
            expr(
                "IF(kind = 'tap', tap_rate_currency_code, currency_code) AS currency_code"
            ),
            expr("IF(kind = 'tap', coalesce(tap_rate_tax, tax), tax) AS tax"),
        )
    )
