"""Jobs that validate submitted deal documents and merge the valid ones into the deals table.

The reports validate duplicate documents as well and deduplicate the findings afterwards. This is cheaper than
shuffling the full text of every document to deduplicate the input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from roamledger.domain import STORAGE_SIDES
from roamledger.operators import deal_book, deal_rules, offers, volumes
from roamledger.operators.deal_book import (
    DEAL_COLUMNS,
    NETWORK_LISTS,
    TERM_COLUMNS,
    entry_count,
)
from roamledger.scaling import spread
from roamledger.session import ALLOW_DUPLICATE_KEYS_CONF, checkpointed
from roamledger.sources.deal_json import well_formed, with_schema_errors, with_terms
from roamledger.sources.store import Store, Transaction
from roamledger.sources.tables import SCHEMAS


def _read_documents(store: Store, distinct: bool = False) -> DataFrame:
    """Read the submitted documents, setting the required config in case ``build_session`` was not used."""
    store.spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    documents = store.read("deal_documents")
    return spread(documents.distinct() if distinct else documents)


def _find_violations(store: Store, rules: deal_rules.Check, *columns: str) -> DataFrame:
    return (
        deal_book.violations(_read_documents(store), rules)
        .selectExpr("document_id", *columns)
        .distinct()
    )


def _validate_and_quarantine(store: Store, transaction: Transaction) -> DataFrame:
    """Validate in a single pass, quarantine rejected documents with their raw JSON, and return all documents."""
    json_if_rejected = expr("IF(rejection IS NULL, NULL, deal_json)")
    validated = checkpointed(
        deal_book.validate_documents(_read_documents(store)).withColumn(
            "deal_json", json_if_rejected
        )
    )
    rejected = validated.filter("rejection IS NOT NULL").select(
        *SCHEMAS["deal_documents"], "rejection", "reasons"
    )
    transaction.replace("quarantined_documents", rejected.distinct())
    return validated


def deal_schema_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report missing fields and type mismatches in the submitted documents, by field path."""
    validated = with_schema_errors(_read_documents(Store(spark, data_dir, out_dir)))
    return validated.selectExpr("document_id", "inline(schema_errors)").distinct()


def deal_party_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report malformed network codes and empty party lists in the submitted deals."""
    store = Store(spark, data_dir, out_dir)
    return _find_violations(
        store, deal_rules.PARTY_RULES, "field_path", "rule_name", "found_text AS pmn"
    )


def deal_tier_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report invalid tier thresholds and volume commitments in the submitted deals."""
    return _find_violations(
        Store(spark, data_dir, out_dir),
        deal_rules.TIER_RULES,
        "field_path",
        "rule_name",
    )


def deal_destination_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report services that have conflicting destination entries or a commitment without a tariff."""
    store = Store(spark, data_dir, out_dir)
    return _find_violations(
        store, deal_rules.DESTINATION_RULES, "side_name", "service", "kind", "rule_name"
    )


def deal_term_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report invalid periods, addendums, default-tariff currencies and side combinations in the submitted deals."""
    return _find_violations(
        Store(spark, data_dir, out_dir),
        deal_rules.TERM_RULES,
        "field_path",
        "rule_name",
    )


def deal_balanced_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report balanced tariffs that appear in a unilateral deal or differ between the two directions."""
    store = Store(spark, data_dir, out_dir)
    return _find_violations(
        store, deal_rules.BALANCED_RULES, "service", "destination", "rule_name"
    )


def deal_rejection_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rejected documents by reason across all rules, to show the most common causes of rejection."""
    return deal_book.summarise_rejections(
        deal_book.validate_documents(_read_documents(Store(spark, data_dir, out_dir)))
    )


def deal_document_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate documents, store the latest valid one per contract as typed columns, and quarantine invalid ones."""
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        validated = _validate_and_quarantine(store, transaction)
        transaction.replace(
            "current_deal_documents", deal_book.get_current_terms(validated)
        )
        statuses = deal_book.get_document_statuses(validated)
    return statuses


def deal_amendment_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored usage that would lose its tariff or commitment if the pending amendments were merged."""
    store = Store(spark, data_dir, out_dir)
    amendments = deal_book.get_current_terms(
        deal_book.validate_documents(_read_documents(store))
    )
    return volumes.find_dropped_entries_in_use(
        store.read("deals"), amendments, store.read("monthly_usage")
    )


def deal_offer_costing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_year: int = 2025,
) -> DataFrame:
    """Price ``base_year`` traffic under each valid submitted deal version and compare with the previous version."""
    store = Store(spark, data_dir, out_dir)
    return offers.compute_offer_costs(
        deal_book.validate_documents(_read_documents(store)),
        store.read("usage_lines"),
        base_year,
    )


def deal_book_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each contract's latest valid document into the deals table; return every contract after the merge."""
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        terms = deal_book.get_current_terms(
            _validate_and_quarantine(store, transaction)
        )
        changes = checkpointed(deal_book.terms_to_deals(terms, store.read("deals")))
        transaction.upsert("deals", changes.select(*DEAL_COLUMNS), ["contract_uuid"])

    summary_columns = (
        *NETWORK_LISTS,
        "start_period",
        "end_period",
        "laterality",
        "iot_rate_count",
    )
    return (
        store.read("deals")
        .withColumn("iot_rate_count", entry_count("iot"))
        .join(
            changes.select("contract_uuid", "merge_action", "document_id"),
            "contract_uuid",
            "left",
        )
        .selectExpr(
            "contract_uuid",
            "coalesce(merge_action, 'kept') AS merge_action",
            "document_id",
            *summary_columns,
        )
    )


def deal_storage_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert submitted deals from the sender's perspective to the neutral storage form and write the full records."""
    store = Store(spark, data_dir, out_dir)
    submitted_deals = (
        with_terms(well_formed(_read_documents(store, distinct=True)))
        .filter("inbound IS NOT NULL OR outbound IS NOT NULL")
        .withColumn("sent_by_client", expr("lower(org_uuid) <=> lower(client_uuid)"))
        .select(
            "document_id",
            "contract_uuid",
            "org_uuid",
            "received_at",
            "sent_by_client",
            *TERM_COLUMNS,
        )
    )
    saved_deals = store.save(
        "deals_in_storage_form",
        deal_book.to_storage_form(submitted_deals, col("sent_by_client")),
    )
    tariff_exprs = (
        f"transform({side}.iot_rates, entry -> entry.service || '/' || entry.destination) AS {side}_rates"
        for side in STORAGE_SIDES
    )
    return saved_deals.selectExpr("document_id", "sent_by_client", *tariff_exprs)
