"""Jobs that read, reshape and profile wide-format usage reports."""

from pyspark.sql import DataFrame, SparkSession

from roamledger.operators import countries, report_profile, reshape
from roamledger.operators.intake import with_source_settings
from roamledger.scaling import skew_join, spread
from roamledger.sources.csv_reports import to_named_records, repartition_large_reports
from roamledger.sources.landing import (
    FILE_IDENTITY_COLUMNS,
    list_landed_files,
    open_landed_reports,
)
from roamledger.sources.store import Store


def _read_reports(store: Store, landing_dir: str | None) -> DataFrame:
    return open_landed_reports(
        with_source_settings(
            spread(list_landed_files(store, landing_dir)), store.read("feed_sources")
        )
    )


def _read_first_report_parts(store: Store, landing_dir: str | None) -> DataFrame:
    return _read_reports(store, landing_dir).filter("first_row = 0")


def _count_reported_countries(store: Store) -> DataFrame:
    return report_profile.count_labels(
        store.read("report_rows").filter("country IS NOT NULL"), "country"
    )


def _match_countries(store: Store, names: DataFrame) -> DataFrame:
    return countries.match_country_names(
        names, store.read("country_names"), store.read("former_country_names")
    )


def report_csv_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Parse every landed report into records keyed by column name, and quarantine unreadable files."""
    store = Store(spark, data_dir, out_dir)
    reports = _read_reports(store, landing_dir)
    unreadable_files = reports.selectExpr(
        *FILE_IDENTITY_COLUMNS, "explode(array_compact(array(problem))) AS reason"
    )
    with store.transaction() as transaction:
        transaction.upsert("quarantined_files", unreadable_files, ["file_id"])
    return to_named_records(repartition_large_reports(reports))


def report_header_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """List each landed report's raw and normalized headers, and flag name collisions and unused columns."""
    store = Store(spark, data_dir, out_dir)
    return report_profile.profile_headers(
        _read_first_report_parts(store, landing_dir), store.read("service_mappings")
    )


def report_column_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Infer each report column's type from the file's first 5,000 records, and count type mismatches."""
    reports = _read_reports(Store(spark, data_dir, out_dir), landing_dir)
    return report_profile.infer_column_types(repartition_large_reports(reports))


def mapping_column_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """List the applicable mappings and missing columns for each landed report, to detect schema drift."""
    store = Store(spark, data_dir, out_dir)
    return report_profile.check_mapping_coverage(
        _read_first_report_parts(store, landing_dir), store.read("service_mappings")
    )


def report_wide_to_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot wide report records into one usage line per charged service group, using the mapping table."""
    store = Store(spark, data_dir, out_dir)
    return reshape.wide_to_long(
        store.read("report_rows"),
        store.read("service_mappings"),
        store.read("country_names"),
    )


def uncharged_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the reported traffic that is dropped during loading because it has no charge."""
    store = Store(spark, data_dir, out_dir)
    return reshape.summarize_uncharged_volume(
        store.read("report_rows"), store.read("service_mappings")
    )


def report_number_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the values that a load would silently coerce to zero, per source and numeric column."""
    return report_profile.audit_numeric_columns(
        Store(spark, data_dir, out_dir).read("report_rows")
    )


def call_type_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each call type label in the reports to its service type."""
    return report_profile.map_call_types(
        Store(spark, data_dir, out_dir).read("report_rows")
    )


def country_code_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve reported country names to ISO codes, and suggest the closest known spelling for unmatched names."""
    store = Store(spark, data_dir, out_dir)
    resolved = countries.suggest_country_codes(
        _count_reported_countries(store), store.read("country_names")
    )
    return resolved.select("country", "iso3", "suggested_iso3", "distance", "row_count")


def country_free_text_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, learn: bool = False
) -> DataFrame:
    """Resolve free-text country names (abbreviated, reordered, outdated or misspelled) and report the matching rule.

    Loads accept known spellings only. With ``learn``, the resolved names are added to the known spellings.
    """
    store = Store(spark, data_dir, out_dir)
    matched = _match_countries(store, _count_reported_countries(store))
    if learn:
        with store.transaction() as transaction:
            transaction.append(
                "country_names", countries.extract_new_spellings(matched)
            )
    return matched.select(
        "country", "iso3", "matched_by", "by_former_name", "row_count"
    )


def typed_country_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each manually entered country like ``country_free_text_match``, or report why it is unmatched."""
    store = Store(spark, data_dir, out_dir)
    country_texts = store.read("country_texts")
    return skew_join(
        country_texts.distinct(),
        _match_countries(store, country_texts.select("country").distinct()),
        ["country"],
    )
