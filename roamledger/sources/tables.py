"""Input table schemas and readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roamledger.domain import SIDES
from roamledger.sources.deal_model import ADDENDUM, SIDE, to_ddl

SCHEMAS: dict[str, dict[str, str]] = {
    "feed_sources": {
        "org_name": "string",
        "file_pattern": "string",
        "home_pattern": "string",
        "visiting_pattern": "string",
        "owner_token": "int",
        "pmn_token": "int",
        "pmn_length": "int",
        "skip_rows": "int",
    },
    "service_mappings": {
        "mapping_id": "bigint",
        "org_name": "string",
        "service_name": "string",
        "volume_type": "string",
        "service_col": "string",
        "charge_incl_col": "string",
        "charge_excl_col": "string",
        "volume_charged_col": "string",
        "volume_chargeable_col": "string",
        "partner_col": "string",
        "month_col": "string",
        "currency_col": "string",
        "called_country_col": "string",
        "imsi_col": "string",
        "pct_col": "string",
    },
    "country_names": {"spelling": "string", "iso3": "string"},
    "former_country_names": {
        "name_id": "bigint",
        "former_name": "string",
        "iso3": "string",
    },
    "country_texts": {"text_id": "bigint", "country": "string"},
    "landing_files": {
        "file_id": "bigint",
        "org_name": "string",
        "file_name": "string",
        "landed_at": "timestamp",
        "file_bytes": "binary",
    },
    "usage_lines": {
        "line_id": "bigint",
        "file_uuid": "string",
        "file_type": "string",
        "received_at": "timestamp",
        "call_month": "string",
        "currency_code": "string",
        "home_country": "string",
        "destination_country": "string",
        "called_country_code": "string",
        "home_pmn_code": "string",
        "visitor_pmn_code": "string",
        "service_type": "string",
        "volume_charged": "double",
        "volume_chargeable": "double",
        "imsi_used": "int",
        "charge_excluding_tax": "double",
        "charge_including_tax": "double",
        "pct_of_total_charge": "double",
    },
    "deals": {
        "contract_uuid": "string",
        "home_pmns": "array<string>",
        "visitor_pmns": "array<string>",
        "start_period": "timestamp",
        "end_period": "timestamp",
        "deal_type": "string",
        "contract_template_uuid": "string",
        "client_uuid": "string",
        "partner_uuid": "string",
        "laterality": "string",
        "direction": "string",
        **dict.fromkeys(SIDES, to_ddl(SIDE)),
        "addendums": f"array<{to_ddl(ADDENDUM)}>",
    },
    "deal_documents": {
        "document_id": "bigint",
        "contract_uuid": "string",
        "org_uuid": "string",
        "received_at": "timestamp",
        "deal_json": "string",
    },
    "file_registry": {
        "file_uuid": "string",
        "sha_256_hash": "string",
        "uploaded_at": "timestamp",
        "org_name": "string",
    },
    "monthly_usage": {
        "monthly_uuid": "string",
        "file_uuid": "string",
        "service_uuid": "string",
        "commitment_uuid": "string",
        "tap_uuid": "string",
        "usage_month": "timestamp",
        "volume": "double",
        "service_type": "string",
        "hpmn": "string",
        "vpmn": "string",
        "contract_uuid": "string",
    },
    "daily_usage": {
        "daily_uuid": "string",
        "file_uuid": "string",
        "service_uuid": "string",
        "commitment_uuid": "string",
        "tap_uuid": "string",
        "usage_day": "timestamp",
        "volume": "double",
    },
    "imsi_links": {
        "link_uuid": "string",
        "daily_uuid": "string",
        "monthly_uuid": "string",
        "imsi": "string",
    },
    "tax_rates": {
        "rate_id": "bigint",
        "iso3": "string",
        "valid_from": "timestamp",
        "tax_rate": "double",
    },
    "exchange_rates": {
        "rate_id": "bigint",
        "currency_code": "string",
        "valid_from": "timestamp",
        "xdr_per_unit": "double",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {spark_type}" for name, spark_type in SCHEMAS[table].items()
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, inferring the schema if none is declared (e.g. for the wide ``report_rows`` table)."""
    reader = (
        spark.read.schema(get_schema_ddl(table)) if table in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table))


def stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file stream options. Spark's default ``maxFileAge`` would skip files a week older than the latest one."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, starting with its existing files and then picking up new ones."""
    reader = spark.readStream.schema(get_schema_ddl(table)).options(
        **stream_options(files_per_batch)
    )
    # Braces make the path a glob, which the file source accepts for a single file as well as a directory.
    return reader.parquet(table_path(data_dir, "{" + table + "}"))
