"""Admin commands for initializing a data directory and maintaining output tables."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from roamledger.sources.store import Store
from roamledger.sources.tables import SCHEMAS, get_schema_ddl, table_path

_IMPORT_OPTIONS = {
    "csv": {"header": True, "enforceSchema": False, "escape": '"', "mode": "FAILFAST"},
    "json": {"multiLine": True, "mode": "FAILFAST"},
    "parquet": {},
}


def create_tables(spark: SparkSession, data_dir: str) -> None:
    """Create an empty table for each input table missing from the data directory. Existing tables are unchanged."""
    for table in SCHEMAS:
        df = spark.range(0).selectExpr(
            *(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in SCHEMAS[table].items()
            )
        )
        df.write.parquet(table_path(data_dir, table), mode="ignore")


def import_rows(
    spark: SparkSession,
    data_dir: str,
    table: str,
    path: str,
    file_format: Literal["csv", "json", "parquet"] = "json",
) -> None:
    """Append rows from a file or directory to an input table. Fails if a value does not match the schema.

    JSON files must contain an object or an array of objects. CSV files must have all table columns in schema order.
    """
    if table not in SCHEMAS:
        raise ValueError(f"table must be one of {', '.join(SCHEMAS)}, not {table!r}")
    df = spark.read.load(
        path,
        format=file_format,
        schema=get_schema_ddl(table),
        **_IMPORT_OPTIONS[file_format],
    )
    df.write.parquet(table_path(data_dir, table), mode="append")


def show_table(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None
) -> DataFrame:
    """Return the current snapshot of a table, including all changes written by jobs."""
    return Store(spark, data_dir, out_dir).read(table)


def compact_table(spark: SparkSession, data_dir: str, table: str, out_dir: str) -> None:
    """Compact a table and its accumulated changes into a single directory to speed up reads."""
    Store(spark, data_dir, out_dir).compact(table)
