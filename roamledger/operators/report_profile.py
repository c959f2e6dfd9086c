"""Profile report headers, column types, unparseable numbers and labels.

Loading does not fail on a renamed column or a malformed value such as "1,5": the column is skipped and the
value is read as zero. These profiles expose such silent data loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, trim

from roamledger.domain import SERVICES
from roamledger.functions.text import DECIMAL, service_of_call_type, sql_list
from roamledger.operators.repeats import count_packed, pack_ids
from roamledger.operators.reshape import MAPPED_FIELDS, PARTNER_COLUMN
from roamledger.scaling import broadcast_if_small, with_column_evaluated_once
from roamledger.sources.csv_reports import explode_records

# Number of records sampled from the start of each file for type inference.
TYPE_SAMPLE_RECORDS = 5_000

# Candidate column types, from narrowest to widest, with the SQL predicate a ``cell`` must satisfy.
_CELL_TYPES = {
    "boolean": r"cell RLIKE r'(?i)\A(?:true|false)\z'",
    "integer": r"cell RLIKE r'\A[+-]?\d++\z'",
    "float": rf"cell RLIKE r'\A(?:{DECIMAL}|NaN)\z'",
    "date": r"cell RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d\z' AND try_cast(cell AS DATE) IS NOT NULL",
}

# Numeric report columns outside any service group. Service group columns have "__" in their name.
_RECORD_NUMERIC_COLUMNS = ("no_imsi", "_of_total_charge")


def profile_headers(reports: DataFrame, mappings: DataFrame) -> DataFrame:
    """List each header field's raw and cleaned name, flagging name collisions and fields used by a mapping."""
    mapped_columns = mappings.selectExpr(
        "org_name",
        f"explode(array({', '.join(MAPPED_FIELDS)})) AS clean_name",
        "true AS mapped",
    ).distinct()
    fields_sql = """inline(transform(header, (name, column_no) -> named_struct(
        'column_no', column_no,
        'raw_name', raw_names[column_no],
        'clean_name', name,
        'clashes', size(array_remove(header, name)) < size(header) - 1)))"""
    return (
        reports.selectExpr("file_id", "org_name", fields_sql)
        .join(broadcast_if_small(mapped_columns), ["org_name", "clean_name"], "left")
        .selectExpr(
            "file_id",
            "column_no",
            "raw_name",
            "clean_name",
            "clashes",
            "mapped IS NOT NULL AS mapped",
        )
    )


def check_mapping_coverage(reports: DataFrame, mappings: DataFrame) -> DataFrame:
    """Check each readable file against its source's mappings, reporting which apply and which columns are missing."""
    headers = with_column_evaluated_once(
        reports, "readable_header", expr("IF(problem IS NULL, header, NULL)")
    ).selectExpr("file_id", "org_name", "readable_header AS header")
    expected_columns_sql = ", ".join(f"mapping.{field}" for field in MAPPED_FIELDS)
    applies_sql = "array_contains(header, mapping.charge_excl_col)"
    return (
        headers.filter("header IS NOT NULL")
        .join(
            broadcast_if_small(
                mappings.select("org_name", struct("*").alias("mapping"))
            ),
            "org_name",
        )
        .selectExpr(
            "file_id",
            "mapping.mapping_id",
            f"{applies_sql} AS applies",
            f"{applies_sql} AND NOT array_contains(header, mapping.charge_incl_col) AS incl_falls_back",
            f"{PARTNER_COLUMN} AS partner_column",
            f"sort_array(array_except(array_compact(array({expected_columns_sql})), header)) AS missing_columns",
        )
    )


def infer_column_types(
    reports: DataFrame, sample_records: int = TYPE_SAMPLE_RECORDS
) -> DataFrame:
    """Infer column types from each file's first records and count type mismatches across the whole file."""
    # Row 0 of each file adds a null cell to every column, so columns with no values still appear in the output.
    fields_sql = "posexplode(IF(problem IS NULL, coalesce(cells, header), NULL)) AS (column_no, field)"
    cells = (
        explode_records(reports, "file_id", "header", "problem")
        .selectExpr("file_id", "file_row", "header", fields_sql)
        .filter("field IS NOT NULL")
        .selectExpr(
            "file_id",
            "header[column_no] AS clean_name",
            f"file_row BETWEEN 1 AND {sample_records} AS sampled",
            "IF(file_row > 0, field, NULL) AS cell",
        )
    )
    cell_type_cases = " ".join(
        f"WHEN {predicate} THEN '{name}'" for name, predicate in _CELL_TYPES.items()
    )
    cell_type_sql = f"CASE WHEN cell = '0' THEN 'integer' {cell_type_cases} WHEN cell IS NOT NULL THEN 'text' END"
    type_predicates = {name: f"cell_type = '{name}'" for name in _CELL_TYPES} | {
        "float": "cell_type IN ('integer', 'float')"
    }
    type_predicates = {"empty": "cell_type IS NULL", **type_predicates}
    inferred_type_cases = " ".join(
        f"WHEN sampled_not_{name} = 0 THEN '{name}'" for name in type_predicates
    )
    mismatch_count_cases = " ".join(
        f"WHEN sampled_not_{name} = 0 THEN not_{name}" for name in type_predicates
    )
    return (
        with_column_evaluated_once(cells, "cell_type", expr(cell_type_sql))
        .groupBy("file_id", "clean_name")
        .agg(
            count("cell_type").alias("value_count"),
            *(
                expr(f"count_if(NOT {predicate} AND sampled) AS sampled_not_{name}")
                for name, predicate in type_predicates.items()
            ),
            *(
                expr(f"count_if(NOT {predicate}) AS not_{name}")
                for name, predicate in type_predicates.items()
            ),
        )
        .selectExpr(
            "file_id",
            "clean_name",
            f"CASE {inferred_type_cases} ELSE 'text' END AS inferred_type",
            "value_count",
            f"CASE {mismatch_count_cases} ELSE 0 END AS misfit_count",
        )
    )


def audit_numeric_columns(report_rows: DataFrame) -> DataFrame:
    """Count empty, numeric, NaN and invalid cells per source and numeric column, with the most common invalid value."""
    numeric_columns = [
        name
        for name in report_rows.columns
        if name in _RECORD_NUMERIC_COLUMNS or "__" in name
    ]
    columns_sql = ", ".join(f"`{name}`" for name in numeric_columns)
    # Normalize all numbers to "0", so only invalid values increase the grouping cardinality.
    label_sql = rf"CASE WHEN text = '0' OR text RLIKE r'\A{DECIMAL}\z' THEN '0' ELSE coalesce(text, '') END"
    is_invalid_sql = "label NOT IN ('', '0', 'NaN')"
    return (
        report_rows.selectExpr("row_id", "org_name", f"array({columns_sql}) AS cells")
        .distinct()
        .selectExpr("org_name", "posexplode(cells) AS (column_no, cell)")
        .withColumn("text", trim("cell"))
        .groupBy("org_name", "column_no", expr(label_sql).alias("label"))
        .agg(count("*").alias("cells"))
        .groupBy(
            "org_name",
            expr(f"array({sql_list(numeric_columns)})[column_no]").alias("column_name"),
        )
        .agg(
            expr("sum(IF(label = '', cells, 0)) AS empty_count"),
            expr("sum(IF(label = '0', cells, 0)) AS number_count"),
            expr("sum(IF(label = 'NaN', cells, 0)) AS nan_count"),
            expr(f"sum(IF({is_invalid_sql}, cells, 0)) AS junk_count"),
            expr(
                f"min(IF({is_invalid_sql}, struct(-cells, label), NULL)).label AS commonest_junk"
            ),
        )
    )


def count_labels(report_rows: DataFrame, column: str) -> DataFrame:
    """Count the distinct records for each value of a report column."""
    return (
        pack_ids(report_rows, "row_id", [column])
        .groupBy(column)
        .agg(count_packed().alias("row_count"))
    )


def map_call_types(report_rows: DataFrame) -> DataFrame:
    """Map each call type label to its service and flag whether a deal can price that service."""
    service = service_of_call_type(col("call_type"))
    return count_labels(report_rows, "call_type").select(
        "call_type",
        service.alias("service_type"),
        coalesce(service.isin(*SERVICES), lit(False)).alias("rateable"),
        "row_count",
    )
