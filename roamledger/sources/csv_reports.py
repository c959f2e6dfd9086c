"""Parse CSV reports in which every file has its own title lines and header.

Spark's CSV reader requires one schema for all files and cannot skip title lines or number records. Here each
file's header is stored in a column, so any mix of layouts can be read in one scan without a shuffle.
Text without double quotes is split on delimiters; only quoted text needs regex parsing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    is_valid_utf8,
    octet_length,
    transform,
    when,
)

from roamledger.functions.text import clean_header

# Quotes are special only at the start of a field. Possessive quantifiers prevent regex stack overflows on long fields.
INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_QUOTED = f'"{INSIDE_QUOTES}"'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*)"

# A file above this size would keep one task busy for seconds, so its records are repartitioned in blocks.
IS_LARGE = f"file_size > {4 * 1024**2}"
_RECORDS_PER_BLOCK = 2_000


def _decode_body() -> Column:
    """Decode a file, skipping its title lines or, if it has none, any byte order mark. Invalid UTF-8 returns null."""
    skipped_bytes = r"""CASE
        WHEN skip_rows > 0 THEN octet_length(substring_index(STRING(file_bytes), '\n', skip_rows)) + 1
        WHEN startswith(file_bytes, X'EFBBBF') THEN 3
        ELSE 0
    END"""
    return expr(
        f"IF(is_utf8, STRING(substring(file_bytes, {skipped_bytes} + 1)), NULL)"
    )


def _split_records() -> Column:
    """Split ``body`` into non-empty records."""
    return expr(rf"""IF(contains(body, '"'),
                regexp_extract_all(body, r'{_RECORD}', 0),
                array_remove(split(replace(body, '\r\n', '\n'), '\n'), ''))""")


def _quoted_fields_sql(record_sql: str) -> str:
    return f"regexp_extract_all(',' || {record_sql}, r'{_FIELD_AFTER_COMMA}')"


def _fields(record_sql: str) -> Column:
    """Split the record given by the SQL expression ``record_sql`` into unquoted fields.

    Text after a closing quote is part of the field, and an unclosed quote is treated as a literal character.
    """
    unquoted = rf"""replace(regexp_extract(field, r'\A"({INSIDE_QUOTES})"'), '""', '"')
        || regexp_replace(field, r'\A{_QUOTED}', '')"""
    return expr(f"""IF(contains({record_sql}, '"'),
               transform({_quoted_fields_sql(record_sql)}, field -> IF(startswith(field, '"'), {unquoted}, field)),
               split({record_sql}, ','))""")


def _detect_file_error() -> Column:
    # A cheap comma count validates almost every record without splitting it.
    comma_count = "octet_length(record) - octet_length(replace(record, ','))"
    has_extra_fields = f"{comma_count} >= size(header) AND size({_quoted_fields_sql('record')}) > size(header)"
    return expr(f"""CASE
            WHEN NOT is_utf8 THEN 'bad_encoding'
            WHEN header IS NULL THEN 'no_header'
            WHEN size(array_distinct(header)) < size(header) THEN 'repeated_name'
            WHEN exists(records, record -> {has_extra_fields}) THEN 'long_record'
        END""")


def open_reports(files: DataFrame) -> DataFrame:
    """Parse each file, replacing ``file_bytes`` and ``skip_rows`` with the parsed columns.

    ``records`` holds the raw text of the header and of every data record, so a record's index is
    its ``file_row``. ``raw_names`` and ``header`` are the original and normalized column names.
    ``problem`` is null for a readable file; otherwise it holds the error code and ``record_count`` is 0.
    """
    return (
        files.withColumn("is_utf8", is_valid_utf8(col("file_bytes").cast("string")))
        .withColumn("body", _decode_body())
        .withColumn("records", _split_records())
        .withColumn("raw_names", _fields("get(records, 0)"))
        .withColumn("header", clean_header(col("raw_names")))
        .withColumn("problem", _detect_file_error())
        .selectExpr(
            "* EXCEPT (file_bytes, skip_rows, is_utf8, body)",
            "IF(problem IS NULL, size(records) - 1L, 0L) AS record_count",
            "0L AS first_row",
        )
    )


def repartition_large_reports(reports: DataFrame) -> DataFrame:
    """Split the ``records`` of large files into blocks starting at ``first_row``, and repartition the blocks.

    Only record boundary detection then runs in the task that read the file. Smaller files are not shuffled.
    """
    last_index = "IF(problem IS NULL, size(records) - 1, 0)"
    blocks_sql = f"""inline(transform(sequence(0, {last_index}, {_RECORDS_PER_BLOCK}), start -> named_struct(
        'first_row', first_row + start,
        'records', transform(sequence(start, least(start + {_RECORDS_PER_BLOCK - 1}, {last_index})),
                             position -> get(records, position)))))"""
    blocks_df = reports.filter(IS_LARGE).selectExpr(
        "* EXCEPT (first_row, records)", blocks_sql
    )
    return reports.filter(f"NOT {IS_LARGE}").unionByName(
        blocks_df.repartition("file_id", "first_row")
    )


def explode_records(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record with its ``file_row``, its ``cells`` and the file's ``passthrough_cols``.

    Empty cells become null. Every file, readable or not, also produces a row 0 with null ``cells``, so that
    all files appear in the output.
    """
    cells = transform(
        _fields("record"), lambda field: when(octet_length(field) > 0, field)
    )
    explode_sql = (
        "posexplode(IF(problem IS NULL, records, array(''))) AS (place, record)"
    )
    return (
        reports.selectExpr(*passthrough_cols, "first_row", explode_sql)
        .selectExpr(*passthrough_cols, "first_row + place AS file_row", "record")
        .select(
            *passthrough_cols,
            "file_row",
            when(col("file_row") > 0, cells).alias("cells"),
        )
    )


def to_named_records(reports: DataFrame) -> DataFrame:
    """Pair each record's non-empty cells with normalized column names. An unreadable file produces one error row."""
    return (
        explode_records(reports, "file_id", "header", "problem")
        .filter("file_row > 0 OR problem IS NOT NULL")
        .withColumnsRenamed({"header": "clean_name", "cells": "cell_text"})
        .selectExpr(
            "file_id",
            "file_row",
            "filter(arrays_zip(clean_name, cell_text), cell -> cell.cell_text IS NOT NULL) AS cells",
            "problem",
        )
    )
