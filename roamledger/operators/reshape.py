"""Unpivot wide reports, with one column group per service, into one usage line per charged group.

The mapping table defines the column groups. It is resolved once per header into a *layout*, which holds
the positions of those columns. Records are then read by position in a single pass, regardless of the
number of mappings and distinct headers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from roamledger.functions.text import (
    count_or_zero,
    number_or_zero,
    service_of_call_type,
    sql_list,
)
from roamledger.operators.countries import with_country_code
from roamledger.scaling import broadcast_if_small, broadcast_if_bounded, skew_join
from roamledger.sources.csv_reports import explode_records
from roamledger.sources.tables import SCHEMAS

# Mapping fields whose values are report column names.
MAPPED_FIELDS = tuple(
    name for name in SCHEMAS["service_mappings"] if name.endswith("_col")
)

# Fallback columns for the partner code, in priority order, used when a report lacks the mapped column.
PARTNER_FALLBACKS = ("tadig", "hplmn_operator_id", "vplmn_operator_id")

# SQL that resolves the partner code column in ``header`` for a ``mapping``; null if there is none.
PARTNER_COLUMN = f"""IF(array_contains(header, mapping.partner_col),
    mapping.partner_col, get(array_intersect(array({sql_list(PARTNER_FALLBACKS)}), header), 0))"""

# Lineage columns of ``report_rows``. All other columns hold cell values.
ORIGIN_COLUMNS = ("row_id", "file_uuid", "org_name", "owner_pmn", "file_type")

# Value columns of a usage line, excluding lineage metadata.
LINE_VALUE_COLUMNS = tuple(
    name
    for name in SCHEMAS["usage_lines"]
    if name not in ("line_id", "file_uuid", "file_type", "received_at")
)

# For each input field of a line, the SQL that resolves its source column name for a ``mapping``.
_SOURCE_COLUMN_EXPRS = {
    field.removesuffix("_col"): f"mapping.{field}" for field in MAPPED_FIELDS
} | {
    "charge_incl": """IF(array_contains(header, mapping.charge_incl_col),
        mapping.charge_incl_col, mapping.charge_excl_col)""",
    "partner": PARTNER_COLUMN,
    "country": "'country'",
    "country_code": "'country_iso3'",
}

# Number of line ID ranges per load. Files are bucketed across them so no single task computes every file's offset.
ID_LANES = 64


def _group_mappings_by_source(mappings: DataFrame) -> DataFrame:
    """Collect each source's ``mappings`` into a sorted array, whose size is bounded by the source's configuration."""
    mapping = struct("mapping_id", "service_name", *MAPPED_FIELDS)
    return mappings.groupBy("org_name").agg(
        sort_array(collect_list(mapping)).alias("mappings")
    )


def _resolve_column_positions() -> Column:
    """Resolve the column indexes (``<field>_at``, -1 if absent) of the ``mappings`` that apply to ``header``."""
    positions = ", ".join(
        f"'{field}_at', INT(coalesce(array_position(header, {column}), 0) - 1)"
        for field, column in _SOURCE_COLUMN_EXPRS.items()
    )
    return expr(f"""filter(
                transform(mappings, (mapping, mapping_no) -> named_struct(
                    'mapping_id', mapping.mapping_id, 'mapping_no', mapping_no,
                    'service_name', mapping.service_name, {positions})),
                group -> group.charge_excl_at >= 0)""")


def _with_charges(column_groups: DataFrame) -> DataFrame:
    """Add each column group's charges excluding and including tax, and flag it ``charged`` if either is nonzero."""
    charges = {
        "charge_excluding_tax": number_or_zero("get(cells, charge_excl_at)"),
        "charge_including_tax": number_or_zero("get(cells, charge_incl_at)"),
    }
    is_charged = expr("charge_excluding_tax != 0 OR charge_including_tax != 0")
    return column_groups.withColumns(charges).withColumn("charged", is_charged)


def _with_line_values(column_groups: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the remaining ``LINE_VALUE_COLUMNS`` to column groups that already have their charge columns."""
    extracted_fields = column_groups.selectExpr(
        "*", *(f"get(cells, {field}_at) AS {field}" for field in _SOURCE_COLUMN_EXPRS)
    )
    owner_sql = "nullif(owner_pmn, '')"
    call_type_service = when(
        col("service_at") >= 0, service_of_call_type(col("service"))
    )
    return with_country_code(extracted_fields, countries).withColumns(
        {
            "call_month": col("month"),
            "currency_code": col("currency"),
            "home_country": expr("IF(country_code_at >= 0, country_code, iso3)"),
            "destination_country": col("called_country"),
            "called_country_code": col("called_country"),
            "home_pmn_code": expr(
                f"CASE file_type WHEN 'home' THEN {owner_sql} WHEN 'visiting' THEN partner END"
            ),
            "visitor_pmn_code": expr(
                f"CASE file_type WHEN 'home' THEN partner WHEN 'visiting' THEN {owner_sql} END"
            ),
            "service_type": call_type_service.otherwise(col("service_name")),
            "volume_charged": number_or_zero("volume_charged"),
            "volume_chargeable": number_or_zero("volume_chargeable"),
            "imsi_used": count_or_zero("imsi"),
            "pct_of_total_charge": number_or_zero("pct"),
        }
    )


def _explode_column_groups(report_rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Explode a wide table into one row per record and mapping that applies to the table's columns."""
    header = [name for name in report_rows.columns if name not in ORIGIN_COLUMNS]
    sources = _group_mappings_by_source(mappings).withColumn("header", lit(header))
    layouts = broadcast_if_small(
        sources.select("org_name", _resolve_column_positions().alias("layout"))
    )
    cells_sql = ", ".join(f"STRING(`{name}`)" for name in header)
    records = report_rows.selectExpr(*ORIGIN_COLUMNS, f"array({cells_sql}) AS cells")
    return _with_charges(
        records.join(layouts, "org_name").select(*records.columns, inline("layout"))
    )


def wide_to_long(
    report_rows: DataFrame, mappings: DataFrame, countries: DataFrame
) -> DataFrame:
    """Unpivot wide records into usage lines. Deduplication runs last, when the rows are narrow."""
    charged_groups = _explode_column_groups(report_rows, mappings).filter("charged")
    return (
        _with_line_values(charged_groups, countries)
        .select("row_id", "mapping_id", *LINE_VALUE_COLUMNS)
        .distinct()
    )


def summarize_uncharged_volume(
    report_rows: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Aggregate the zero-charge traffic that ``wide_to_long`` drops, by sender, file type and mapping."""
    group_keys = ("owner_pmn", "file_type", "mapping_id")
    return (
        _explode_column_groups(report_rows, mappings)
        .withColumn("volume", number_or_zero("get(cells, volume_charged_at)"))
        .filter("volume != 0 AND NOT charged")
        .select("row_id", "file_uuid", "volume", *group_keys)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_uuid").alias("file_count"),
            F.sum("volume").alias("volume"),
        )
    )


def reports_to_lines(
    reports: DataFrame, mappings: DataFrame, countries: DataFrame
) -> DataFrame:
    """Parse loaded CSV reports into usage lines, plus one metadata row per file with ``file_row`` 0.

    The metadata row has the file's ``record_count`` and, if it cannot be processed, the reason in ``obstacle``.
    Returning both row types together lets a load parse each file only once. ``line_id`` orders a file's lines
    by mapping, then record, and ranges from 0 to the file's ``id_count`` (exclusive).
    """
    failure_reason_sql = """CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN mappings IS NULL THEN 'no_mappings'
        WHEN NOT array_contains(header, 'call_type') THEN 'no_call_type'
    END"""
    metadata_cols = (
        "file_id",
        "file_uuid",
        "file_type",
        "landed_at",
        "obstacle",
        "record_count",
        "id_count",
    )
    reports_with_layout = (
        reports.join(
            broadcast_if_small(_group_mappings_by_source(mappings)), "org_name", "left"
        )
        .withColumn("obstacle", expr(failure_reason_sql))
        .withColumn(
            "id_count", expr("coalesce(array_size(mappings) * record_count, 0)")
        )
        .withColumn(
            "layout", when(col("obstacle").isNull(), _resolve_column_positions())
        )
    )
    column_groups = explode_records(
        reports_with_layout, *metadata_cols, "owner_pmn", "layout"
    ).selectExpr(
        *metadata_cols,
        "owner_pmn",
        "file_row",
        "cells",
        "inline_outer(IF(file_row > 0, layout, NULL))",
    )
    lines = _with_line_values(
        _with_charges(column_groups).filter("file_row = 0 OR charged"), countries
    )
    line_id_sql = "mapping_no * record_count + file_row - 1 AS line_id"
    return lines.selectExpr(
        *metadata_cols, "file_row", "mapping_id", line_id_sql, *LINE_VALUE_COLUMNS
    )


def with_persistent_ids(
    parsed_lines: DataFrame, first_id: int, id_count: int, file_count: int
) -> DataFrame:
    """Convert ``reports_to_lines`` output to the ``usage_lines`` schema, with line IDs unique across files.

    ``id_count`` is the total for all ``file_count`` files. IDs fall within ``ID_LANES * id_count`` of ``first_id``.
    """
    offset_in_bucket = F.sum("id_count").over(
        Window.partitionBy("lane").orderBy("file_id")
    ) - col("id_count")
    file_offsets = (
        parsed_lines.filter("file_row = 0")
        .withColumn("lane", pmod("file_id", lit(ID_LANES)))
        .select(
            "file_id",
            (first_id + col("lane") * id_count + offset_in_bucket).alias("first_id"),
        )
    )
    lines = skew_join(
        parsed_lines.filter("file_row > 0"),
        broadcast_if_bounded(file_offsets, file_count),
        ["file_id"],
        "inner",
    )
    derived_cols = {
        "line_id": col("first_id") + col("line_id"),
        "received_at": col("landed_at"),
    }
    return lines.withColumns(derived_cols).select(*SCHEMAS["usage_lines"])
