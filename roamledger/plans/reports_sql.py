"""DuckDB SQL equivalents of the results returned by the ``reports`` jobs that read ``report_rows``."""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _service(label: str) -> str:
    normalized = f"replace(lower({label}), ' ', '_')"
    return f"CASE WHEN {normalized} = 'gprs' THEN 'data' WHEN starts_with({normalized}, 'sms_') THEN 'sms' ELSE {normalized} END"


def _parse_number_sql(column: str) -> str:
    trimmed = f"trim(cells[{column}], ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_DECIMAL}|NaN') THEN try_cast({trimmed} AS DOUBLE) ELSE 0 END"


# Distinct records, unpivoted to one row per cell.
_CELLS = """
all_cells AS (
    FROM (SELECT DISTINCT * FROM report_rows)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_uuid, org_name, owner_pmn, file_type))))
)"""

# Each record as a column-to-value map, joined to its applicable mappings, with net and gross charges.
_COLUMN_GROUPS = f"""{_CELLS},
records AS (
    SELECT row_id, file_uuid, org_name, owner_pmn, file_type, map_from_entries(list((column_name, cell))) AS cells
    FROM all_cells GROUP BY ALL
),
column_groups AS (
    SELECT *, {_parse_number_sql("charge_excl_col")} AS net,
        if(map_contains(cells, charge_incl_col), {_parse_number_sql("charge_incl_col")}, net) AS gross
    FROM records JOIN service_mappings USING (org_name)
    WHERE map_contains(cells, charge_excl_col)
)"""

REPORT_WIDE_TO_LONG = f"""
WITH {_COLUMN_GROUPS},
charged AS (
    SELECT *, nullif(owner_pmn, '') AS owner,
        CASE WHEN map_contains(cells, partner_col) THEN cells[partner_col]
             WHEN map_contains(cells, 'tadig') THEN cells['tadig']
             WHEN map_contains(cells, 'hplmn_operator_id') THEN cells['hplmn_operator_id']
             ELSE cells['vplmn_operator_id'] END AS partner
    FROM column_groups WHERE net != 0 OR gross != 0
)
SELECT row_id, mapping_id, cells[month_col] AS call_month, cells[currency_col] AS currency_code,
    if(cells['country'] IS NULL, NULL, coalesce(iso3, 'not found')) AS home_country,
    cells[called_country_col] AS destination_country, cells[called_country_col] AS called_country_code,
    CASE file_type WHEN 'home' THEN owner WHEN 'visiting' THEN partner END AS home_pmn_code,
    CASE file_type WHEN 'home' THEN partner WHEN 'visiting' THEN owner END AS visitor_pmn_code,
    if(map_contains(cells, service_col), {_service("cells[service_col]")}, service_name) AS service_type,
    {_parse_number_sql("volume_charged_col")} AS volume_charged,
    {_parse_number_sql("volume_chargeable_col")} AS volume_chargeable,
    coalesce(try_cast(trunc({_parse_number_sql("imsi_col")}) AS INT), 0) AS imsi_used,
    net AS charge_excluding_tax, gross AS charge_including_tax, {_parse_number_sql("pct_col")} AS pct_of_total_charge
FROM charged LEFT JOIN country_names ON spelling = lower(trim(cells['country'], ' '))"""

UNCHARGED_VOLUME = f"""
WITH {_COLUMN_GROUPS}
SELECT owner_pmn, file_type, mapping_id, count(*) AS row_count, count(DISTINCT file_uuid) AS file_count,
    sum({_parse_number_sql("volume_charged_col")}) AS volume
FROM column_groups
WHERE net = 0 AND gross = 0 AND {_parse_number_sql("volume_charged_col")} != 0
GROUP BY ALL"""

REPORT_NUMBER_AUDIT = f"""
WITH {_CELLS},
texts AS (
    SELECT org_name, column_name, coalesce(trim(cell, ' '), '') AS text, count(*) AS times,
        CASE WHEN text = '' THEN 'empty' WHEN text = 'NaN' THEN 'nan'
             WHEN regexp_full_match(text, '{_DECIMAL}') THEN 'number' ELSE 'junk' END AS class
    FROM all_cells
    WHERE column_name IN ('no_imsi', '_of_total_charge') OR contains(column_name, '__')
    GROUP BY org_name, column_name, text
)
SELECT org_name, column_name,
    sum(if(class = 'empty', times, 0))::BIGINT AS empty_count,
    sum(if(class = 'number', times, 0))::BIGINT AS number_count,
    sum(if(class = 'nan', times, 0))::BIGINT AS nan_count,
    sum(if(class = 'junk', times, 0))::BIGINT AS junk_count,
    first(text ORDER BY times DESC, text) FILTER (class = 'junk') AS commonest_junk
FROM texts GROUP BY ALL"""

CALL_TYPE_MAPPING = f"""
SELECT call_type, {_service("call_type")} AS service_type,
    coalesce(service_type IN ('voice_mo', 'voice_mt', 'sms', 'data', 'volte'), false) AS rateable,
    count(DISTINCT row_id) AS row_count
FROM report_rows GROUP BY call_type"""
