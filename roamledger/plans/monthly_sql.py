"""DuckDB SQL equivalents of the results returned by the ``monthly`` jobs."""

from roamledger.plans.usage_sql import (
    LINES,
    RATED,
    deal_in_force,
    utc_midnight_sql,
    utc_month_sql,
)

# The monthly table with timestamps truncated to the month.
STORED = f"stored AS (SELECT * REPLACE ({utc_month_sql('usage_month')} AS usage_month) FROM monthly_usage)"

USAGE_TO_MONTHLY_MERGE = f"""WITH {RATED},
winners AS (
    SELECT file_uuid, {utc_midnight_sql("usage_month")} AS usage_month, home_pmn_code AS hpmn, visitor_pmn_code AS vpmn,
        coalesce(service_type, '') AS service_type, volume_charged AS volume,
        contract_uuid, service_uuid, commitment_uuid, tap_uuid
    FROM rated
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_uuid, usage_month, hpmn, vpmn, coalesce(service_type, ''))
),
changes AS (
    SELECT *, if(stored_uuid IS NULL, 'inserted', 'updated') AS merge_action
    FROM winners LEFT JOIN (
        SELECT file_uuid, usage_month, hpmn, vpmn, service_type, min(monthly_uuid) AS stored_uuid
        FROM monthly_usage GROUP BY ALL
    ) USING (file_uuid, usage_month, hpmn, vpmn, service_type)
),
kept AS (
    SELECT *, monthly_uuid AS stored_uuid, 'kept' AS merge_action
    FROM monthly_usage ANTI JOIN changes ON changes.stored_uuid = monthly_uuid
)
SELECT file_uuid, usage_month AT TIME ZONE 'UTC' AS usage_month, hpmn, vpmn, service_type, stored_uuid, merge_action,
    volume, contract_uuid, service_uuid, commitment_uuid, tap_uuid
FROM (FROM changes UNION ALL BY NAME FROM kept)"""

MONTHLY_COLLAPSE_LOSS = f"""WITH {LINES}
SELECT file_uuid, usage_month, home_pmn_code AS hpmn, visitor_pmn_code AS vpmn,
    coalesce(service_type, '') AS service_type, count(*) AS line_count,
    first(volume_charged ORDER BY line_id) AS first_volume, last(volume_charged ORDER BY line_id) AS last_volume,
    sum(volume_charged) AS summed_volume
FROM placed GROUP BY ALL HAVING count(*) >= 2"""

MONTHLY_CONTRACT_BACKFILL = f"""WITH {STORED},
compared AS (
    SELECT monthly_uuid, file_uuid, contract_uuid AS stored_contract_uuid,
        {deal_in_force("hpmn", "vpmn", "usage_month")} AS due_contract_uuid
    FROM stored
)
SELECT *, CASE WHEN stored_contract_uuid IS NULL THEN 'gained' WHEN due_contract_uuid IS NULL THEN 'lost'
               ELSE 'moved' END AS change_kind
FROM compared WHERE stored_contract_uuid IS DISTINCT FROM due_contract_uuid"""

MONTHLY_COMPACTION = f"""WITH {STORED},
linked AS (SELECT *, (SELECT count(*) FROM imsi_links l WHERE l.monthly_uuid = s.monthly_uuid) AS links FROM stored s)
SELECT monthly_uuid, file_uuid, usage_month, hpmn, vpmn, service_type, volume, contract_uuid,
    count(*) OVER same_key AS merged_rows, (sum(links) OVER same_key)::BIGINT AS link_count
FROM linked
WINDOW same_key AS (PARTITION BY file_uuid, usage_month, hpmn, vpmn, service_type)
QUALIFY monthly_uuid = min(monthly_uuid) OVER same_key"""

MONTHLY_MULTI_FILE_OVERLAP = f"""WITH {STORED},
marked AS (
    SELECT *, first_value(file_uuid) OVER (
        PARTITION BY usage_month, hpmn, vpmn, service_type ORDER BY uploaded_at DESC NULLS LAST, file_uuid) AS latest
    FROM stored LEFT JOIN file_registry USING (file_uuid)
)
SELECT usage_month, hpmn, vpmn, service_type, count(DISTINCT file_uuid) AS file_count, sum(volume) AS total_volume,
    latest AS latest_file_uuid, sum(volume) FILTER (file_uuid = latest) AS latest_volume
FROM marked GROUP BY ALL HAVING file_count >= 2"""

DAILY_MONTHLY_RECONCILIATION = f"""WITH {STORED},
days AS (
    SELECT file_uuid, service_uuid, commitment_uuid, tap_uuid, {utc_month_sql("usage_day")} AS usage_month,
        count(DISTINCT (usage_day AT TIME ZONE 'UTC')::DATE) AS day_count, sum(volume) AS daily_volume
    FROM daily_usage GROUP BY ALL
),
months AS (
    SELECT file_uuid, service_uuid, commitment_uuid, tap_uuid, usage_month, sum(volume) AS monthly_volume
    FROM stored GROUP BY ALL
)
SELECT *, CASE WHEN monthly_volume IS NULL THEN 'no_monthly'
               WHEN abs(daily_volume - monthly_volume) < 0.005 THEN 'agrees' ELSE 'differs' END AS status
FROM days LEFT JOIN months USING (file_uuid, service_uuid, commitment_uuid, tap_uuid, usage_month)"""

FILE_PURGE_CASCADE = """WITH
files AS (
    SELECT file_uuid FROM file_registry
    QUALIFY row_number() OVER (PARTITION BY sha_256_hash ORDER BY uploaded_at, file_uuid) > 1
),
months AS (SELECT monthly_uuid FROM monthly_usage JOIN files USING (file_uuid)),
days AS (SELECT daily_uuid FROM daily_usage JOIN files USING (file_uuid)),
links AS (
    SELECT link_uuid, monthly_uuid IN (FROM months) AS by_month, daily_uuid IN (FROM days) AS by_day FROM imsi_links
)
SELECT 'file_registry' AS table_name, file_uuid AS row_uuid, 'deleted' AS effect FROM files
UNION ALL SELECT 'monthly_usage', monthly_uuid, 'deleted' FROM months
UNION ALL SELECT 'daily_usage', daily_uuid, 'deleted' FROM days
UNION ALL SELECT 'imsi_links', link_uuid,
    CASE WHEN by_month AND by_day THEN 'both_cleared' WHEN by_month THEN 'monthly_cleared' ELSE 'daily_cleared' END
FROM links WHERE by_month OR by_day"""

ORPHAN_REFERENCES = """
SELECT 'monthly_usage' AS table_name, 'file_uuid' AS column_name, monthly_uuid AS row_uuid, file_uuid AS missing_uuid
FROM monthly_usage ANTI JOIN file_registry USING (file_uuid)
UNION ALL SELECT 'daily_usage', 'file_uuid', daily_uuid, file_uuid
FROM daily_usage ANTI JOIN file_registry USING (file_uuid)
UNION ALL SELECT 'imsi_links', 'monthly_uuid', link_uuid, monthly_uuid
FROM imsi_links ANTI JOIN monthly_usage USING (monthly_uuid) WHERE monthly_uuid IS NOT NULL
UNION ALL SELECT 'imsi_links', 'daily_uuid', link_uuid, daily_uuid
FROM imsi_links ANTI JOIN daily_usage USING (daily_uuid) WHERE daily_uuid IS NOT NULL"""

_UUID_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, value
    FROM (UNPIVOT {table} ON COLUMNS('_uuid$') INTO NAME column_name VALUE value)"""
    for table in ("file_registry", "monthly_usage", "daily_usage", "imsi_links")
)

STORED_UUID_AUDIT = f"""
SELECT table_name, column_name, count(*) AS value_count, count(malformed) AS malformed_count, min(malformed) AS example
FROM (
    SELECT *, if(regexp_full_match(value, '[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{3}}-[[:xdigit:]]{{12}}'),
                 NULL, value) AS malformed
    FROM ({_UUID_VALUES})
) GROUP BY ALL"""
