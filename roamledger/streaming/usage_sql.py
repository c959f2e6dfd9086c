"""DuckDB reference queries for the results of the ``usage`` streams after all input has been processed."""

from roamledger.plans.attainment_sql import inbound_entries_sql, size
from roamledger.plans.usage_sql import LINES, deal_in_force

STREAM_MONTHLY_UPSERT = f"""WITH {LINES}
SELECT *, {deal_in_force("hpmn", "vpmn", "usage_month")} AS contract_uuid
FROM (
    SELECT file_uuid, usage_month, home_pmn_code AS hpmn, visitor_pmn_code AS vpmn,
        coalesce(service_type, '') AS service_type, max(line_id) AS line_id, arg_max(volume_charged, line_id) AS volume
    FROM placed GROUP BY ALL
)"""

STREAM_PAY_RECEIVE_MATCH = f"""WITH {LINES}
SELECT *, CASE WHEN visiting_received_at IS NULL THEN 'home_only' WHEN home_received_at IS NULL THEN 'visiting_only'
               WHEN home_received_at BETWEEN visiting_received_at - INTERVAL 30 DAYS
                                         AND visiting_received_at + INTERVAL 30 DAYS THEN 'matched'
               ELSE 'matched_late' END AS status
FROM (
    SELECT home_pmn_code, visitor_pmn_code, usage_month,
        min(received_at AT TIME ZONE 'UTC') FILTER (file_type = 'home') AS home_received_at,
        min(received_at AT TIME ZONE 'UTC') FILTER (file_type = 'visiting') AS visiting_received_at
    FROM placed WHERE file_type IN ('home', 'visiting') GROUP BY ALL
)"""

STREAM_COMMITMENT_ALERTS = f"""WITH
days AS (
    SELECT contract_uuid, entry_no, e.volume * {size("e.volume_type")} AS target,
        (usage_day AT TIME ZONE 'UTC')::DATE AS day, sum(daily_usage.volume) AS volume
    FROM {inbound_entries_sql("commitments", "commitment_uuid")} JOIN daily_usage ON commitment_uuid = e.uuid
    WHERE e.commitment_type = 'volume' AND e.volume > 0 AND usage_day BETWEEN start_period AND end_period
    GROUP BY ALL
),
totals AS (SELECT *, round(sum(volume) OVER (PARTITION BY contract_uuid, entry_no ORDER BY day), 4) AS total FROM days)
SELECT contract_uuid, entry_no, level_pct, min(day) AS reached_on, arg_min(total, day) AS running_volume
FROM (SELECT *, unnest([50, 80, 100]) AS level_pct FROM totals)
WHERE total >= round(target * level_pct / 100, 4) GROUP BY ALL"""
