"""DuckDB SQL equivalents of the results returned by the ``usage`` jobs."""


def utc_month_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its UTC month."""
    return f"date_trunc('month', {timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_midnight_sql(day: str) -> str:
    """Return SQL that converts a date to a timestamp at midnight UTC."""
    return f"({day}::TIMESTAMP AT TIME ZONE 'UTC')"


def candidate_deals_sql(home: str, visitor: str, month: str) -> str:
    """Return the FROM and WHERE clauses that select the deals covering a network pair in a month."""
    return f"""FROM deals d
        WHERE list_contains(d.home_pmns, {home}) AND list_contains(d.visitor_pmns, {visitor})
          AND {utc_midnight_sql(month)} BETWEEN d.start_period AND d.end_period"""


def deal_in_force(home: str, visitor: str, month: str) -> str:
    """Return a scalar subquery for the UUID of the effective deal."""
    latest_contract = (
        "first(d.contract_uuid ORDER BY d.start_period DESC, d.contract_uuid)"
    )
    return f"(SELECT {latest_contract} {candidate_deals_sql(home, visitor, month)})"


# Distinct usage lines with their parsed month, destination class and rejection reason (null if rateable).
LINES = r"""
month_texts AS (
    SELECT *, trim(call_month, ' ') AS text,
        CASE WHEN regexp_full_match(text, '[0-9]{6}') THEN 'yyyymm'
             WHEN regexp_full_match(text, '(?s)[0-9]{8}([T ].*)?') THEN 'yyyymmdd'
             WHEN regexp_full_match(text, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN 'iso' END AS notation,
        CASE notation WHEN 'yyyymm' THEN text || '01'
                      WHEN 'yyyymmdd' THEN left(text, 8)
                      WHEN 'iso' THEN replace(left(text, 10), '-', '') END AS digits
    FROM (SELECT DISTINCT * FROM usage_lines)
),
lines AS (
    SELECT * EXCLUDE (text, digits),
        CASE WHEN digits[1:4] != '0000'
             THEN date_trunc('month', try_cast(concat_ws('-', digits[1:4], digits[5:6], digits[7:8]) AS DATE))::DATE
        END AS usage_month,
        CASE WHEN service_type IN ('sms', 'voice_mo', 'volte') THEN
            CASE WHEN NOT coalesce(regexp_full_match(home_country, '\p{Lu}{3}')
                                   AND regexp_full_match(destination_country, '\p{Lu}{3}')
                                   AND regexp_full_match(called_country_code, '\p{Lu}{3}'), false) THEN 'invalid'
                 WHEN called_country_code = home_country THEN 'home'
                 WHEN called_country_code = destination_country THEN 'local'
                 ELSE 'international' END
        END AS destination_class,
        CASE WHEN home_pmn_code IS NULL OR visitor_pmn_code IS NULL THEN 'no_pair'
             WHEN usage_month IS NULL THEN 'bad_month'
             WHEN destination_class = 'invalid' THEN 'bad_country' END AS reason
    FROM month_texts
),
placed AS (SELECT * FROM lines WHERE reason IS NULL OR reason = 'bad_country')"""


def _file_deals_sql(home: str, visitor: str) -> str:
    return f"""{LINES},
file_deals AS (
    SELECT *, {deal_in_force(home, visitor, "lookup_month")} AS contract_uuid,
        (SELECT count(*) {candidate_deals_sql(home, visitor, "lookup_month")}) AS candidate_count
    FROM (
        SELECT file_uuid, home_pmn_code, visitor_pmn_code, max(usage_month) AS lookup_month, count(*) AS line_count
        FROM lines WHERE reason IS DISTINCT FROM 'no_pair' GROUP BY ALL
    )
)"""


def _rated_lines_sql(direction: str, home: str, visitor: str) -> str:
    return f"""{_file_deals_sql(home, visitor)},
contracted AS (
    SELECT lines.*, contract_uuid FROM lines JOIN file_deals USING (file_uuid, home_pmn_code, visitor_pmn_code)
    WHERE reason IS NULL AND contract_uuid IS NOT NULL
),
offers AS (
    SELECT contract_uuid, 'iot' AS kind, entry_no, 0 AS rate_no, e.uuid, NULL AS rate_uuid,
        e.service, e.destination, e.serving_party, e.served_party
    FROM deals, unnest({direction}.iot_rates) WITH ORDINALITY entries(e, entry_no)
    UNION ALL
    SELECT contract_uuid, 'tap', entry_no, 0, e.uuid, NULL, e.service, e.destination, e.serving_party, e.served_party
    FROM deals, unnest({direction}.tap_rates) WITH ORDINALITY entries(e, entry_no)
    UNION ALL
    SELECT contract_uuid, 'commitment', entry_no, rate_no, e.uuid, r.uuid,
        r.service, e.destination, e.serving_party, e.served_party
    FROM deals, unnest({direction}.commitments) WITH ORDINALITY entries(e, entry_no),
        unnest(e.service_rates) WITH ORDINALITY rates(r, rate_no)
),
matches AS (
    SELECT line_id, kind, uuid, rate_uuid, service
    FROM contracted JOIN offers USING (contract_uuid)
    WHERE list_contains(serving_party, home_pmn_code) AND list_contains(served_party, visitor_pmn_code)
      AND service_type IN ('voice_mo', 'voice_mt', 'sms', 'data', 'volte')
      AND (service = service_type AND (destination_class IS NULL OR destination IN (destination_class, 'all'))
           OR service = 'data' AND service_type = 'volte')
    QUALIFY row_number() OVER (PARTITION BY line_id, kind ORDER BY service != service_type, entry_no, rate_no) = 1
),
rated AS (
    SELECT l.*, i.uuid AS service_uuid, c.uuid AS commitment_uuid, c.rate_uuid AS service_rate_uuid, t.uuid AS tap_uuid
    FROM contracted l
    LEFT JOIN (FROM matches WHERE kind = 'iot') i USING (line_id)
    LEFT JOIN (FROM matches WHERE kind = 'commitment') c USING (line_id)
    LEFT JOIN (FROM matches WHERE kind = 'tap') t USING (line_id)
)"""


FILE_DEALS = _file_deals_sql("home_pmn_code", "visitor_pmn_code")
RATED = _rated_lines_sql("inbound", "home_pmn_code", "visitor_pmn_code")

USAGE_MONTH_PARSE = f"""WITH {LINES}
SELECT call_month, if(usage_month IS NULL, 'rejected', notation) AS month_format, usage_month, count(*) AS line_count
FROM lines GROUP BY ALL"""

USAGE_QUARANTINE = f"WITH {LINES} SELECT line_id, file_uuid, reason FROM lines WHERE reason IS NOT NULL"

DESTINATION_CLASS_TOTALS = f"""WITH {LINES}
SELECT home_pmn_code, file_type, service_type, destination_class, count(*) AS line_count, sum(volume_charged) AS volume
FROM lines WHERE destination_class IS NOT NULL GROUP BY ALL"""

DOUBTFUL_LOCAL_TRAFFIC = f"""WITH {LINES}
SELECT file_uuid, service_type, count(*) AS local_lines,
    count(*) FILTER (abroad) AS doubtful_lines, sum(volume_charged) FILTER (abroad) AS doubtful_volume
FROM (SELECT *, left(upper(trim(visitor_pmn_code, ' ')), 3) != called_country_code AS abroad FROM lines)
WHERE destination_class = 'local' AND reason IS DISTINCT FROM 'no_pair' GROUP BY ALL HAVING doubtful_lines > 0"""

OPERATOR_PAIR_SPLIT = f"""WITH {LINES}
SELECT if(reason = 'no_pair', NULL, home_pmn_code) AS home_pmn_code,
    if(reason = 'no_pair', NULL, visitor_pmn_code) AS visitor_pmn_code,
    count(*) AS line_count, count(DISTINCT file_uuid) AS file_count,
    list_sort(list_distinct(list(service_type))) AS services,
    min(usage_month) AS first_month, max(usage_month) AS last_month
FROM lines GROUP BY 1, 2"""

PAIR_DEAL_LOOKUP = f"""WITH {FILE_DEALS}
SELECT file_uuid, home_pmn_code, visitor_pmn_code, lookup_month, contract_uuid, candidate_count, line_count
FROM file_deals"""

_RATING = """
SELECT line_id, contract_uuid, destination_class, service_uuid, commitment_uuid, service_rate_uuid, tap_uuid
FROM rated"""

USAGE_RATING = f"WITH {RATED} {_RATING}"

USAGE_RATING_OUTBOUND = f"WITH {_rated_lines_sql('outbound', 'visitor_pmn_code', 'home_pmn_code')} {_RATING}"

UNCOVERED_TRAFFIC = f"""WITH {FILE_DEALS},
uncovered AS (
    SELECT file_uuid, home_pmn_code, visitor_pmn_code,
        CASE WHEN lookup_month IS NULL THEN 'no_month'
             WHEN EXISTS (FROM deals WHERE list_contains(home_pmns, home_pmn_code)
                                       AND list_contains(visitor_pmns, visitor_pmn_code)) THEN 'out_of_period'
             WHEN EXISTS (FROM deals WHERE list_contains(home_pmns, visitor_pmn_code)
                                       AND list_contains(visitor_pmns, home_pmn_code)) THEN 'reverse_only'
             ELSE 'no_deal' END AS reason
    FROM file_deals WHERE contract_uuid IS NULL
)
SELECT home_pmn_code, visitor_pmn_code, currency_code, uncovered.reason,
    count(DISTINCT file_uuid) AS file_count, count(*) AS line_count, sum(charge_excluding_tax) AS charge
FROM lines JOIN uncovered USING (file_uuid, home_pmn_code, visitor_pmn_code) GROUP BY ALL"""

VOLTE_FALLBACK_USAGE = f"""WITH {RATED}
SELECT contract_uuid, kind, coalesce(service, 'none') AS matched_by,
    count(*) AS line_count, sum(volume_charged) AS volume
FROM (SELECT *, unnest(['iot', 'commitment', 'tap']) AS kind FROM contracted WHERE service_type = 'volte')
LEFT JOIN matches USING (line_id, kind) GROUP BY ALL"""

LATE_LINE_DEAL_MISMATCH = f"""WITH {LINES},
compared AS (
    SELECT line_id, usage_month, lookup_month,
        {deal_in_force("home_pmn_code", "visitor_pmn_code", "usage_month")} AS own_contract_uuid,
        {deal_in_force("home_pmn_code", "visitor_pmn_code", "lookup_month")} AS file_contract_uuid
    FROM (
        SELECT *, max(usage_month) OVER (PARTITION BY file_uuid, home_pmn_code, visitor_pmn_code) AS lookup_month
        FROM placed
    )
)
SELECT * FROM compared WHERE own_contract_uuid IS DISTINCT FROM file_contract_uuid"""
