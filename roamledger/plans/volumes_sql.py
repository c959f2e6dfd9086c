"""DuckDB reference queries for the jobs in ``volumes``."""

from roamledger.plans.monthly_sql import STORED

ITEMS = f"""{STORED},
items AS (
    SELECT * FROM (
        SELECT *, 'iot' AS kind, service_uuid AS item FROM stored WHERE service_uuid IS NOT NULL
        UNION ALL SELECT *, 'standard', service_type FROM stored WHERE service_uuid IS NULL
        UNION ALL SELECT *, 'commitment', commitment_uuid FROM stored WHERE commitment_uuid IS NOT NULL
        UNION ALL SELECT *, 'tap', tap_uuid FROM stored WHERE tap_uuid IS NOT NULL
    ) WHERE contract_uuid IS NOT NULL
)"""

CONTRACT_VOLUMES = f"""WITH {ITEMS}
SELECT contract_uuid, kind, item, sum(volume) AS volume, count(*) AS row_count FROM items GROUP BY ALL"""

UNUSED_DEAL_ENTRIES = f"""WITH {ITEMS},
used AS (
    SELECT contract_uuid, kind, item AS entry_uuid, count(*) AS row_count, sum(volume) AS volume
    FROM items WHERE kind != 'standard' GROUP BY ALL
),
agreed AS (
    SELECT contract_uuid, 'iot' AS kind, unnest(inbound.iot_rates).uuid AS entry_uuid FROM deals
    UNION SELECT contract_uuid, 'commitment', unnest(inbound.commitments).uuid FROM deals
    UNION SELECT contract_uuid, 'tap', unnest(inbound.tap_rates).uuid FROM deals
)
SELECT *, 'unused' AS status, 0::BIGINT AS row_count, 0::DOUBLE AS volume
FROM agreed ANTI JOIN used USING (contract_uuid, kind, entry_uuid)
UNION ALL
SELECT contract_uuid, kind, entry_uuid,
    if(contract_uuid IN (SELECT contract_uuid FROM deals), 'unknown_entry', 'unknown_contract'), row_count, volume
FROM used ANTI JOIN agreed USING (contract_uuid, kind, entry_uuid)"""

STANDARD_TERMS_SHARE = f"""WITH {STORED}
SELECT *, if(volume < 0.005, NULL, standard_volume / volume) AS standard_share
FROM (
    SELECT hpmn, usage_month, service_type, sum(volume) AS volume,
        coalesce(sum(volume) FILTER (contract_uuid IS NOT NULL AND service_uuid IS NULL), 0) AS standard_volume,
        coalesce(sum(volume) FILTER (contract_uuid IS NULL), 0) AS uncontracted_volume
    FROM stored GROUP BY ALL
)"""

VOLUME_TRENDS = f"""WITH {STORED},
series AS (SELECT hpmn, vpmn, service_type, usage_month, sum(volume) AS volume FROM stored GROUP BY ALL),
earlier AS (
    SELECT a.*, b.volume AS earlier_volume, date_diff('month', b.usage_month, a.usage_month) AS months_back
    FROM series a JOIN series b USING (hpmn, vpmn, service_type)
)
SELECT hpmn, vpmn, service_type, usage_month, max(volume) AS volume,
    max(earlier_volume) FILTER (months_back = 1) AS previous_month_volume,
    max(earlier_volume) FILTER (months_back = 12) AS previous_year_volume,
    avg(earlier_volume) FILTER (months_back BETWEEN 0 AND 2) AS trailing_mean
FROM earlier GROUP BY ALL"""

MISSING_REPORT_MONTHS = f"""WITH {STORED},
pairs AS (
    SELECT hpmn, vpmn, min(usage_month) AS first_month, (SELECT max(usage_month) FROM stored) AS latest
    FROM stored WHERE hpmn != '' AND vpmn != '' GROUP BY hpmn, vpmn
),
lacking AS (
    SELECT *, date_diff('month', first_month, usage_month)
              - row_number() OVER (PARTITION BY hpmn, vpmn ORDER BY usage_month) AS run
    FROM (SELECT *, unnest(generate_series(first_month, latest, INTERVAL 1 MONTH))::DATE AS usage_month FROM pairs)
    ANTI JOIN stored USING (hpmn, vpmn, usage_month)
)
SELECT hpmn, vpmn, min(usage_month) AS first_missing, max(usage_month) AS last_missing,
    count(*)::INT AS month_count, bool_or(usage_month = latest) AS still_missing
FROM lacking GROUP BY hpmn, vpmn, run"""

SUBSCRIBER_USAGE = f"""{STORED},
sightings AS (
    SELECT trim(imsi, ' ') AS imsi, stored.* FROM imsi_links JOIN stored USING (monthly_uuid)
    WHERE regexp_full_match(trim(imsi, ' '), '[0-9]{{15}}')
)"""

ROAMERS_PER_CONTRACT = f"""WITH {SUBSCRIBER_USAGE}
SELECT contract_uuid, usage_month, count(DISTINCT imsi) AS roamers,
    count(DISTINCT imsi) FILTER (usage_month = first_seen) AS new_roamers
FROM (SELECT *, min(usage_month) OVER (PARTITION BY contract_uuid, imsi) AS first_seen FROM sightings)
WHERE contract_uuid IS NOT NULL GROUP BY ALL"""

PERMANENT_ROAMERS = f"""WITH {SUBSCRIBER_USAGE},
present AS (
    SELECT *, year(usage_month) * 12 + month(usage_month)
              - row_number() OVER (PARTITION BY imsi, vpmn ORDER BY usage_month) AS run
    FROM (SELECT DISTINCT imsi, vpmn, usage_month FROM sightings WHERE vpmn != '')
)
SELECT imsi, vpmn, min(usage_month) AS first_month, max(usage_month) AS last_month, count(*)::INT AS month_count
FROM present GROUP BY imsi, vpmn, run HAVING count(*) >= 4"""

# The exact counts that ``approx_distinct_roamers`` estimates.
EXACT_DISTINCT_ROAMERS = f"""WITH {SUBSCRIBER_USAGE}
SELECT hpmn, usage_month, count(DISTINCT imsi) AS roamers
FROM sightings GROUP BY GROUPING SETS ((hpmn, usage_month), (hpmn))"""
