"""DuckDB reference queries for the expected output of the ``deals`` jobs."""

_ENTRIES = """
sides AS (
    SELECT contract_uuid, unnest(['inbound', 'outbound', 'client_to_partner', 'partner_to_client']) AS side_name,
        unnest([inbound, outbound, client_to_partner, partner_to_client]) AS side
    FROM deals
),
tariffs AS (
    SELECT sides.*, e, (n - 1)::INT AS entry_no, format('{}.iot_rates[{}]', side_name, n - 1) AS path
    FROM sides, unnest(side.iot_rates) WITH ORDINALITY entries(e, n)
),
commitments AS (
    SELECT sides.*, e, (n - 1)::INT AS entry_no, format('{}.commitments[{}]', side_name, n - 1) AS path
    FROM sides, unnest(side.commitments) WITH ORDINALITY entries(e, n)
),
defaults AS (
    SELECT sides.*, e, (n - 1)::INT AS entry_no, format('{}.tap_rates[{}]', side_name, n - 1) AS path
    FROM sides, unnest(side.tap_rates) WITH ORDINALITY entries(e, n)
),
tiers AS (
    SELECT tariffs.* REPLACE (format('{}.tiers[{}]', path, n - 1) AS path), i, (n - 1)::INT AS item_no
    FROM tariffs, unnest(e.tiers) WITH ORDINALITY items(i, n)
),
service_rates AS (
    SELECT commitments.* REPLACE (format('{}.service_rates[{}]', path, n - 1) AS path), i, (n - 1)::INT AS item_no
    FROM commitments, unnest(e.service_rates) WITH ORDINALITY items(i, n)
)"""

DEAL_DOMAIN_WARNINGS = f"""WITH {_ENTRIES},
objects AS (
    SELECT contract_uuid, path, e.* FROM tariffs
    UNION ALL BY NAME SELECT contract_uuid, path, e.* FROM commitments
    UNION ALL BY NAME SELECT contract_uuid, path, e.* FROM defaults
    UNION ALL BY NAME SELECT contract_uuid, path, i.* FROM tiers
    UNION ALL BY NAME SELECT contract_uuid, path, i.* FROM service_rates
)
SELECT contract_uuid, path || '.service' AS field_path, 'unknown_service' AS warning, service AS found_text
FROM objects WHERE service NOT IN ('voice_mo', 'voice_mt', 'sms', 'data', 'volte')
UNION ALL SELECT contract_uuid, path || '.destination', 'unknown_destination', destination
FROM objects WHERE destination NOT IN ('home', 'local', 'international', 'all')
UNION ALL SELECT contract_uuid, path || '.' || name, 'unknown_unit', value
FROM (UNPIVOT objects ON rate_type, charge_type, threshold_type, volume_type, balanced_rate_type)
WHERE value NOT IN ('seconds', 'minutes', 'sms', 'KB', 'MB', 'GB', 'TB')
UNION ALL SELECT contract_uuid, path || '.' || name, 'unit_not_positive', NULL
FROM (UNPIVOT objects ON rate_unit, charge_unit, balanced_rate_unit) WHERE value <= 0
UNION ALL SELECT contract_uuid, path || '.rate', 'rate_rises', NULL
FROM tiers WHERE item_no > 0 AND i.rate > e.tiers[item_no].rate
    AND i.rate_unit = e.tiers[item_no].rate_unit AND i.rate_type = e.tiers[item_no].rate_type"""

DEAL_SERVICE_DESTINATIONS = f"""WITH {_ENTRIES},
named AS (
    SELECT contract_uuid, side_name, 'iot' AS kind, e.service, entry_no,
        if(e.destination = 'all' AND entry_no > min(entry_no) OVER (PARTITION BY contract_uuid, side_name, e.service),
           ['home', 'local', 'international'], [e.destination]) AS names
    FROM tariffs
    UNION ALL SELECT contract_uuid, side_name, 'commitment', i.service, entry_no, [e.destination] FROM service_rates
    UNION ALL SELECT contract_uuid, side_name, 'tap', e.service, entry_no, [e.destination] FROM defaults
)
SELECT contract_uuid, side_name, kind, service, flatten(list(names ORDER BY entry_no)) AS destinations
FROM named GROUP BY ALL"""

DEAL_RATE_CARD = f"""WITH {_ENTRIES},
prices AS (
    SELECT contract_uuid, side_name, 'tier' AS kind, entry_no, item_no, e.service, e.destination,
        i.rate, i.rate_unit, i.rate_type, side.currency_code, side.tax
    FROM tiers
    UNION ALL SELECT contract_uuid, side_name, 'balanced', entry_no, 0, e.service, e.destination,
        e.balanced_rate, e.balanced_rate_unit, e.balanced_rate_type, side.currency_code, side.tax
    FROM tariffs WHERE e.model_type = 'balanced'
    UNION ALL SELECT contract_uuid, side_name, 'commitment', entry_no, item_no, i.service, e.destination,
        i.rate, i.rate_unit, i.rate_type, side.currency_code, side.tax
    FROM service_rates
    UNION ALL SELECT contract_uuid, side_name, 'tap', entry_no, 0, e.service, e.destination,
        e.rate, e.rate_unit, e.rate_type, side.tap_rate_currency_code, coalesce(side.tap_rate_tax, side.tax)
    FROM defaults
)
SELECT contract_uuid, side_name, kind, entry_no, item_no, service, destination,
    rate / nullif(rate_unit, 0) * CASE
        WHEN rate_type = 'seconds' THEN 60 WHEN rate_type IN ('minutes', 'sms', 'MB') THEN 1
        WHEN rate_type = 'KB' THEN 1024 WHEN rate_type = 'GB' THEN 1 / 1024
        WHEN rate_type = 'TB' THEN 1 / 1024 / 1024 END AS effective_rate,
    CASE WHEN rate_type IN ('seconds', 'minutes') THEN 'minute' WHEN rate_type = 'sms' THEN 'sms'
         WHEN rate_type IN ('KB', 'MB', 'GB', 'TB') THEN 'MB' END AS per_unit,
    currency_code, tax
FROM prices"""

DEAL_VIEWER_FORM = """WITH
viewers AS (
    SELECT *, unnest(['client', 'partner']) AS viewer, unnest([client_uuid, partner_uuid]) AS viewer_uuid,
        [e.uuid FOR e IN partner_to_client.iot_rates] AS to_client,
        [e.uuid FOR e IN client_to_partner.iot_rates] AS to_partner
    FROM deals WHERE client_to_partner IS NOT NULL OR partner_to_client IS NOT NULL
),
seen AS (
    SELECT *, if(viewer_uuid = client_uuid, to_client, to_partner) AS inbound_iot_uuids,
        if(viewer_uuid = client_uuid, to_partner, to_client) AS outbound_iot_uuids
    FROM viewers
)
SELECT contract_uuid, viewer, viewer_uuid,
    if(laterality = 'unilateral', if(inbound_iot_uuids IS NULL, 'outbound', 'inbound'), direction) AS direction,
    inbound_iot_uuids, outbound_iot_uuids
FROM seen"""

DEAL_PERIOD_OVERLAPS = """
SELECT a.contract_uuid AS contract_a, b.contract_uuid AS contract_b,
    greatest(a.start_period, b.start_period) AT TIME ZONE 'UTC' AS overlap_start,
    least(a.end_period, b.end_period) AT TIME ZONE 'UTC' AS overlap_end,
    len(list_intersect(a.home_pmns, b.home_pmns)) * len(list_intersect(a.visitor_pmns, b.visitor_pmns)) AS shared_pairs
FROM deals a JOIN deals b ON a.start_period <= b.end_period AND b.start_period <= a.end_period
WHERE contract_a < contract_b AND shared_pairs > 0"""

_COVERED = """
covered AS (
    SELECT DISTINCT contract_uuid, start_period, end_period, hpmn, vpmn
    FROM deals, unnest(home_pmns) homes(hpmn), unnest(visitor_pmns) visitors(vpmn)
    WHERE hpmn IS NOT NULL AND vpmn IS NOT NULL
)"""

_FIRST_MATCHES = f"""{_ENTRIES}, {_COVERED},
traffic AS (
    SELECT *, unnest(if(service_type IN ('data', 'voice_mt'), [NULL], ['home', 'local', 'international'])) AS class
    FROM (SELECT contract_uuid, hpmn, vpmn, unnest(['voice_mo', 'voice_mt', 'sms', 'data', 'volte']) AS service_type
          FROM covered JOIN deals USING (contract_uuid) WHERE inbound IS NOT NULL)
),
offers AS (
    FROM (SELECT contract_uuid, side_name, 'iot' AS kind, entry_no, e.* FROM tariffs
          UNION ALL BY NAME SELECT contract_uuid, side_name, 'tap' AS kind, entry_no, e.* FROM defaults
          UNION ALL BY NAME
          SELECT contract_uuid, side_name, 'commitment' AS kind, entry_no, e.*, i.service FROM service_rates)
    WHERE side_name = 'inbound'
),
matches AS (
    SELECT t.*, kind, first(uuid ORDER BY service != service_type, entry_no) AS entry_uuid
    FROM traffic t LEFT JOIN offers o
        ON o.contract_uuid = t.contract_uuid AND hpmn IN serving_party AND vpmn IN served_party
        AND (service = service_type AND (class IS NULL OR destination IN (class, 'all'))
             OR service = 'data' AND service_type = 'volte')
    GROUP BY ALL
)"""

DEAL_PRICING_GAPS = f"""WITH {_FIRST_MATCHES}
SELECT contract_uuid, service_type, class AS destination_class, count(DISTINCT (hpmn, vpmn)) AS covered_pairs,
    covered_pairs - count(*) FILTER (kind = 'iot') AS pairs_without_tariff,
    covered_pairs - count(DISTINCT (hpmn, vpmn)) FILTER (kind IN ('iot', 'tap')) AS pairs_without_price
FROM matches GROUP BY contract_uuid, service_type, class HAVING pairs_without_tariff > 0"""

UNREACHABLE_DEAL_ENTRIES = f"""WITH {_FIRST_MATCHES}
SELECT contract_uuid, 'iot' AS kind, unnest(inbound.iot_rates).uuid AS entry_uuid FROM deals
UNION SELECT contract_uuid, 'commitment', unnest(inbound.commitments).uuid FROM deals
UNION SELECT contract_uuid, 'tap', unnest(inbound.tap_rates).uuid FROM deals
EXCEPT SELECT contract_uuid, kind, entry_uuid FROM matches"""

DEAL_COVERAGE_GAPS = f"""WITH {_COVERED}
SELECT hpmn, vpmn, max(earlier.end_period) AT TIME ZONE 'UTC' AS gap_start,
    later.start_period AT TIME ZONE 'UTC' AS gap_end
FROM covered later JOIN covered earlier USING (hpmn, vpmn)
WHERE earlier.start_period < later.start_period
GROUP BY hpmn, vpmn, later.start_period HAVING gap_end > gap_start + INTERVAL 1 SECOND"""

DEAL_EXPIRY_ALERTS = f"""WITH {_COVERED},
staged AS (
    SELECT contract_uuid, TIMESTAMPTZ '2025-11-15 00:00:00+00' AS as_of,
        CASE WHEN start_period > as_of THEN 'awaiting_start'
             WHEN end_period < as_of THEN 'finished' ELSE 'live' END AS stage,
        stage = 'live' AND end_period <= as_of + 60 * INTERVAL 24 HOURS AS finishing
    FROM deals
),
left_open AS (
    SELECT contract_uuid, count(*) AS pairs FROM covered own
    WHERE NOT EXISTS (
        FROM covered other WHERE other.hpmn = own.hpmn AND other.vpmn = own.vpmn
            AND own.end_period + INTERVAL 1 SECOND BETWEEN other.start_period AND other.end_period)
    GROUP BY ALL
)
SELECT contract_uuid, stage, finishing, if(finishing, coalesce(pairs, 0), NULL) AS pairs_at_risk
FROM staged LEFT JOIN left_open USING (contract_uuid)"""

DEAL_RENEWAL_CHAINS = """WITH RECURSIVE
terms AS (
    SELECT contract_uuid, start_period, end_period,
        [list_sort(list_distinct(home_pmns)), list_sort(list_distinct(visitor_pmns))] AS parties
    FROM deals
),
links AS (
    SELECT contract_uuid, start_period,
        (SELECT first(p.contract_uuid ORDER BY p.start_period DESC, p.contract_uuid) FROM terms p
         WHERE p.parties = t.parties AND p.start_period < t.start_period
           AND p.end_period >= t.start_period - INTERVAL 24 HOURS) AS predecessor_uuid
    FROM terms t
),
chains AS (
    SELECT contract_uuid, predecessor_uuid, contract_uuid AS root_uuid, 0 AS renewal_no,
        start_period AT TIME ZONE 'UTC' AS partners_since
    FROM links WHERE predecessor_uuid IS NULL
    UNION ALL
    SELECT l.contract_uuid, l.predecessor_uuid, c.root_uuid, c.renewal_no + 1, c.partners_since
    FROM links l JOIN chains c ON l.predecessor_uuid = c.contract_uuid
)
SELECT * FROM chains"""

OPERATOR_GROUPS = """WITH RECURSIVE
members AS (
    SELECT DISTINCT list_no, pmn
    FROM (SELECT contract_uuid || '/home' AS list_no, unnest(home_pmns) AS pmn FROM deals
          UNION ALL SELECT contract_uuid || '/visitor', unnest(visitor_pmns) FROM deals)
    WHERE pmn IS NOT NULL
),
links AS (SELECT DISTINCT a.pmn AS one, b.pmn AS other FROM members a JOIN members b USING (list_no)),
reach AS (
    SELECT one AS pmn, other AS reached FROM links
    UNION SELECT pmn, other FROM reach JOIN links ON one = reached
)
SELECT pmn, min(reached) AS group_pmn, count(*) AS group_size FROM reach GROUP BY pmn"""
