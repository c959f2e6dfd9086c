"""DuckDB reference queries for the jobs in ``attainment``."""

from roamledger.plans.monthly_sql import STORED
from roamledger.plans.usage_sql import LINES, RATED, utc_midnight_sql, utc_month_sql


def size(unit: str) -> str:
    """Return SQL for the conversion factor from ``unit`` to base units."""
    return f"""(CASE {unit} WHEN 'seconds' THEN 1 / 60 WHEN 'minutes' THEN 1 WHEN 'sms' THEN 1 WHEN 'KB' THEN 1
        WHEN 'MB' THEN 1024 WHEN 'GB' THEN pow(1024, 2) WHEN 'TB' THEN pow(1024, 3) END)"""


def _unit_price_sql(rate: str) -> str:
    return f"({rate} / nullif({rate}_unit, 0) / {size(f'{rate}_type')})"


def inbound_entries_sql(entries_field: str, entry_id_col: str) -> str:
    """Return SQL that unnests an inbound list into entries ``e``, each with its index and stored volume (``used``)."""
    return f"""(
    SELECT d.*, e, (position - 1)::INT AS entry_no,
        (SELECT coalesce(sum(m.volume), 0) FROM monthly_usage m
         WHERE m.contract_uuid = d.contract_uuid AND m.{entry_id_col} = e.uuid) AS used
    FROM deals d, unnest(d.inbound.{entries_field}) WITH ORDINALITY entries(e, position)
)"""


_TIERS = f"""
tariffs AS {inbound_entries_sql("iot_rates", "service_uuid")},
bounds AS (
    SELECT contract_uuid, entry_no, (position - 1)::INT AS tier_no, e.uuid, e.service, e.back_to_first,
        inbound.currency_code, round(used, 4) AS volume_achieved, {_unit_price_sql("t.rate")} AS price,
        if(t.threshold IS NULL, 0, round(t.threshold * {size("t.threshold_type")}, 4)) AS bound
    FROM tariffs, unnest(e.tiers) WITH ORDINALITY tiers(t, position)
),
tiers AS (
    SELECT *,
        coalesce(max(if(bound <= volume_achieved AND volume_achieved > 0, tier_no, NULL)) OVER tariff, -1)
            AS tier_achieved,
        greatest(0, least(volume_achieved, min(bound) OVER later_tiers) - bound) AS tier_volume
    FROM bounds
    WINDOW tariff AS (PARTITION BY contract_uuid, entry_no),
        later_tiers AS (tariff ORDER BY tier_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY count(bound) OVER tariff = count(*) OVER tariff
),
charges AS (
    SELECT contract_uuid, entry_no, uuid, service, currency_code, volume_achieved, tier_achieved,
        if(count(amount) = count(*), sum(amount), NULL) AS charge
    FROM (
        SELECT *, CASE WHEN tier_achieved = -1 THEN 0
                       WHEN back_to_first THEN if(tier_no = tier_achieved, volume_achieved * price, 0)
                       ELSE if(tier_volume > 0, tier_volume * price, 0) END AS amount
        FROM tiers
    ) GROUP BY ALL
)"""

_COMMITMENTS = f"""
commitments AS {inbound_entries_sql("commitments", "commitment_uuid")},
priced_rows AS (
    SELECT c.contract_uuid, entry_no, e.amount, m.volume,
        coalesce(list_filter(e.service_rates, lambda s: s.service = m.service_type)[1],
                 list_filter(e.service_rates, lambda s: s.service = 'data' AND m.service_type = 'volte')[1]) AS r
    FROM (FROM commitments WHERE e.commitment_type = 'financial') c
    LEFT JOIN monthly_usage m ON m.contract_uuid = c.contract_uuid AND m.commitment_uuid = e.uuid
),
financial AS (
    SELECT contract_uuid, entry_no, amount, coalesce(sum(volume * {_unit_price_sql("r.rate")}), 0) AS amount_achieved,
        count(volume) FILTER ({_unit_price_sql("r.rate")} IS NULL) AS unpriced_rows, amount_achieved >= amount AS met
    FROM priced_rows GROUP BY contract_uuid, entry_no, amount
),
by_volume AS (
    SELECT contract_uuid, entry_no, e.volume AS committed_volume, e.volume_type,
        round(used, 4) / {size("e.volume_type")} AS volume_achieved, volume_achieved >= e.volume AS met,
        if(met, 0, (e.volume * {size("e.volume_type")} - round(used, 4))
                   * {_unit_price_sql("e.service_rates[1].rate")}) AS shortfall_charge
    FROM commitments WHERE e.commitment_type = 'volume'
)"""

_DEFAULTS = f"""
defaults AS (
    SELECT contract_uuid, entry_no, e.uuid, inbound.tap_rate_currency_code AS currency_code, used AS volume,
        if(e.charge_unit > 0, e.charge_unit * {size("e.charge_type")}, NULL) AS step, {_unit_price_sql("e.rate")} AS price,
        ceil((used - 0.00001) / step) * step AS chargeable, chargeable * price AS paid
    FROM {inbound_entries_sql("tap_rates", "tap_uuid")}
)"""

TIER_ATTAINMENT = f"""WITH {_TIERS}
SELECT contract_uuid, entry_no, tier_no, volume_achieved, tier_achieved, tier_volume FROM tiers"""

TIERED_CHARGES = f"WITH {_TIERS} SELECT * EXCLUDE (uuid) FROM charges"

FINANCIAL_COMMITMENT_ATTAINMENT = f"WITH {_COMMITMENTS} SELECT * FROM financial"

VOLUME_COMMITMENT_ATTAINMENT = f"WITH {_COMMITMENTS} SELECT * FROM by_volume"

TAP_CHARGES = f"WITH {_DEFAULTS} SELECT contract_uuid, entry_no, currency_code, volume, chargeable, paid FROM defaults"

TIER_CROSSING_MONTHS = f"""WITH {STORED},
bounds AS (
    SELECT contract_uuid, entry_no, (position - 1)::INT AS tier_no, e.uuid AS service_uuid,
        round(t.threshold * {size("t.threshold_type")}, 4) AS bound
    FROM {inbound_entries_sql("iot_rates", "service_uuid")}, unnest(e.tiers) WITH ORDINALITY tiers(t, position)
    WHERE t.threshold > 0 AND bound IS NOT NULL
),
totals AS (
    SELECT contract_uuid, service_uuid, usage_month,
        round(sum(sum(volume)) OVER (PARTITION BY contract_uuid, service_uuid ORDER BY usage_month), 4) AS total
    FROM stored GROUP BY contract_uuid, service_uuid, usage_month
)
SELECT contract_uuid, entry_no, tier_no, min(usage_month) FILTER (total >= bound) AS crossed_month,
    arg_min(total, usage_month) FILTER (total >= bound) AS running_volume
FROM bounds LEFT JOIN totals USING (contract_uuid, service_uuid) GROUP BY ALL"""

COMMITMENT_BURN_UP = f"""WITH {STORED},
months AS (
    SELECT *, e.uuid AS commitment_uuid,
        unnest(generate_series({utc_month_sql("start_period")}, {utc_month_sql("end_period")}, INTERVAL 1 MONTH))::DATE
            AS usage_month
    FROM {inbound_entries_sql("commitments", "commitment_uuid")} WHERE e.commitment_type = 'volume'
),
totals AS (SELECT contract_uuid, commitment_uuid, usage_month, sum(volume) AS total FROM stored GROUP BY ALL)
SELECT contract_uuid, entry_no, usage_month, coalesce(total, 0) AS month_volume,
    sum(coalesce(total, 0)) OVER so_far AS running_volume,
    row_number() OVER so_far / count(*) OVER commitment * e.volume * {size("e.volume_type")} AS pace_volume
FROM months LEFT JOIN totals USING (contract_uuid, commitment_uuid, usage_month)
WHERE {utc_midnight_sql("usage_month")} BETWEEN start_period AND end_period
WINDOW commitment AS (PARTITION BY contract_uuid, entry_no), so_far AS (commitment ORDER BY usage_month)"""

DISCOUNT_SAVINGS = f"""WITH {_TIERS}, {_DEFAULTS},
negotiated AS (
    SELECT contract_uuid, uuid AS service_uuid, currency_code, charge / volume_achieved AS negotiated_price
    FROM charges JOIN (SELECT contract_uuid, e.uuid, min(entry_no) AS entry_no FROM tariffs GROUP BY ALL)
        USING (contract_uuid, uuid, entry_no)
    WHERE volume_achieved > 0
),
first_defaults AS (
    SELECT contract_uuid, uuid AS tap_uuid, currency_code, price FROM defaults
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY contract_uuid, uuid)
)
SELECT contract_uuid, currency_code, count(*) AS row_count, sum(volume * negotiated_price) AS negotiated_charge,
    sum(volume * price) AS default_charge, default_charge - negotiated_charge AS saving
FROM monthly_usage JOIN negotiated USING (contract_uuid, service_uuid)
JOIN first_defaults USING (contract_uuid, tap_uuid, currency_code)
WHERE negotiated_price IS NOT NULL AND price IS NOT NULL GROUP BY contract_uuid, currency_code"""

ENHANCED_DEAL_REPORT = f"""WITH {_TIERS}, {_COMMITMENTS}, {_DEFAULTS}
SELECT contract_uuid, 'iot' AS kind, entry_no, e.uuid AS entry_uuid, volume_achieved AS achieved, tier_achieved
FROM tariffs LEFT JOIN charges USING (contract_uuid, entry_no)
UNION ALL BY NAME
SELECT contract_uuid, 'financial' AS kind, entry_no, e.uuid AS entry_uuid, amount_achieved AS achieved, met
FROM commitments JOIN financial USING (contract_uuid, entry_no)
UNION ALL BY NAME
SELECT contract_uuid, 'volume' AS kind, entry_no, e.uuid AS entry_uuid, volume_achieved AS achieved, met
FROM commitments JOIN by_volume USING (contract_uuid, entry_no)
UNION ALL BY NAME
SELECT contract_uuid, 'tap' AS kind, entry_no, uuid AS entry_uuid, volume AS achieved, chargeable, paid FROM defaults"""

BALANCED_TRAFFIC_SETTLEMENT = f"""WITH {LINES},
sums AS (
    SELECT contract_uuid, entry_no, {_unit_price_sql("e.balanced_rate")} AS price,
        round(coalesce(sum(volume_charged) FILTER (list_contains(e.serving_party, home_pmn_code)
            AND list_contains(e.served_party, visitor_pmn_code)), 0), 4) AS forward_volume,
        round(coalesce(sum(volume_charged) FILTER (list_contains(e.serving_party, visitor_pmn_code)
            AND list_contains(e.served_party, home_pmn_code)), 0), 4) AS return_volume
    FROM (FROM {inbound_entries_sql("iot_rates", "service_uuid")} WHERE e.model_type = 'balanced')
    LEFT JOIN (FROM placed WHERE file_type = 'home')
        ON service_type = e.service AND {utc_midnight_sql("usage_month")} BETWEEN start_period AND end_period
    GROUP BY ALL
)
SELECT * EXCLUDE (price), greatest(0, least(forward_volume, return_volume)) AS balanced_volume,
    forward_volume - balanced_volume AS excess_volume, balanced_volume * price AS balanced_charge
FROM sums"""

DEFAULT_TARIFF_OVERCHARGES = f"""WITH {RATED},
claims AS (
    SELECT rated.*, inbound.tap_rates[list_position([entry.uuid FOR entry IN inbound.tap_rates], tap_uuid)] AS e
    FROM rated JOIN deals USING (contract_uuid)
    WHERE file_type = 'visiting' AND currency_code = inbound.tap_rate_currency_code
)
SELECT contract_uuid, tap_uuid, usage_month, currency_code, count(*) AS line_count, sum(volume_charged) AS volume,
    sum(charge_excluding_tax) AS claimed_charge, sum(volume_charged * {_unit_price_sql("e.rate")}) AS tariff_charge,
    claimed_charge - tariff_charge AS overcharge
FROM claims WHERE {_unit_price_sql("e.rate")} IS NOT NULL
GROUP BY contract_uuid, tap_uuid, usage_month, currency_code"""
