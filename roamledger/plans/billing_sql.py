"""DuckDB reference queries for the expected output of the ``billing`` jobs."""

from roamledger.plans.usage_sql import LINES

PAY_RECEIVE_RECONCILIATION = f"""WITH {LINES}
SELECT *, CASE WHEN visiting_volume IS NULL THEN 'home_only' WHEN home_volume IS NULL THEN 'visiting_only'
               WHEN abs(home_volume - visiting_volume) >= 0.005 THEN 'volume_differs'
               WHEN abs(home_charge - visiting_charge) >= 0.005 THEN 'charge_differs' ELSE 'agreed' END AS status
FROM (
    SELECT home_pmn_code, visitor_pmn_code, usage_month, service_type, currency_code,
        sum(volume_charged) FILTER (file_type = 'home') AS home_volume,
        sum(volume_charged) FILTER (file_type = 'visiting') AS visiting_volume,
        sum(charge_excluding_tax) FILTER (file_type = 'home') AS home_charge,
        sum(charge_excluding_tax) FILTER (file_type = 'visiting') AS visiting_charge
    FROM placed WHERE file_type IN ('home', 'visiting') GROUP BY ALL
)"""

BILATERAL_NET_POSITIONS = f"""WITH {LINES},
claims AS (
    SELECT *, least(home_pmn_code, visitor_pmn_code) AS network_a,
        greatest(home_pmn_code, visitor_pmn_code) AS network_b
    FROM placed WHERE file_type = 'visiting' AND home_pmn_code != visitor_pmn_code
)
SELECT *, abs(a_owes - b_owes) AS net_amount,
    CASE WHEN a_owes > b_owes THEN network_a WHEN a_owes < b_owes THEN network_b END AS payer
FROM (
    SELECT network_a, network_b, usage_month, currency_code,
        round(coalesce(sum(charge_excluding_tax) FILTER (home_pmn_code = network_a), 0), 4) AS a_owes,
        round(coalesce(sum(charge_excluding_tax) FILTER (home_pmn_code = network_b), 0), 4) AS b_owes
    FROM claims GROUP BY ALL
)"""

TOP_PARTNERS = f"""WITH {LINES},
charges AS (
    SELECT home_pmn_code, currency_code, visitor_pmn_code, round(sum(charge_excluding_tax), 4) AS charge
    FROM lines WHERE file_type = 'home' AND reason IS DISTINCT FROM 'no_pair' AND currency_code IS NOT NULL GROUP BY ALL
)
SELECT home_pmn_code, currency_code,
    (row_number() OVER (payer ORDER BY charge DESC, visitor_pmn_code))::INT AS partner_rank, visitor_pmn_code, charge,
    if(sum(charge) OVER payer < 0.005, NULL, charge / sum(charge) OVER payer) AS charge_share
FROM charges WINDOW payer AS (PARTITION BY home_pmn_code, currency_code) QUALIFY partner_rank <= 5"""

USAGE_ROLLUP = """
SELECT file_type, currency_code, service_type,
    (3 - grouping(home_country) - grouping(home_pmn_code) - grouping(visitor_pmn_code))::INT AS detail_level,
    home_country, home_pmn_code, visitor_pmn_code, count(*) AS line_count, sum(volume_charged) AS volume,
    sum(charge_excluding_tax) AS charge_excluding_tax, sum(charge_including_tax) AS charge_including_tax
FROM (SELECT DISTINCT * FROM usage_lines)
GROUP BY file_type, currency_code, service_type, ROLLUP (home_country, home_pmn_code, visitor_pmn_code)"""

PARTNER_STATEMENT = f"""WITH {LINES}
SELECT visitor_pmn_code, home_pmn_code, usage_month, currency_code,
    coalesce(sum(charge_excluding_tax) FILTER (service_type = 'voice_mo'), 0) AS voice_mo_charge,
    coalesce(sum(charge_excluding_tax) FILTER (service_type = 'voice_mt'), 0) AS voice_mt_charge,
    coalesce(sum(charge_excluding_tax) FILTER (service_type = 'sms'), 0) AS sms_charge,
    coalesce(sum(charge_excluding_tax) FILTER (service_type = 'data'), 0) AS data_charge,
    coalesce(sum(charge_excluding_tax) FILTER (service_type = 'volte'), 0) AS volte_charge,
    coalesce(sum(charge_excluding_tax) FILTER (
        coalesce(service_type, '') NOT IN ('voice_mo', 'voice_mt', 'sms', 'data', 'volte')), 0) AS other_charge,
    sum(charge_including_tax) AS total_including_tax
FROM placed WHERE file_type = 'visiting' GROUP BY ALL"""

_PRICED = f"""{LINES},
priced AS (
    SELECT *, charge_excluding_tax / volume_charged AS unit_price FROM lines
    WHERE isfinite(volume_charged) AND volume_charged > 0
      AND isfinite(charge_excluding_tax) AND charge_excluding_tax > 0
      AND service_type IS NOT NULL AND currency_code IS NOT NULL
)"""

UNIT_PRICE_OUTLIERS = f"""WITH {_PRICED},
medians AS (
    SELECT home_pmn_code, visitor_pmn_code, service_type, currency_code,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY ALL HAVING count(*) >= 5
)
SELECT line_id, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS verdict
FROM priced JOIN medians USING (home_pmn_code, visitor_pmn_code, service_type, currency_code)
WHERE unit_price > 10 * median_price OR 10 * unit_price < median_price"""

# Input prices for the quantile estimates in ``approx_unit_price_quantiles``.
SORTED_UNIT_PRICES = f"""WITH {_PRICED}
SELECT service_type, currency_code, usage_month, list(unit_price ORDER BY unit_price) AS prices
FROM priced WHERE usage_month IS NOT NULL GROUP BY ALL"""

# Input usage lines for the price fit in ``implied_tariff_fit``.
FITTED_LINES = f"""WITH {_PRICED}
SELECT home_pmn_code, visitor_pmn_code, service_type, currency_code,
    list([volume_charged, charge_excluding_tax]) AS volumes_and_charges
FROM priced WHERE file_type = 'visiting' AND reason IS DISTINCT FROM 'no_pair' GROUP BY ALL HAVING count(*) >= 10"""
