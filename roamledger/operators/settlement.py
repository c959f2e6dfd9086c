"""Final contract settlement: the balance due after tiers, balanced traffic, commitments, tax and payments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode_outer, expr, lit

from roamledger.operators import billable
from roamledger.operators.rating import reverse_deal_direction
from roamledger.scaling import skew_join
from roamledger.session import materialized

# Tables required to compute a settlement.
INPUT_TABLES = (
    "deals",
    "monthly_usage",
    "usage_lines",
    "file_registry",
    "tax_rates",
    "exchange_rates",
)

_ACCOUNT_KEY = ("contract_uuid", "direction")
_IN_STORAGE_FORM = "inbound IS NULL AND outbound IS NULL"


def _to_client_view(deals: DataFrame) -> DataFrame:
    return deals.withColumns(
        {
            "inbound": expr(f"IF({_IN_STORAGE_FORM}, partner_to_client, inbound)"),
            "outbound": expr(f"IF({_IN_STORAGE_FORM}, client_to_partner, outbound)"),
        }
    )


def _get_report_charges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``rate_reports`` per ``direction``, summing ``net`` and ``gross`` over lines with a plausible tax rate."""
    has_plausible_tax = (
        "try_divide(charge_including_tax, charge_excluding_tax) BETWEEN 1 AND 2"
    )
    lines = tables["usage_lines"].selectExpr(
        "*",
        f"IF({has_plausible_tax}, abs(charge_excluding_tax), 0) AS net",
        f"IF({has_plausible_tax}, abs(charge_including_tax), 0) AS gross",
    )
    deals = _to_client_view(tables["deals"])
    report_totals = billable.aggregate_reported_lines(lines, "net", "gross")
    inbound = billable.rate_reports(report_totals, deals).selectExpr(
        "*", "'inbound' AS direction"
    )
    return materialized(
        inbound.union(
            billable.rate_reports(
                report_totals, reverse_deal_direction(deals)
            ).selectExpr("*", "'outbound'")
        )
    )


def _get_settlement_traffic(
    tables: Mapping[str, DataFrame], reports: DataFrame
) -> DataFrame:
    """Build ``billable_traffic``, using lines for the inbound side of storage-form deals, which loads cannot rate."""
    unrated_contracts = tables["deals"].filter(_IN_STORAGE_FORM).select("contract_uuid")
    stored_usage = billable.select_billable_stored_rows(
        tables["monthly_usage"], tables["file_registry"]
    )
    reported_usage = billable.select_billable_reports(
        reports.filter("direction = 'inbound'")
    )
    inbound = skew_join(stored_usage, unrated_contracts, ["contract_uuid"], "left_anti")
    inbound = inbound.union(
        skew_join(reported_usage, unrated_contracts, ["contract_uuid"], "left_semi")
    )
    outbound = billable.select_billable_reports(
        reports.filter("direction = 'outbound'")
    )
    return billable.with_terms(_to_client_view(tables["deals"]), inbound, outbound)


def _build_accounts(deals: DataFrame, traffic: DataFrame) -> DataFrame:
    """Build one row per contract and direction with its terms, billing network ``countries`` and charges by kind."""

    def sum_charges_sql(kind: str) -> str:
        charge_sql = f"IF(item.kind = '{kind}', coalesce(item.values.charge, 0), 0)"
        return f"aggregate(items, 0D, (total, item) -> total + {charge_sql})"

    billing_networks = "IF(direction = 'inbound', visitor_pmns, home_pmns)"
    return billable.itemise_sides(_to_client_view(deals), traffic).selectExpr(
        *(*_ACCOUNT_KEY, "end_period", "side.currency_code", "side.tax"),
        "side.tap_rate_currency_code AS paid_currency_code",
        "coalesce(side.tap_rate_tax, side.tax) AS paid_with_tax",
        f"array_distinct(transform({billing_networks}, code -> left(code, 3))) AS countries",
        *(
            f"{sum_charges_sql(kind)} AS {kind}_charge"
            for kind in ("tariff", "shortfall", "standard", "paid")
        ),
        "BIGINT(size(filter(items, item -> item.values.charge IS NULL))) AS unpriced_entries",
    )


def _latest_effective_rate(rate_col: str) -> Column:
    """Return an aggregate that selects the latest revision of the rate in effect as of the deal's end."""
    return expr(
        f"max(IF(valid_from <= end_period, struct(valid_from, rate_id, {rate_col}), NULL)).{rate_col}"
    )


def _resolve_tax_rates(
    accounts: DataFrame, rates: DataFrame, reports: DataFrame
) -> DataFrame:
    """Resolve each account's ``tax_rate``: the listed rate all its countries share, else the rate its reports imply."""
    countries = accounts.select(
        *_ACCOUNT_KEY, "end_period", explode_outer("countries").alias("iso3")
    )
    reported_rates = reports.groupBy(*_ACCOUNT_KEY).agg(
        expr("round(try_divide(sum(gross), sum(net)) - 1, 4) AS reported")
    )
    return (
        skew_join(countries, rates, ["iso3"])
        .groupBy(*_ACCOUNT_KEY, "iso3")
        .agg(_latest_effective_rate("tax_rate").alias("rate"))
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            expr(
                "IF(count(rate) = count(*) AND min(rate) = max(rate), min(rate), NULL) AS listed"
            )
        )
        .join(reported_rates, list(_ACCOUNT_KEY), "left")
        .select(*_ACCOUNT_KEY, coalesce("listed", "reported").alias("tax_rate"))
    )


def _resolve_exchange_rates(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Resolve each account's ``exchange_rate``, in billing currency units per unit of the payment currency."""
    account_currencies = accounts.selectExpr(
        *_ACCOUNT_KEY,
        "end_period",
        "stack(2, true, paid_currency_code, false, currency_code) AS (paid_in, currency_code)",
    )
    return (
        skew_join(account_currencies, rates, ["currency_code"])
        .groupBy(*_ACCOUNT_KEY, "paid_in")
        .agg(_latest_effective_rate("xdr_per_unit").alias("worth"))
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            expr(
                "max(IF(paid_in, worth, NULL)) / max(IF(paid_in, NULL, worth)) AS exchange_rate"
            )
        )
    )


def _compute_balances(accounts: DataFrame) -> DataFrame:
    def convert_currency(amount: str) -> Column:
        return expr(f"IF({amount} = 0, 0, {amount} * exchange_rate)")

    def compute_tax(is_taxable: str, amount: str) -> Column:
        return expr(f"IF({is_taxable} AND {amount} != 0, ({amount}) * tax_rate, 0)")

    status_sql = """CASE
        WHEN standard_charge + paid_charge IS NULL THEN 'no_exchange_rate'
        WHEN balance IS NULL THEN 'no_tax_rate'
        WHEN NOT abs(balance) < DOUBLE('inf') THEN 'not_a_number'
        WHEN unpriced_entries > 0 THEN 'partly_priced'
        ELSE 'complete'
    END"""
    return (
        accounts.withColumn(
            "exchange_rate",
            expr("IF(currency_code = paid_currency_code, 1, exchange_rate)"),
        )
        .withColumns(
            {
                name: convert_currency(name)
                for name in ("standard_charge", "paid_charge")
            }
        )
        .withColumns(
            {
                "net_due": expr("tariff_charge + shortfall_charge + standard_charge"),
                "tax_due": compute_tax("tax", "tariff_charge + shortfall_charge")
                + compute_tax("paid_with_tax", "standard_charge"),
                "already_paid": col("paid_charge")
                + compute_tax("paid_with_tax", "paid_charge"),
            }
        )
        .withColumn("balance", expr("net_due + tax_due - already_paid"))
        .select(
            *(
                *_ACCOUNT_KEY,
                "currency_code",
                "tariff_charge",
                "shortfall_charge",
                "standard_charge",
                "net_due",
            ),
            *(
                "tax_rate",
                "tax_due",
                "paid_currency_code",
                "exchange_rate",
                "already_paid",
                "balance",
            ),
            "unpriced_entries",
            expr(status_sql).alias("status"),
        )
    )


def compute_contract_settlement(
    tables: Mapping[str, DataFrame], tax_rate: float | None = None
) -> DataFrame:
    """Aggregate ``settlement_items`` per contract and direction, with tax, in that side's billing currency.

    * ``net_due``: the sum of ``tariff_charge``, ``shortfall_charge`` and ``standard_charge`` (for traffic with no
      negotiated tariff). Traffic is deduplicated; ``billable_traffic`` shows what is excluded.
    * ``tax_due``: tax on the amounts that the side flags as taxable. Uses ``tax_rate`` if given, otherwise the rate
      of the billing networks' country as of the deal's end. If there is no single such rate, falls back to the rate
      implied by the contract's reports.
    * ``already_paid``: monthly payments under the default tariffs, at the exchange rate as of the deal's end.
    * ``balance``: the amount the home networks still owe, or their refund if negative.

    ``tables`` must contain ``INPUT_TABLES``. Storage-form deals are read from the client's perspective. Missing
    values are not imputed: an entry with an invalid unit adds no charge and is counted in ``unpriced_entries``,
    and the balance is null if a required rate is missing. ``status`` identifies these cases, and is ``complete``
    only for a finite balance.
    """
    reports = _get_report_charges(tables)
    accounts = materialized(
        _build_accounts(tables["deals"], _get_settlement_traffic(tables, reports))
    )
    with_rates = accounts.join(
        _resolve_exchange_rates(accounts, tables["exchange_rates"]),
        list(_ACCOUNT_KEY),
        "left",
    )
    if tax_rate is None:
        return _compute_balances(
            with_rates.join(
                _resolve_tax_rates(accounts, tables["tax_rates"], reports),
                list(_ACCOUNT_KEY),
                "left",
            )
        )
    return _compute_balances(with_rates.withColumn("tax_rate", lit(float(tax_rate))))
