"""Aggregate each contract's usage into an array of totals, so a single join serves all of the deal's entries.

The array has one element per entry and service, so its length scales with deal size rather than traffic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, lit, struct, transform

from roamledger.functions.pricing import service_price, total


def with_totals(
    deals: DataFrame, usage: DataFrame, entry_id_by_kind: dict[str, str]
) -> DataFrame:
    """Add each deal's ``totals``. ``entry_id_by_kind`` maps SQL for a total's ``kind`` to SQL for the entry UUID."""
    stack_args = ", ".join(f"{kind}, {uuid}" for kind, uuid in entry_id_by_kind.items())
    totals = (
        usage.filter("contract_uuid IS NOT NULL")
        .selectExpr(
            "contract_uuid",
            "service_type",
            "volume",
            f"stack({len(entry_id_by_kind)}, {stack_args}) AS (kind, uuid)",
        )
        .filter("uuid IS NOT NULL")
        .groupBy("contract_uuid", "kind", "uuid", "service_type")
        .agg(F.sum("volume").alias("volume"))
        .groupBy("contract_uuid")
        .agg(
            collect_list(struct("kind", "uuid", "service_type", "volume")).alias(
                "totals"
            )
        )
    )
    return deals.join(totals, "contract_uuid", "left").withColumn(
        "totals", coalesce("totals", array())
    )


def _filter_entry_totals(entry: Column, kind: str | Column) -> Column:
    return F.filter(
        "totals", lambda item: (item["kind"] == kind) & (item["uuid"] == entry["uuid"])
    )


def get_entry_volume(entry: Column, kind: str | Column) -> Column:
    """Sum the volume in the row's ``totals`` for the given entry and kind."""
    return total(_filter_entry_totals(entry, kind)["volume"])


def compute_commitment_amount(commitment: Column, kind: str | Column) -> Column:
    """Price a commitment's usage volume at its own service rates. Services without a price contribute zero."""

    def service_amount(item: Column) -> Column:
        return coalesce(
            item["volume"] * service_price(commitment, item["service_type"]), lit(0.0)
        )

    return total(transform(_filter_entry_totals(commitment, kind), service_amount))
