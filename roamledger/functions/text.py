"""Parsing helpers for usage reports: header names, numbers and call types."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Decimal or scientific notation in ASCII digits. Spark's cast would also accept "1d" and "Infinity".
DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def clean_header(raw_names: Column) -> Column:
    """The names under which mappings know a report's columns: "% of Total charge" is ``_of_total_charge``."""
    # Normalization removes commas anyway, so all names can be processed as one comma-separated string.
    joined = array_join(transform(raw_names, lambda name: replace(name, lit(","))), ",")
    sanitized = regexp_replace(
        replace(joined, lit(" "), lit("_")), rf"[^\p{{L}}\p{{N}}_,{_WHITESPACE}]", ""
    )
    trimmed = regexp_replace(
        sanitized, rf"(?<![^,])[{_WHITESPACE}]++|[{_WHITESPACE}]++(?![^,])", ""
    )
    return split(lower(trimmed), ",")


def number_or_zero(cell_sql: str) -> Column:
    """Parse the value of the SQL expression ``cell_sql`` as a double. NaN is accepted; other non-numbers become 0."""
    # Most cells in a wide report are empty or "0", so skip the regex for those.
    return expr(f"""CASE
            WHEN coalesce({cell_sql}, '') IN ('', '0') THEN 0D
            WHEN {cell_sql} RLIKE r'\\A *(?:{DECIMAL}|NaN) *\\z' THEN try_cast({cell_sql} AS DOUBLE)
            ELSE 0D
        END""")


def count_or_zero(cell_sql: str) -> Column:
    """Truncate ``number_or_zero`` to an integer, or return 0 if it does not fit in 32 bits."""
    return coalesce(number_or_zero(cell_sql).try_cast("int"), lit(0))


def service_of_call_type(label: Column) -> Column:
    """Map a call type to its service, e.g. "Voice MO" to voice_mo, "GPRS" to data and "SMS MT" to sms."""
    name = replace(lower(label), lit(" "), lit("_"))
    return (
        when(name == "gprs", "data")
        .when(name.startswith("sms_"), "sms")
        .otherwise(name)
    )


def sql_list(names: Iterable[str]) -> str:
    """Format names as comma-separated SQL literals. They are not escaped, so pass only this package's constants."""
    return ", ".join(f"'{name}'" for name in names)
