"""Deterministic, content-derived identifiers that are stable across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

_IMSI_PATTERN = r"\A\d{15}\z"


def stable_uuid_sql(namespace: str, *key_exprs: str) -> str:
    """Build SQL for a version 8 UUID from the SHA-256 of a namespace and the SQL expressions ``key_exprs``."""
    keys_sql = ", ".join(f"CAST({expr} AS STRING)" for expr in key_exprs)
    digest = f"sha2(to_json(array('{namespace}', {keys_sql})), 256)"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}})(.{{3}})(.{{3}})(.{{12}}).*', '$1-$2-8$3-a$4-$5')"


def stable_uuid(namespace: str, *key_exprs: str) -> Column:
    """Return ``stable_uuid_sql`` as a Column."""
    return F.expr(stable_uuid_sql(namespace, *key_exprs))


def subscriber(imsi: Column) -> Column:
    """Return the trimmed IMSI, or null if it is truncated, masked or empty."""
    return when(trim(imsi).rlike(_IMSI_PATTERN), trim(imsi))
