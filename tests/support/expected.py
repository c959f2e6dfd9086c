"""Compute expected job results from reference SQL, a pure-Python reference implementation, or both."""

from collections.abc import Iterator
from functools import cache
from importlib import import_module
from importlib.util import find_spec

from roamledger.cli import jobs
from tests.support.compare import query_duckdb
from tests.support.plain_billing import ReferenceBilling
from tests.support.plain_deals import PlainDeals
from tests.support.plain_reports import ReferenceReports


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{jobs()[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@cache
def _load_reference(versions: type, tables: str):
    return versions(tables)


def all_expected_rows(job_name: str, tables: str) -> Iterator[list[dict]]:
    if get_reference_sql(job_name):
        yield query_duckdb(tables, get_reference_sql(job_name))
    for reference_cls in (ReferenceReports, PlainDeals, ReferenceBilling):
        if hasattr(reference_cls, job_name):
            yield list(getattr(_load_reference(reference_cls, tables), job_name)())


def expected_rows(job_name: str, tables: str) -> list[dict]:
    return next(all_expected_rows(job_name, tables))
