"""Test row builders. All networks, deals and files are synthetic; tests override only the fields they need."""

import json
import uuid
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamledger.sources.tables import SCHEMAS, get_schema_ddl

HOME, VISITOR = "XHO01", "XVI01"

_ids = count(1)


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_uuid(name: object) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    if table in SCHEMAS:
        return pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))
        )
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            (name, pa.int64() if name == "row_id" else pa.string()) for name in rows[0]
        ),
    )


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as an appendable Parquet directory. Tables not provided are written empty."""
    for table in SCHEMAS.keys() | tables.keys():
        add_rows(folder, table, tables.get(table, []))
    return str(folder)


def add_rows(folder: Path | str, table: str, rows: list[dict]) -> None:
    path = Path(folder, f"{table}.parquet", f"part-{next(_ids):08d}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def price(rate=1.0, unit="minutes", **overrides) -> dict:
    return {"rate": rate, "rate_unit": 1.0, "rate_type": unit} | overrides


def tier(rate=1.0, threshold=None, unit="minutes", **overrides) -> dict:
    threshold_fields = {
        "threshold": threshold,
        "threshold_type": None if threshold is None else unit,
    }
    return (
        price(rate, unit, charge_unit=1.0, charge_type=unit)
        | threshold_fields
        | overrides
    )


def _entry(name: str | None, destination: str) -> dict:
    return ({"uuid": name} if name else {}) | {
        "destination": destination,
        "serving_party": [HOME],
        "served_party": [VISITOR],
    }


def tariff(name=None, service="voice_mo", destination="all", **overrides) -> dict:
    terms = {
        "model_type": "structured",
        "service": service,
        "back_to_first": False,
        "tiers": [tier()],
    }
    return _entry(name, destination) | terms | overrides


def balanced_tariff(name=None, rate=0.5, **overrides) -> dict:
    terms = {
        "model_type": "balanced",
        "balanced_rate": rate,
        "balanced_rate_unit": 1.0,
        "balanced_rate_type": "minutes",
    }
    return tariff(name) | terms | overrides


def volume_commitment(
    name=None, volume=100, service="voice_mo", destination="all", **overrides
) -> dict:
    terms = {"commitment_type": "volume", "volume": volume, "volume_type": "minutes"}
    return (
        _entry(name, destination)
        | terms
        | {"service_rates": [price(service=service)]}
        | overrides
    )


def financial_commitment(
    name=None, amount=100.0, service="voice_mo", destination="all", **overrides
) -> dict:
    terms = {
        "commitment_type": "financial",
        "amount": amount,
        "service_rates": [price(service=service)],
    }
    return _entry(name, destination) | terms | overrides


def default_tariff(
    name=None, rate=1.0, service="voice_mo", destination="all", **overrides
) -> dict:
    terms = price(
        rate,
        model_type="tap_rate",
        service=service,
        charge_unit=1.0,
        charge_type="minutes",
    )
    return _entry(name, destination) | terms | overrides


def side(**overrides) -> dict:
    empty_terms = {"iot_rates": [], "commitments": [], "tap_rates": []}
    return (
        {"currency_code": "EUR", "tax": False, "tap_rate_currency_code": "EUR"}
        | empty_terms
        | overrides
    )


def _deal_terms() -> dict:
    return {
        "deal_type": "AA12",
        "contract_template_uuid": "uploaded_contract",
        "client_uuid": make_uuid("client"),
        "partner_uuid": make_uuid("partner"),
        "laterality": "unilateral",
        "addendums": [],
    }


def deal(
    name="deal", start="2025-01-01", end="2025-12-31 23:59:59", **overrides
) -> dict:
    scope = {
        "home_pmns": [HOME],
        "visitor_pmns": [VISITOR],
        "start_period": utc_datetime(start),
        "end_period": utc_datetime(end),
    }
    return {"contract_uuid": name} | scope | _deal_terms() | overrides


def submitted_deal(**overrides) -> dict:
    period = {
        "start_period": "2025-01-01T00:00:00Z",
        "end_period": "2025-12-31T23:59:59+01:00",
    }
    return (
        _deal_terms()
        | {"contract_period": period, "inbound": side(iot_rates=[tariff()])}
        | overrides
    )


def document(content: dict | str | None, **overrides) -> dict:
    deal_json = json.dumps(content) if isinstance(content, dict) else content
    metadata = {
        "document_id": next(_ids),
        "contract_uuid": "deal",
        "org_uuid": make_uuid("client"),
    }
    return (
        metadata
        | {"received_at": utc_datetime("2024-12-01"), "deal_json": deal_json}
        | overrides
    )


def line(**overrides) -> dict:
    return {
        "line_id": next(_ids),
        "file_uuid": "file",
        "file_type": "home",
        "received_at": utc_datetime("2025-06-05"),
        "call_month": "202505",
        "currency_code": "EUR",
        "home_country": "XHO",
        "destination_country": "XVI",
        "called_country_code": "XHO",
        "home_pmn_code": HOME,
        "visitor_pmn_code": VISITOR,
        "service_type": "voice_mo",
        "volume_charged": 10.0,
        "volume_chargeable": 10.0,
        "imsi_used": 1,
        "charge_excluding_tax": 1.0,
        "charge_including_tax": 1.0,
        "pct_of_total_charge": 0.0,
    } | overrides


def monthly_row(month="2025-05-01", volume=10.0, **overrides) -> dict:
    key = {
        "file_uuid": "file",
        "usage_month": utc_datetime(month),
        "hpmn": HOME,
        "vpmn": VISITOR,
        "service_type": "voice_mo",
    }
    return (
        {
            "monthly_uuid": make_uuid(next(_ids)),
            "volume": volume,
            "contract_uuid": "deal",
        }
        | key
        | overrides
    )


def daily_row(day="2025-05-01", volume=10.0, **overrides) -> dict:
    foreign_keys = {
        "file_uuid": "file",
        "service_uuid": "iot",
        "commitment_uuid": "commitment",
        "tap_uuid": "tap",
    }
    return (
        {
            "daily_uuid": make_uuid(next(_ids)),
            "usage_day": utc_datetime(day),
            "volume": volume,
        }
        | foreign_keys
        | overrides
    )


def feed_source(name="north", **overrides) -> dict:
    patterns = {
        "file_pattern": ".*_USE_",
        "home_pattern": "_OUT_",
        "visiting_pattern": "_IN_",
    }
    return (
        {
            "org_name": name,
            "owner_token": 0,
            "pmn_token": 0,
            "pmn_length": 5,
            "skip_rows": 1,
        }
        | patterns
        | overrides
    )


def mapping(mapping_id=1, service_name="calls", **overrides) -> dict:
    return {
        "mapping_id": mapping_id,
        "org_name": "north",
        "service_name": service_name,
        "volume_type": "duration",
        "service_col": "call_type",
        "charge_incl_col": f"{service_name}__gross",
        "charge_excl_col": f"{service_name}__net",
        "volume_charged_col": f"{service_name}__billed",
        "volume_chargeable_col": f"{service_name}__used",
        "partner_col": "partner",
        "month_col": "month",
        "currency_col": "currency",
        "called_country_col": "called",
        "imsi_col": "no_imsi",
        "pct_col": "_of_total_charge",
    } | overrides


def landed_file(content: bytes | None, **overrides) -> dict:
    metadata = {
        "file_id": next(_ids),
        "org_name": "north",
        "file_name": f"{HOME}_USE_OUT_1.csv",
    }
    return (
        metadata
        | {"landed_at": utc_datetime("2025-06-05"), "file_bytes": content}
        | overrides
    )
