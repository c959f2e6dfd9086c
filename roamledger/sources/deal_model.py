"""Declarative schema for deals.

Both the deals table schema and the validation rules for submitted documents are derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from roamledger.domain import SIDES
from roamledger.functions.ids import UUID_PATTERN
from roamledger.functions.months import parse_timestamp_sql
from roamledger.functions.text import sql_list

# Placeholder for the JSON value, as a variant, in a scalar's validation predicate.
VALUE_PLACEHOLDER = "<value>"


@dataclass(frozen=True)
class Scalar:
    """A scalar's Spark type and the SQL predicate that a submitted value must satisfy."""

    spark_type: str
    test: str


@dataclass(frozen=True)
class ListOf:
    """An array of non-null items."""

    item: SchemaNode


@dataclass(frozen=True)
class Field:
    """A record field. If ``only_for`` is set, the field applies only when the record's tag has that value."""

    name: str
    shape: SchemaNode
    may_be_absent: bool = False
    may_be_null: bool = False
    only_for: str | None = None


@dataclass(frozen=True)
class Record:
    """A JSON object. ``tag`` names the discriminator field that identifies its subtype."""

    fields: tuple[Field, ...]
    tag: str | None = None


SchemaNode = Scalar | ListOf | Record


def to_ddl(node: SchemaNode, scalars_as: str | None = None) -> str:
    """Return the Spark DDL type of a schema node. ``scalars_as`` overrides the type of every scalar."""
    if isinstance(node, Scalar):
        return scalars_as or node.spark_type
    if isinstance(node, ListOf):
        return f"array<{to_ddl(node.item, scalars_as)}>"
    fields_ddl = ", ".join(
        f"{field.name}: {to_ddl(field.shape, scalars_as)}" for field in node.fields
    )
    return f"struct<{fields_ddl}>"


_JSON_TYPE = f"schema_of_variant({VALUE_PLACEHOLDER})"
_AS_STRING = f"CAST({VALUE_PLACEHOLDER} AS STRING)"
_IS_STRING = f"{_JSON_TYPE} = 'STRING'"
_IS_NUMBER = f"substring_index({_JSON_TYPE}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
_IS_UUID = f"{_AS_STRING} RLIKE r'{UUID_PATTERN}'"


def _constrained_string(predicate: str) -> Scalar:
    return Scalar("string", f"{_IS_STRING} AND ({predicate})")


def _enum_of(*values: str) -> Scalar:
    return _constrained_string(f"{_AS_STRING} IN ({sql_list(values)})")


def _optional_field(name: str, node: SchemaNode) -> Field:
    return Field(name, node, may_be_absent=True, may_be_null=True)


STRING = Scalar("string", _IS_STRING)
BOOLEAN = Scalar("boolean", f"{_JSON_TYPE} = 'BOOLEAN'")
NUMBER = Scalar("double", _IS_NUMBER)
INTEGER = Scalar(
    "bigint",
    f"{_IS_NUMBER} AND try_cast({VALUE_PLACEHOLDER} AS BIGINT) = try_cast({VALUE_PLACEHOLDER} AS DOUBLE)",
)
UUID = _constrained_string(_IS_UUID)
TIMESTAMP_STRING = _constrained_string(f"{parse_timestamp_sql(_AS_STRING)} IS NOT NULL")

_UUID_FIELD = Field("uuid", UUID, may_be_absent=True)
_PRICE_FIELDS = (
    Field("rate", NUMBER),
    Field("rate_unit", NUMBER),
    Field("rate_type", STRING),
)
_BILLING_INCREMENT_FIELDS = (Field("charge_unit", NUMBER), Field("charge_type", STRING))
_ENTRY_FIELDS = (
    _UUID_FIELD,
    Field("destination", STRING),
    Field("serving_party", ListOf(STRING)),
    Field("served_party", ListOf(STRING)),
)

TIER = Record(
    (
        *_PRICE_FIELDS,
        *_BILLING_INCREMENT_FIELDS,
        _optional_field("threshold", INTEGER),
        _optional_field("threshold_type", STRING),
    )
)

TARIFF = Record(
    (
        *_ENTRY_FIELDS,
        Field("model_type", _enum_of("structured", "balanced")),
        Field("service", STRING),
        Field("back_to_first", BOOLEAN),
        Field("tiers", ListOf(TIER)),
        Field("balanced_rate", NUMBER, only_for="balanced"),
        Field("balanced_rate_unit", NUMBER, only_for="balanced"),
        Field("balanced_rate_type", STRING, only_for="balanced"),
    ),
    tag="model_type",
)

SERVICE_RATE = Record((_UUID_FIELD, Field("service", STRING), *_PRICE_FIELDS))

COMMITMENT = Record(
    (
        *_ENTRY_FIELDS,
        Field("commitment_type", _enum_of("financial", "volume")),
        Field("service_rates", ListOf(SERVICE_RATE)),
        Field("amount", NUMBER, only_for="financial"),
        Field("volume", INTEGER, only_for="volume"),
        Field("volume_type", STRING, only_for="volume"),
    ),
    tag="commitment_type",
)

DEFAULT_TARIFF = Record(
    (
        *_ENTRY_FIELDS,
        Field("model_type", _enum_of("tap_rate")),
        Field("service", STRING),
        *_PRICE_FIELDS,
        *_BILLING_INCREMENT_FIELDS,
    ),
    tag="model_type",
)

SIDE = Record(
    (
        Field("currency_code", STRING),
        Field("tax", BOOLEAN),
        _optional_field("tap_rate_tax", BOOLEAN),
        Field("tap_rate_currency_code", STRING, may_be_null=True),
        Field("iot_rates", ListOf(TARIFF)),
        Field("commitments", ListOf(COMMITMENT)),
        Field("tap_rates", ListOf(DEFAULT_TARIFF)),
    )
)

ADDENDUM = Record(
    (
        Field("heading", STRING),
        Field("content", STRING),
        _optional_field("org_uuid", UUID),
        Field("addendum_type", _enum_of("system", "custom")),
    )
)

DEAL = Record(
    (
        Field(
            "contract_period",
            Record(
                (
                    Field("start_period", TIMESTAMP_STRING),
                    Field("end_period", TIMESTAMP_STRING),
                )
            ),
        ),
        Field("deal_type", STRING, may_be_absent=True),
        Field(
            "contract_template_uuid",
            _constrained_string(f"{_IS_UUID} OR {_AS_STRING} = 'uploaded_contract'"),
        ),
        Field("client_uuid", UUID),
        Field("partner_uuid", UUID),
        Field("laterality", _enum_of("unilateral", "bilateral")),
        _optional_field("direction", STRING),
        *(_optional_field(name, SIDE) for name in SIDES),
        Field("addendums", ListOf(ADDENDUM)),
    )
)

# Used when a deal does not specify a type. AA12 is the industry name for negotiated roaming terms.
DEFAULT_DEAL_TYPE = "AA12"
