"""Parse submitted deal JSON and validate it strictly against the deal model.

``from_json`` parses a deal's terms, but cannot distinguish missing, null and wrongly typed fields. To
detect these errors, each document is parsed into a variant, which preserves the JSON type of every value.

The variant is first cast to the deal schema with its scalars left as variants. A single expression then
traverses that schema: a scalar produces an error if it fails validation, a list collects the errors of its
items, and an object those of its fields. To add a field or change a validation rule, edit ``deal_model`` only.
"""

from dataclasses import replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

from roamledger.domain import SIDES
from roamledger.functions.ids import stable_uuid_sql
from roamledger.functions.months import parse_timestamp_sql
from roamledger.scaling import with_column_evaluated_once
from roamledger.sources.deal_model import (
    DEAL,
    DEFAULT_DEAL_TYPE,
    SIDE,
    STRING,
    VALUE_PLACEHOLDER,
    Field,
    ListOf,
    Record,
    Scalar,
    to_ddl,
)

# A JSON path as SQL fragments to concatenate: ("'addendums'", "'['", "i1", "']'").
Path = tuple[str, ...]

_NO_ERRORS = "CAST(array() AS array<struct<field_path: string, problem: string>>)"


def member(path: Path, name: str) -> Path:
    """Extend ``path`` with the field name given by the SQL expression ``name``."""
    return (*path, "'.'", name) if path else (name,)


def item(path: Path, index: str) -> Path:
    """Extend ``path`` with the array index given by the SQL expression ``index``."""
    return (*path, "'['", f"CAST({index} AS STRING)", "']'")


def path_sql(path: Path) -> str:
    """Build SQL that renders a path as a string such as ``inbound.iot_rates[0].tiers``. The document root is ``$``."""
    return f"concat({', '.join(path)})" if path else "'$'"


def _error_sql(path: Path, error_code: str) -> str:
    return (
        f"array(named_struct('field_path', {path_sql(path)}, 'problem', {error_code}))"
    )


def _missing_or_invalid_sql(field: Field, raw: str, path: Path) -> str:
    """Build SQL for the errors of a field whose ``raw`` variant is missing, null or invalid."""
    is_missing = f"{raw} IS NULL OR is_variant_null({raw})"
    error = _error_sql(path, f"IF({is_missing}, 'missing', 'bad_value')")
    allowed_conditions = [f"{raw} IS NULL"] * field.may_be_absent + [
        f"is_variant_null({raw})"
    ] * field.may_be_null
    return (
        f"IF({' OR '.join(allowed_conditions)}, {_NO_ERRORS}, {error})"
        if allowed_conditions
        else error
    )


def _field_errors_sql(field: Field, value: str, path: Path) -> str:
    """Build SQL that validates a field recursively. ``value`` has the field's schema, with scalars as variants."""
    node = field.shape
    if isinstance(node, Scalar):
        return f"IF({node.test.replace(VALUE_PLACEHOLDER, value)}, {_NO_ERRORS}, {_missing_or_invalid_sql(field, value, path)})"
    if isinstance(node, ListOf):
        element = f"element{len(path)}"
        index = f"position{len(path)}"
        element_errors = _field_errors_sql(
            Field(field.name, node.item), element, item(path, index)
        )
        nested_errors = (
            f"flatten(transform({value}, ({element}, {index}) -> {element_errors}))"
        )
    else:
        nested_errors = _record_errors_sql(node, value, path)
    # A wrongly typed list or object is cast to null, so the raw value is looked up only for nulls.
    raw = f"try_variant_get(wrapped, '$[0].' || {path_sql(path)})"
    return f"IF({value} IS NOT NULL, {nested_errors}, {_missing_or_invalid_sql(field, raw, path)})"


def _record_errors_sql(record: Record, value: str, path: Path) -> str:
    """Build SQL that validates an object. An invalid tag leaves the subtype unknown, so only that error is reported."""
    checks = []
    non_tag_fields = (field for field in record.fields if field.name != record.tag)
    # Adjacent fields that differ only in name, such as the four sides, share one validation expression.
    for field_spec, fields in groupby(
        non_tag_fields, key=lambda field: replace(field, name="")
    ):
        names = [field.name for field in fields]
        if len(names) > 1 and not isinstance(field_spec.shape, Scalar):
            member_var = f"member{len(path)}"
            members = ", ".join(
                f"named_struct('name', '{name}', 'value', {value}.{name})"
                for name in names
            )
            member_errors = _field_errors_sql(
                field_spec, f"{member_var}.value", member(path, f"{member_var}.name")
            )
            field_checks = [
                f"flatten(transform(array({members}), {member_var} -> {member_errors}))"
            ]
        else:
            field_checks = [
                _field_errors_sql(
                    field_spec, f"{value}.{name}", member(path, f"'{name}'")
                )
                for name in names
            ]
        if field_spec.only_for:
            tag_matches = (
                f"CAST({value}.{record.tag} AS STRING) = '{field_spec.only_for}'"
            )
            field_checks = [
                f"IF({tag_matches}, {check}, {_NO_ERRORS})" for check in field_checks
            ]
        checks += field_checks
    all_errors = f"flatten(array({', '.join(checks)}))"
    if record.tag is None:
        return all_errors
    tag = next(field for field in record.fields if field.name == record.tag)
    raw_tag = f"{value}.{tag.name}"
    tag_error = _missing_or_invalid_sql(tag, raw_tag, member(path, f"'{tag.name}'"))
    return f"IF({tag.shape.test.replace(VALUE_PLACEHOLDER, raw_tag)}, {all_errors}, {tag_error})"


def with_schema_errors(documents: DataFrame) -> DataFrame:
    """Add ``schema_errors``: each invalid ``field_path`` with its ``problem`` (not_object, missing or bad_value)."""
    # Spark stops parsing after the first JSON value. Append a sentinel to detect trailing content.
    sentinel = "xxhash64(deal_json)"
    wrapped = expr(f"try_parse_json('[' || deal_json || ',' || {sentinel} || ']')")
    variant_struct = expr(
        f"""IF(try_variant_get(wrapped, '$[1]', 'bigint') = {sentinel},
               try_variant_get(wrapped, '$[0]', '{to_ddl(DEAL, scalars_as="variant")}'), NULL)"""
    )
    not_object_error = _error_sql((), "'not_object'")
    errors = expr(
        f"IF(loose IS NULL, {not_object_error}, {_record_errors_sql(DEAL, 'loose', ())})"
    )
    parsed_df = documents.withColumn("wrapped", wrapped).withColumn(
        "loose", variant_struct
    )
    return with_column_evaluated_once(parsed_df, "schema_errors", errors).drop(
        "wrapped", "loose"
    )


def well_formed(documents: DataFrame) -> DataFrame:
    """Return the documents that pass schema validation. This is the most expensive step, so filter before it."""
    return (
        with_schema_errors(documents)
        .filter("size(schema_errors) = 0")
        .drop("schema_errors")
    )


def with_terms(documents: DataFrame, condition: str = "true") -> DataFrame:
    """Add the deal's fields as typed columns, null unless ``condition`` holds. Only reliable without schema errors."""
    json_text = expr(f"IF({condition}, deal_json, NULL)")
    schema = to_ddl(Record((*DEAL.fields, Field("unread", STRING))))
    # from_json is fast, but rejects some values that the model allows, such as 5.0 for an integer.
    fast_parse = from_json(json_text, schema, {"columnNameOfCorruptRecord": "unread"})
    lenient_parse = try_variant_get(try_parse_json(json_text), "$", schema)
    parsed_deal = when(col("quick.unread").isNull(), col("quick")).otherwise(
        lenient_parse
    )
    return with_column_evaluated_once(
        documents.withColumn("quick", fast_parse), "deal", parsed_deal
    ).selectExpr(
        *documents.columns,
        *(
            f"{parse_timestamp_sql(f'deal.contract_period.{bound}')} AS {bound}"
            for bound in ("start_period", "end_period")
        ),
        *(
            f"deal.{field.name}"
            for field in DEAL.fields
            if field.name != "contract_period"
        ),
    )


def _fill_defaults_sql(record: Record, value: str, key_parts: tuple[str, ...]) -> str:
    """Build SQL that fills in a record's defaults and nulls out the fields of other subtypes."""
    names = {field.name for field in record.fields}
    key_parts = (
        *key_parts,
        *(f"{value}.{name}" for name in ("service", "destination") if name in names),
    )
    members = []
    for field in record.fields:
        field_sql = f"{value}.{field.name}"
        if field.name == "uuid":
            field_sql = (
                f"coalesce({field_sql}, {stable_uuid_sql('deal entry', *key_parts)})"
            )
        elif field.name == "tap_rate_tax":
            field_sql = f"coalesce({field_sql}, {value}.tax)"
        elif field.only_for:
            field_sql = (
                f"IF({value}.{record.tag} = '{field.only_for}', {field_sql}, NULL)"
            )
        elif isinstance(field.shape, ListOf) and isinstance(field.shape.item, Record):
            element = f"{field.name}_item"
            index = f"{field.name}_no"
            element_sql = _fill_defaults_sql(
                field.shape.item, element, (*key_parts, f"'{field.name}'", index)
            )
            field_sql = f"transform({field_sql}, ({element}, {index}) -> {element_sql})"
        members.append(f"'{field.name}', {field_sql}")
    return f"named_struct({', '.join(members)})"


def with_defaults(deals: DataFrame) -> DataFrame:
    """Fill in defaults for optional fields: the deal type, the tax flag of default tariffs and entry UUIDs.

    A generated UUID is derived from the contract and the entry's position, service and destination. It is
    deterministic, so stored usage stays linked to an entry when an amendment changes only its price.
    """
    side_sql = _fill_defaults_sql(SIDE, "side", ("contract_uuid", "side_no"))
    sides = expr(
        f"transform(array({', '.join(SIDES)}), (side, side_no) -> IF(side IS NULL, NULL, {side_sql}))"
    )
    filled_cols = {name: col("sides")[index] for index, name in enumerate(SIDES)}
    filled_cols["deal_type"] = coalesce("deal_type", lit(DEFAULT_DEAL_TYPE))
    return (
        with_column_evaluated_once(deals, "sides", sides)
        .withColumns(filled_cols)
        .drop("sides")
    )
