"""Business validation rules for deals, and warnings for deals that pass validation.

Rules form a tree that mirrors the deal schema. The tree compiles to a single Spark expression that returns
all of a deal's findings with their field paths, so any number of rules costs one pass over the deals and no
shuffle. For example, this rule rejects tariffs without tiers::

    for_each_side(for_each("side.iot_rates", "entry", rule("no_tiers", "size(entry.tiers) = 0")))

It reports ``no_tiers`` at a path such as ``inbound.iot_rates[2]``. A null condition produces no finding.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from roamledger.domain import (
    DESTINATION_CLASSES,
    DESTINATIONS,
    ENTRY_LISTS,
    SERVICES,
    SIDES,
    STORAGE_SIDES,
    UNITS,
    VIEWER_SIDES,
)
from roamledger.functions.text import sql_list
from roamledger.functions.units import UNIT_FAMILIES_SQL
from roamledger.sources.deal_json import Path, item, member, path_sql

# A check takes the current field path and returns SQL for an array of findings.
Check = Callable[[Path], str]

_DETAIL_FIELDS = ("found_text", "side_name", "kind", "service", "destination")
_SIDE_NAME = f"elt(side_no + 1, {sql_list(SIDES)})"


def rule(name: str, violation_sql: str, at: str | None = None, **details: str) -> Check:
    """Build a check that reports a finding when ``violation_sql`` is true, at the current path or its field ``at``."""

    def check(path: Path) -> str:
        field_path = path_sql(member(path, f"'{at}'") if at else path)
        details_sql = ", ".join(
            f"'{field}', {details.get(field, 'CAST(NULL AS STRING)')}"
            for field in _DETAIL_FIELDS
        )
        return f"IF({violation_sql}, array(named_struct('rule_name', '{name}', 'field_path', {field_path}, {details_sql})), array())"

    return check


def all_of(*checks: Check) -> Check:
    """Combine checks into one that concatenates their findings."""
    return lambda path: f"flatten(array({', '.join(check(path) for check in checks)}))"


def for_each(array_field: str, name: str, *checks: Check) -> Check:
    """Apply checks to each element of an array field, binding it to ``<name>`` and its index to ``<name>_no``."""
    field = array_field.rpartition(".")[2]
    return lambda path: for_each_value(array_field, name, *checks)(
        item(member(path, f"'{field}'"), f"{name}_no")
    )


def for_each_value(array_sql: str, name: str, *checks: Check) -> Check:
    """Apply checks like ``for_each``, but to a computed array, leaving the field path unchanged."""
    return (
        lambda path: f"flatten(transform({array_sql}, ({name}, {name}_no) -> {all_of(*checks)(path)}))"
    )


def for_each_side(*checks: Check) -> Check:
    """Apply checks to each non-null side of the deal, binding it to ``side``."""

    def check_side(path: Path) -> str:
        return f"IF(side IS NULL, array(), {all_of(*checks)(member(path, _SIDE_NAME))})"

    return for_each_value(f"array({', '.join(SIDES)})", "side", check_side)


def findings(*checks: Check) -> Column:
    """Compile the checks into an array column of findings for each deal."""
    return expr(all_of(*checks)(()))


def _party_rules(party: str) -> Check:
    has_valid_length = "length(code) = 5"
    is_alphanumeric = r"code RLIKE r'\A[\p{L}\p{N}]{5}\z'"
    return all_of(
        rule("party_empty", f"size(entry.{party}) = 0", at=party),
        for_each(
            f"entry.{party}",
            "code",
            rule("pmn_length", f"NOT {has_valid_length}", found_text="code"),
            rule(
                "pmn_not_alphanumeric",
                f"{has_valid_length} AND NOT {is_alphanumeric}",
                found_text="code",
            ),
            rule(
                "pmn_prefix",
                rf"NOT code RLIKE r'\A\p{{L}}{{3}}' AND {is_alphanumeric}",
                found_text="code",
            ),
        ),
    )


PARTY_RULES = for_each_side(
    *(
        for_each(
            f"side.{array_field}",
            "entry",
            _party_rules("serving_party"),
            _party_rules("served_party"),
        )
        for array_field in ENTRY_LISTS.values()
    )
)

_PREVIOUS_TIER = "get(entry.tiers, tier_no - 1)"

TIER_RULES = for_each_side(
    for_each(
        "side.iot_rates",
        "entry",
        rule("no_tiers", "size(entry.tiers) = 0"),
        for_each(
            "entry.tiers",
            "tier",
            rule(
                "threshold_pair",
                "(tier.threshold IS NULL) != (tier.threshold_type IS NULL)",
            ),
            rule("threshold_negative", "tier.threshold < 0"),
            rule(
                "threshold_order",
                f"tier.threshold <= {_PREVIOUS_TIER}.threshold AND 0 NOT IN (tier.threshold, {_PREVIOUS_TIER}.threshold)",
            ),
        ),
    ),
    for_each(
        "side.commitments",
        "entry",
        rule(
            "volume_rate_count",
            "entry.commitment_type = 'volume' AND size(entry.service_rates) != 1",
        ),
        rule(
            "volume_unit_family",
            f"""entry.commitment_type = 'volume' AND size(entry.service_rates) = 1
                AND (try_element_at({UNIT_FAMILIES_SQL}, entry.volume_type)
                     = try_element_at({UNIT_FAMILIES_SQL}, get(entry.service_rates, 0).rate_type)) IS NOT TRUE""",
        ),
    ),
)

# SQL for the services referenced by a ``side`` and, per entry kind, the destinations of one ``service``.
SIDE_SERVICES = """array_distinct(concat(
    side.iot_rates.service, flatten(side.commitments.service_rates).service, side.tap_rates.service))"""
DESTINATION_LISTS = {
    # Expand "all" after the first entry so it conflicts with an earlier "home". A leading "all" is not expanded.
    "iot": f"""flatten(transform(filter(side.iot_rates, entry -> entry.service = service), (entry, entry_no) ->
        IF(entry_no > 0 AND entry.destination = 'all',
           array({sql_list(DESTINATION_CLASSES)}), array(entry.destination))))""",
    "commitment": """flatten(transform(side.commitments, entry ->
        array_repeat(entry.destination, size(filter(entry.service_rates, rate -> rate.service = service)))))""",
    "tap": "filter(side.tap_rates, entry -> entry.service = service).destination",
}


def _destination_rules(kind: str) -> Check:
    """Build rules for the destinations ``listed`` for a service by one entry kind; ``priced`` have an IOT tariff."""
    details = {"side_name": _SIDE_NAME, "service": "service", "kind": f"'{kind}'"}
    if kind == "iot":
        return rule(
            "repeated_destination",
            "size(array_distinct(priced)) < size(priced)",
            **details,
        )
    unpriced = "array_except(listed, priced || array('all'))"
    return for_each_value(
        f"array({DESTINATION_LISTS[kind]})",
        "listed",
        rule(
            "repeated_destination",
            "size(array_distinct(listed)) < size(listed)",
            **details,
        ),
        rule(
            "all_with_others",
            "size(listed) > 1 AND array_contains(listed, 'all')",
            **details,
        ),
        rule("no_iot_service", "size(listed) > 0 AND size(priced) = 0", **details),
        rule(
            "no_iot_destination",
            f"size(priced) > 0 AND size({unpriced}) > 0",
            **details,
        ),
    )


DESTINATION_RULES = for_each_side(
    for_each_value(
        SIDE_SERVICES,
        "service",
        for_each_value(
            f"array({DESTINATION_LISTS['iot']})",
            "priced",
            *map(_destination_rules, ENTRY_LISTS),
        ),
    )
)

_VIEWER_COUPLE, _STORAGE_COUPLE = (
    f"{a} IS NOT NULL AND {b} IS NOT NULL" for a, b in (VIEWER_SIDES, STORAGE_SIDES)
)
_HAS_SIDE_PAIR = f"({_VIEWER_COUPLE} OR {_STORAGE_COUPLE})"

TERM_RULES = all_of(
    rule("period_order", "start_period > end_period", at="contract_period"),
    for_each_side(
        rule(
            "tap_currency",
            "size(side.tap_rates) > 0 AND side.tap_rate_currency_code IS NULL",
        )
    ),
    for_each(
        "addendums",
        "addendum",
        rule(
            "custom_without_org",
            "addendum.addendum_type = 'custom' AND addendum.org_uuid IS NULL",
        ),
        rule(
            "system_with_org",
            "addendum.addendum_type = 'system' AND addendum.org_uuid IS NOT NULL",
        ),
    ),
    rule("no_side", f"coalesce({', '.join(SIDES)}) IS NULL"),
    rule("unilateral_both", f"laterality = 'unilateral' AND {_HAS_SIDE_PAIR}"),
    rule("bilateral_incomplete", f"laterality = 'bilateral' AND NOT {_HAS_SIDE_PAIR}"),
)


def _balanced_entries_sql(side: str) -> str:
    return f"filter({side}.iot_rates, entry -> entry.model_type = 'balanced')"


def _balanced_price_sql(entries_sql: str) -> str:
    """Return SQL for the balanced price of the last entry matching ``traffic``, or null if none matches."""
    matches_traffic = (
        "entry.service = traffic.service AND entry.destination = traffic.destination"
    )
    matching_entries = f"filter({entries_sql}, entry -> {matches_traffic})"
    price = "struct(entry.balanced_rate, entry.balanced_rate_unit, entry.balanced_rate_type)"
    return f"try_element_at(transform({matching_entries}, entry -> {price}), -1)"


_COMPARED_SIDE_PAIR = f"""CASE
    WHEN laterality != 'bilateral' THEN array()
    WHEN {_VIEWER_COUPLE} THEN array(array({", ".join(map(_balanced_entries_sql, VIEWER_SIDES))}))
    WHEN {_STORAGE_COUPLE} THEN array(array({", ".join(map(_balanced_entries_sql, STORAGE_SIDES))}))
    ELSE array()
END"""
_ONE_WAY = _balanced_price_sql("couple[0]")
_OTHER_WAY = _balanced_price_sql("couple[1]")
_TRAFFIC_DETAILS = {"service": "traffic.service", "destination": "traffic.destination"}

BALANCED_RULES = all_of(
    for_each_side(
        for_each_value(
            _balanced_entries_sql("side"),
            "traffic",
            rule(
                "balanced_in_unilateral",
                "laterality = 'unilateral'",
                **_TRAFFIC_DETAILS,
            ),
        )
    ),
    for_each_value(
        _COMPARED_SIDE_PAIR,
        "couple",
        for_each_value(
            "flatten(couple)",
            "traffic",
            rule(
                "balanced_one_side",
                f"{_ONE_WAY} IS NULL OR {_OTHER_WAY} IS NULL",
                **_TRAFFIC_DETAILS,
            ),
            rule("balanced_differs", f"{_ONE_WAY} != {_OTHER_WAY}", **_TRAFFIC_DETAILS),
        ),
    ),
)

# A deal that violates any of these rules is rejected.
ALL_RULES = all_of(
    PARTY_RULES, TIER_RULES, DESTINATION_RULES, TERM_RULES, BALANCED_RULES
)


def _allowed_values_rule(
    rule_name: str, allowed: tuple[str, ...], parent: str, field: str
) -> Check:
    return rule(
        rule_name,
        f"{parent}.{field} NOT IN ({sql_list(allowed)})",
        at=field,
        found_text=f"{parent}.{field}",
    )


def _unknown_unit_rule(parent: str, field: str) -> Check:
    return _allowed_values_rule("unknown_unit", tuple(UNITS), parent, field)


def _amount_warnings(parent: str, prefix: str) -> Check:
    """Build warning checks for a traffic amount stored as ``<prefix>_unit`` and ``<prefix>_type``."""
    return all_of(
        _unknown_unit_rule(parent, f"{prefix}_type"),
        rule("unit_not_positive", f"{parent}.{prefix}_unit <= 0", at=f"{prefix}_unit"),
    )


_UNKNOWN_SERVICE = _allowed_values_rule("unknown_service", SERVICES, "entry", "service")
_UNKNOWN_DESTINATION = _allowed_values_rule(
    "unknown_destination", DESTINATIONS, "entry", "destination"
)

# Warnings for values that pass validation but can never match traffic or do not yield a usable price.
DOMAIN_WARNINGS = for_each_side(
    for_each(
        "side.iot_rates",
        "entry",
        _UNKNOWN_SERVICE,
        _UNKNOWN_DESTINATION,
        _amount_warnings("entry", "balanced_rate"),
        for_each(
            "entry.tiers",
            "tier",
            _amount_warnings("tier", "rate"),
            _amount_warnings("tier", "charge"),
            _unknown_unit_rule("tier", "threshold_type"),
            rule(
                "rate_rises",
                f"""tier.rate > {_PREVIOUS_TIER}.rate
                    AND tier.rate_unit = {_PREVIOUS_TIER}.rate_unit AND tier.rate_type = {_PREVIOUS_TIER}.rate_type""",
                at="rate",
            ),
        ),
    ),
    for_each(
        "side.commitments",
        "entry",
        _UNKNOWN_DESTINATION,
        _unknown_unit_rule("entry", "volume_type"),
        for_each(
            "entry.service_rates",
            "rate",
            _allowed_values_rule("unknown_service", SERVICES, "rate", "service"),
            _amount_warnings("rate", "rate"),
        ),
    ),
    for_each(
        "side.tap_rates",
        "entry",
        _UNKNOWN_SERVICE,
        _UNKNOWN_DESTINATION,
        _amount_warnings("entry", "rate"),
        _amount_warnings("entry", "charge"),
    ),
)
