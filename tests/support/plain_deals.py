"""Pure-Python reference implementation of deal document validation, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from datetime import datetime

from tests.support.compare import read_table_rows

SIDES = ("inbound", "outbound", "client_to_partner", "partner_to_client")
ENTRY_LIST_FIELDS = ("iot_rates", "commitments", "tap_rates")
UNIT_FAMILIES = ({"seconds", "minutes"}, {"sms"}, {"KB", "MB", "GB", "TB"})


def is_text(value):
    return isinstance(value, str)


def is_flag(value):
    return isinstance(value, bool)


def is_number(value):
    return type(value) in (int, float)


def is_whole(value):
    return is_number(value) and value % 1 == 0 and abs(value) < 2**63


def matches(pattern):
    return lambda value: is_text(value) and re.fullmatch(pattern, value)


def is_instant(value):
    try:
        return datetime.fromisoformat(value).tzinfo is not None
    except (TypeError, ValueError):
        return False


# Field suffixes: "?" means optional, "!" means nullable. A tuple is a tagged union: (discriminator, variant schemas).
UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
PRICE = {"rate": is_number, "rate_unit": is_number, "rate_type": is_text}
PRICE_WITH_INCREMENT = PRICE | {"charge_unit": is_number, "charge_type": is_text}
ENTRY = {
    "uuid?": matches(UUID_PATTERN),
    "destination": is_text,
    "serving_party": [is_text],
    "served_party": [is_text],
}
TARIFF = ENTRY | {
    "service": is_text,
    "back_to_first": is_flag,
    "tiers": [
        PRICE_WITH_INCREMENT | {"threshold?!": is_whole, "threshold_type?!": is_text}
    ],
}
BALANCED_TARIFF = TARIFF | {
    f"balanced_{name}": validator for name, validator in PRICE.items()
}
COMMITMENT = ENTRY | {
    "service_rates": [PRICE | {"uuid?": matches(UUID_PATTERN), "service": is_text}]
}
COMMITMENTS_BY_TYPE = {
    "financial": COMMITMENT | {"amount": is_number},
    "volume": COMMITMENT | {"volume": is_whole, "volume_type": is_text},
}
SIDE = {
    "currency_code": is_text,
    "tax": is_flag,
    "tap_rate_tax?!": is_flag,
    "tap_rate_currency_code!": is_text,
    "iot_rates": [("model_type", {"structured": TARIFF, "balanced": BALANCED_TARIFF})],
    "commitments": [("commitment_type", COMMITMENTS_BY_TYPE)],
    "tap_rates": [
        (
            "model_type",
            {"tap_rate": ENTRY | PRICE_WITH_INCREMENT | {"service": is_text}},
        )
    ],
}
ADDENDUM = {
    "heading": is_text,
    "content": is_text,
    "org_uuid?!": matches(UUID_PATTERN),
    "addendum_type": matches("system|custom"),
}
DEAL = {
    "deal_type?": is_text,
    "contract_period": {"start_period": is_instant, "end_period": is_instant},
    "contract_template_uuid": matches(f"{UUID_PATTERN}|uploaded_contract"),
    "client_uuid": matches(UUID_PATTERN),
    "partner_uuid": matches(UUID_PATTERN),
    "laterality": matches("unilateral|bilateral"),
    "direction?!": is_text,
    "addendums": [ADDENDUM],
} | {f"{name}?!": SIDE for name in SIDES}


def schema_errors(value, schema, path):
    if value is None:
        yield path, "missing"
    elif not (
        schema(value)
        if callable(schema)
        else isinstance(value, list if isinstance(schema, list) else dict)
    ):
        yield path, "bad_value"
    elif isinstance(schema, list):
        for index, item in enumerate(value):
            yield from schema_errors(item, schema[0], f"{path}[{index}]")
    elif isinstance(schema, tuple):
        discriminator, variants = schema
        discriminator_errors = list(
            schema_errors(value, {discriminator: matches("|".join(variants))}, path)
        )
        yield from discriminator_errors or schema_errors(
            value, variants[value[discriminator]], path
        )
    elif isinstance(schema, dict):
        for field_spec, field_schema in schema.items():
            name = field_spec.strip("?!")
            if (
                value.get(name) is not None
                or ("!" if name in value else "?") not in field_spec
            ):
                yield from schema_errors(
                    value.get(name), field_schema, f"{path}.{name}".lstrip(".")
                )


def get_entries(deal, *list_fields):
    return [
        (f"{side}.{list_field}[{index}]", entry)
        for side in SIDES
        for list_field in list_fields
        for index, entry in enumerate((deal.get(side) or {}).get(list_field, []))
    ]


def party_violations(deal):
    for path, entry in get_entries(deal, *ENTRY_LIST_FIELDS):
        for party in ("serving_party", "served_party"):
            if not entry[party]:
                yield f"{path}.{party}", "party_empty", None
            for index, code in enumerate(entry[party]):
                passed = {
                    "pmn_length": len(code) == 5,
                    "pmn_not_alphanumeric": code.isalnum(),
                    "pmn_prefix": code[:3].isalpha(),
                }
                if not all(passed.values()):
                    yield f"{path}.{party}[{index}]", min(passed, key=passed.get), code


def tier_violations(deal):
    for path, entry in get_entries(deal, "iot_rates"):
        thresholds = [tier.get("threshold") for tier in entry["tiers"]]
        yield from [(path, "no_tiers")] * (not thresholds)
        for index, (tier, threshold, previous_threshold) in enumerate(
            zip(entry["tiers"], thresholds, [None, *thresholds])
        ):
            violated = {
                "threshold_pair": [threshold, tier.get("threshold_type")].count(None)
                == 1,
                "threshold_negative": (threshold or 0) < 0,
                "threshold_order": threshold
                and previous_threshold
                and threshold <= previous_threshold,
            }
            yield from (
                (f"{path}.tiers[{index}]", rule_name)
                for rule_name in filter(violated.get, violated)
            )
    for path, entry in get_entries(deal, "commitments"):
        units = [rate["rate_type"] for rate in entry["service_rates"]]
        if entry["commitment_type"] == "volume" and len(units) != 1:
            yield path, "volume_rate_count"
        elif entry["commitment_type"] == "volume" and not any(
            {*units, entry["volume_type"]} <= family for family in UNIT_FAMILIES
        ):
            yield path, "volume_unit_family"


def destination_violations(deal):
    for side_name in filter(deal.get, SIDES):
        service_destinations = [
            (kind, rate["service"], entry["destination"])
            for kind, list_field in zip(("iot", "commitment", "tap"), ENTRY_LIST_FIELDS)
            for entry in deal[side_name][list_field]
            for rate in (entry["service_rates"] if kind == "commitment" else [entry])
        ]
        destinations_by_key = {}
        for kind, service, destination in service_destinations:
            destinations = destinations_by_key.setdefault((kind, service), [])
            expand_all = destinations and (kind, destination) == ("iot", "all")
            destinations += (
                ["home", "local", "international"] if expand_all else [destination]
            )
        for (kind, service), destinations in destinations_by_key.items():
            iot_destinations = destinations_by_key.get(("iot", service), [])
            violated = {
                "repeated_destination": max(map(destinations.count, destinations)) > 1,
                "all_with_others": kind != "iot"
                and "all" in destinations
                and destinations != ["all"],
                "no_iot_service": not iot_destinations,
                "no_iot_destination": iot_destinations
                and set(destinations) - {"all", *iot_destinations},
            }
            yield from (
                (side_name, service, kind, rule_name)
                for rule_name in filter(violated.get, violated)
            )


def get_side_pairs(deal):
    return [
        side_pair
        for side_pair in (SIDES[:2], SIDES[2:])
        if all(map(deal.get, side_pair))
    ]


def parse_contract_period(deal):
    return {
        field: datetime.fromisoformat(deal["contract_period"][field])
        for field in ("start_period", "end_period")
    }


def term_violations(deal):
    violated = {
        ("contract_period", "period_order"): parse_contract_period(deal)["start_period"]
        > parse_contract_period(deal)["end_period"],
        ("$", "no_side"): not any(map(deal.get, SIDES)),
        ("$", "unilateral_both"): deal["laterality"] == "unilateral"
        and get_side_pairs(deal),
        ("$", "bilateral_incomplete"): deal["laterality"] == "bilateral"
        and not get_side_pairs(deal),
    }
    for side in filter(deal.get, SIDES):
        violated[side, "tap_currency"] = (
            deal[side]["tap_rates"] and deal[side]["tap_rate_currency_code"] is None
        )
    for index, addendum in enumerate(deal["addendums"]):
        state = addendum["addendum_type"], addendum.get("org_uuid") is not None
        violated[f"addendums[{index}]", "custom_without_org"] = state == (
            "custom",
            False,
        )
        violated[f"addendums[{index}]", "system_with_org"] = state == ("system", True)
    return filter(violated.get, violated)


def balanced_violations(deal):
    def get_balanced_prices(*sides):
        tariffs = (
            entry
            for path, entry in get_entries(deal, "iot_rates")
            if path.split(".")[0] in sides
        )
        return {
            (entry["service"], entry["destination"]): [
                entry[f"balanced_{name}"] for name in PRICE
            ]
            for entry in tariffs
            if entry["model_type"] == "balanced"
        }

    if deal["laterality"] == "unilateral":
        yield from (
            (*key, "balanced_in_unilateral") for key in get_balanced_prices(*SIDES)
        )
    elif get_side_pairs(deal):
        left_prices, right_prices = map(get_balanced_prices, get_side_pairs(deal)[0])
        yield from (
            (*key, "balanced_one_side")
            for key in left_prices.keys() ^ right_prices.keys()
        )
        yield from (
            (*key, "balanced_differs")
            for key in left_prices.keys() & right_prices.keys()
            if left_prices[key] != right_prices[key]
        )


VALIDATION_RULES = (
    party_violations,
    tier_violations,
    destination_violations,
    term_violations,
    balanced_violations,
)


class PlainDeals:
    """Compute the expected output rows of each deal job, in a method named after the job."""

    def __init__(self, data_dir):
        self.deals = read_table_rows(data_dir, "deals")
        self.monthly = read_table_rows(data_dir, "monthly_usage")
        self.documents = list(
            {
                row["document_id"]: row
                for row in read_table_rows(data_dir, "deal_documents")
            }.values()
        )
        self.current = {}
        for document in sorted(
            self.documents, key=lambda row: (row["received_at"], row["document_id"])
        ):
            try:
                deal = document["deal"] = json.loads(document["deal_json"])
            except (TypeError, ValueError):
                deal = None
            document["errors"] = (
                list(schema_errors(deal, DEAL, ""))
                if isinstance(deal, dict)
                else [("$", "not_object")]
            )
            document["valid"] = not document["errors"] and not any(
                list(validator(deal)) for validator in VALIDATION_RULES
            )
            if document["valid"]:
                self.current[document["contract_uuid"]] = document
        self.well_formed = [
            document for document in self.documents if not document["errors"]
        ]

    def findings(self, validator, *columns):
        for document in self.well_formed:
            for violation in validator(document["deal"]):
                yield {
                    "document_id": document["document_id"],
                    **dict(zip(columns, violation)),
                }

    def deal_schema_errors(self):
        for document in self.documents:
            for path, problem in document["errors"]:
                yield {
                    "document_id": document["document_id"],
                    "field_path": path,
                    "problem": problem,
                }

    def deal_party_violations(self):
        return self.findings(party_violations, "field_path", "rule_name", "pmn")

    def deal_tier_violations(self):
        return self.findings(tier_violations, "field_path", "rule_name")

    def deal_destination_violations(self):
        return self.findings(
            destination_violations, "side_name", "service", "kind", "rule_name"
        )

    def deal_term_violations(self):
        return self.findings(term_violations, "field_path", "rule_name")

    def deal_balanced_violations(self):
        return self.findings(balanced_violations, "service", "destination", "rule_name")

    def deal_rejection_summary(self):
        reasons_by_document = defaultdict(set)
        for error in self.deal_schema_errors():
            reasons_by_document[error["document_id"]].add(
                ("malformed", error["problem"])
            )
        for validator in VALIDATION_RULES:
            for violation in getattr(self, f"deal_{validator.__name__}")():
                reasons_by_document[violation["document_id"]].add(
                    ("invalid", violation["rule_name"])
                )
        for rejection, reason in set().union(*reasons_by_document.values()):
            document_ids = [
                document_id
                for document_id, reasons in reasons_by_document.items()
                if (rejection, reason) in reasons
            ]
            yield {
                "rejection": rejection,
                "reason": reason,
                "document_count": len(document_ids),
                "only_reason_count": sum(
                    len(reasons_by_document[document_id]) == 1
                    for document_id in document_ids
                ),
                "example_document_id": min(document_ids),
            }

    def deal_document_load(self):
        for document in self.documents:
            rejection = "malformed" if document["errors"] else "invalid"
            version_status = (
                "current"
                if self.current.get(document["contract_uuid"]) is document
                else "superseded"
            )
            yield {
                "document_id": document["document_id"],
                "contract_uuid": document["contract_uuid"],
                "status": version_status if document["valid"] else rejection,
            } | {
                f"{list_field[:-1]}_count": (
                    len(get_entries(document["deal"], list_field))
                    if document["valid"]
                    else None
                )
                for list_field in ENTRY_LIST_FIELDS
            }

    def deal_amendment_impact(self):
        def get_inbound_uuids(deal, list_field):
            return {
                entry.get("uuid")
                for entry in (deal.get("inbound") or {}).get(list_field, [])
            }

        foreign_keys = [
            ("iot", "iot_rates", "service_uuid"),
            ("commitment", "commitments", "commitment_uuid"),
            ("tap", "tap_rates", "tap_uuid"),
        ]
        existing_deals = {deal["contract_uuid"]: deal for deal in self.deals}
        volumes_by_key = defaultdict(list)
        for row in self.monthly:
            existing_deal = existing_deals.get(row["contract_uuid"])
            amendment = self.current.get(row["contract_uuid"])
            for kind, list_field, id_column in (
                foreign_keys if existing_deal and amendment else []
            ):
                if row[id_column] in get_inbound_uuids(
                    existing_deal, list_field
                ) - get_inbound_uuids(amendment["deal"], list_field):
                    volumes_by_key[
                        row["contract_uuid"],
                        kind,
                        row[id_column],
                        amendment["document_id"],
                    ].append(row["volume"])
        for key, volumes in volumes_by_key.items():
            key_values = dict(
                zip(("contract_uuid", "kind", "entry_uuid", "document_id"), key)
            )
            yield key_values | {"row_count": len(volumes), "volume": sum(volumes)}

    def deal_book_merge(self):
        existing_deals = {deal["contract_uuid"]: deal for deal in self.deals}
        for contract_uuid in existing_deals.keys() | self.current.keys():
            document, existing_deal = self.current.get(
                contract_uuid
            ), existing_deals.get(contract_uuid)
            deal = (
                document["deal"] | parse_contract_period(document["deal"])
                if document
                else existing_deal
            )
            tariffs = (deal.get("inbound") or {}).get("iot_rates", [])
            yield {
                "contract_uuid": contract_uuid,
                "merge_action": (
                    "kept"
                    if not document
                    else "updated" if existing_deal else "inserted"
                ),
                "document_id": document and document["document_id"],
                **{
                    column: (
                        existing_deal[column]
                        if existing_deal
                        else sorted(
                            {code for entry in tariffs for code in entry[party]}
                        )
                    )
                    for column, party in (
                        ("home_pmns", "serving_party"),
                        ("visitor_pmns", "served_party"),
                    )
                },
                **{
                    column: deal[column]
                    for column in ("start_period", "end_period", "laterality")
                },
                "iot_rate_count": len(get_entries(deal, "iot_rates")),
            }

    def deal_storage_form(self):
        for document in self.well_formed:
            deal = document["deal"]
            sent_by_client = (document["org_uuid"] or "").lower() == deal[
                "client_uuid"
            ].lower()
            sides = [deal.get("inbound"), deal.get("outbound")][
                :: -1 if sent_by_client else 1
            ]
            rates = [
                side
                and [
                    f"{entry['service']}/{entry['destination']}"
                    for entry in side["iot_rates"]
                ]
                for side in sides
            ]
            if any(sides):
                yield {
                    "document_id": document["document_id"],
                    "sent_by_client": sent_by_client,
                    "client_to_partner_rates": rates[0],
                    "partner_to_client_rates": rates[1],
                }
