"""Row-by-row reference implementations of the billing, offer costing and reconciliation jobs."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from operator import itemgetter

from roamledger.domain import SIDES, UNITS
from roamledger.plans.usage_sql import USAGE_RATING_OUTBOUND
from tests.support.compare import query_duckdb, read_table_rows
from tests.support.plain_deals import PlainDeals
from tests.support.plain_reports import (
    ReferenceReports,
    find_first_matching_entry,
    parse_month,
    get_rejection_reason,
)

TRAFFIC_KEY = ("usage_month", "hpmn", "vpmn", "service_type")
ID_COLUMNS = ("service_uuid", "commitment_uuid", "tap_uuid")


def rank(number):
    """Return a sort key that orders NaN above all finite numbers."""
    return math.inf if math.isnan(number) else number


def sum_to_four_decimals(volumes):
    total = math.fsum(volumes)
    return (
        float(Decimal(repr(total)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        if math.isfinite(total)
        else total
    )


def size(unit):
    return UNITS[unit].size


def price(terms, prefix=""):
    return (
        terms[f"{prefix}rate"]
        / terms[f"{prefix}rate_unit"]
        / size(terms[f"{prefix}rate_type"])
    )


def calculate_or_none(func, *args):
    try:
        return float(func(*args))
    except (KeyError, ZeroDivisionError, IndexError):
        return None


def tiered(tariff, volume):
    tiers = tariff["tiers"]
    thresholds = (
        (
            tier["threshold"] * size(tier["threshold_type"])
            if tier.get("threshold_type")
            else 0
        )
        for tier in tiers
    )
    lower_bounds = [sum_to_four_decimals([threshold]) for threshold in thresholds]
    reached_indices = [
        index for index, bound in enumerate(lower_bounds) if 0 < rank(volume) >= bound
    ]
    if not reached_indices:
        return 0
    if tariff["back_to_first"]:
        return volume * price(tiers[reached_indices[-1]])
    tier_volumes = (
        min([volume, *lower_bounds[index + 1 :]], key=rank) - bound
        for index, bound in enumerate(lower_bounds)
    )
    return sum(
        tier_volume * price(tier)
        for tier_volume, tier in zip(tier_volumes, tiers)
        if rank(tier_volume) > 0
    )


def tariff_charge(tariff, volume, balanced):
    unbalanced = sum_to_four_decimals([volume, -balanced])
    return (balanced and balanced * price(tariff, "balanced_")) + (
        unbalanced and tiered(tariff, unbalanced)
    )


def default_charge(tariff, volume):
    if volume == 0:
        return 0
    increment = max(tariff["charge_unit"], 0) * size(tariff["charge_type"])
    increment_count = (volume - 0.00001) / increment
    return (
        (
            math.ceil(increment_count)
            if math.isfinite(increment_count)
            else increment_count
        )
        * increment
        * price(tariff)
    )


def shortfall(commitment, volume, rows):
    rates = commitment["service_rates"]
    if commitment["commitment_type"] == "volume":
        unit_size = size(commitment["volume_type"])
        is_met = rank(volume / unit_size) >= commitment["volume"]
        return (
            0
            if is_met
            else (commitment["volume"] * unit_size - volume) * price(rates[0])
        )
    actual_spend = 0
    for row in rows:
        services = [row["service_type"], *["data"] * (row["service_type"] == "volte")]
        matching_rates = [
            rate for service in services for rate in rates if rate["service"] == service
        ]
        if (
            matching_rates
            and (unit_price := calculate_or_none(price, matching_rates[0])) is not None
        ):
            actual_spend += row["billed_volume"] * unit_price
    return max(commitment["amount"] - actual_spend, 0, key=rank)


def reconcile_lines(lines):
    sides = {line["file_type"] for line in lines}
    totals = {
        f"{side}_{measure}": (
            sum(line[column] for line in lines if line["file_type"] == side)
            if side in sides
            else None
        )
        for measure, column in (
            ("volume", "volume_charged"),
            ("charge", "charge_excluding_tax"),
        )
        for side in ("home", "visiting")
    }
    if len(sides) < 2:
        return totals | {"status": f"{sides.pop()}_only" if sides else None}
    diffs = {
        measure: abs(totals[f"home_{measure}"] - totals[f"visiting_{measure}"])
        for measure in ("volume", "charge")
    }
    mismatched_measures = (
        measure for measure, diff in diffs.items() if not diff < 0.005
    )
    return totals | {
        "status": next(
            (f"{measure}_differs" for measure in mismatched_measures), "agreed"
        )
    }


class ReferenceBilling:
    """Compute the expected output rows of each billing job, in a method named after the job."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.deals = {
            deal["contract_uuid"]: deal for deal in read_table_rows(data_dir, "deals")
        }
        self.lines = {
            line["line_id"]: line for line in read_table_rows(data_dir, "usage_lines")
        }

    def inbound(self):
        upload_times = {
            row["file_uuid"]: row["uploaded_at"]
            for row in read_table_rows(self.data_dir, "file_registry")
        }
        rows = sorted(
            read_table_rows(self.data_dir, "monthly_usage"),
            key=itemgetter("file_uuid", "monthly_uuid"),
        )
        rows.sort(
            key=lambda row: upload_times.get(row["file_uuid"], datetime.min).replace(
                tzinfo=UTC
            ),
            reverse=True,
        )
        latest_by_key = {}
        for row in rows:
            row["usage_month"] = date(
                row["usage_month"].year, row["usage_month"].month, 1
            )
            yield row, latest_by_key.setdefault(
                itemgetter(*TRAFFIC_KEY)(row), row
            ) is row

    def outbound(self):
        groups = defaultdict(list)
        for rated_line in query_duckdb(self.data_dir, USAGE_RATING_OUTBOUND):
            line = self.lines[rated_line["line_id"]]
            pmn_pair = line["home_pmn_code"], line["visitor_pmn_code"]
            key = parse_month(line["call_month"]), *pmn_pair, line["service_type"] or ""
            groups[key].append(
                line
                | rated_line
                | dict(zip(TRAFFIC_KEY, key), volume=line["volume_charged"])
            )
        for lines in groups.values():
            billed_side = (
                "home"
                if any(line["file_type"] == "home" for line in lines)
                else "visiting"
            )
            yield from ((line, line["file_type"] == billed_side) for line in lines)

    def billable_traffic(self):
        key_columns = ("contract_uuid", "direction", *TRAFFIC_KEY, *ID_COLUMNS)
        volumes = defaultdict(lambda: ([], []))
        for direction in ("inbound", "outbound"):
            for row, billed in getattr(self, direction)():
                if row["contract_uuid"] in self.deals:
                    volumes[itemgetter(*key_columns)(row | {"direction": direction})][
                        billed
                    ].append(row["volume"])
        for key, (excluded, billed) in volumes.items():
            row = dict(zip(key_columns, key))
            side = self.deals[row["contract_uuid"]][row["direction"]] or defaultdict(
                list
            )
            has_negotiated_rate = row["service_uuid"] in [
                entry["uuid"] for entry in side["iot_rates"]
            ]
            has_standard_rate = row["tap_uuid"] in [
                entry["uuid"] for entry in side["tap_rates"]
            ]
            terms = (
                "negotiated"
                if has_negotiated_rate
                else "standard" if has_standard_rate else "none"
            )
            yield row | dict(
                terms=terms,
                billed_volume=sum_to_four_decimals(billed),
                excluded_volume=sum_to_four_decimals(excluded),
            )

    @cached_property
    def traffic(self):
        rows_by_side = defaultdict(list)
        for row in self.billable_traffic():
            rows_by_side[row["contract_uuid"], row["direction"]].append(row)
        return rows_by_side

    def used_entries(self, contract_uuid, direction, list_field, id_column, terms=None):
        entries = (self.deals[contract_uuid][direction] or {}).get(list_field, [])
        for entry_no, entry in enumerate(entries):
            if entry["uuid"] not in [
                prior_entry["uuid"] for prior_entry in entries[:entry_no]
            ]:
                traffic = self.traffic[contract_uuid, direction]
                rows = [
                    row
                    for row in traffic
                    if row[id_column] == entry["uuid"] and terms in (None, row["terms"])
                ]
                yield entry_no, entry, sum_to_four_decimals(
                    row["billed_volume"] for row in rows
                ), rows

    def items(self, contract_uuid, direction, opposite_direction):
        match_key = itemgetter("model_type", "service", "destination")
        opposite_entries = list(
            self.used_entries(
                contract_uuid, opposite_direction, "iot_rates", "service_uuid"
            )
        )
        for entry_no, entry, volume, _ in self.used_entries(
            contract_uuid, direction, "iot_rates", "service_uuid"
        ):
            opposite_volume = sum_to_four_decimals(
                other_volume
                for _, other, other_volume, _ in opposite_entries
                if match_key(other) == match_key(entry)
            )
            balanced = (
                max(min(volume, opposite_volume, key=rank), 0.0, key=rank)
                if entry["model_type"] == "balanced"
                else 0.0
            )
            yield "tariff", entry_no, volume, balanced, calculate_or_none(
                tariff_charge, entry, volume, balanced
            )
        for entry_no, entry, volume, rows in self.used_entries(
            contract_uuid, direction, "commitments", "commitment_uuid"
        ):
            yield "shortfall", entry_no, volume, 0.0, calculate_or_none(
                shortfall, entry, volume, rows
            )
        for kind, terms in (("paid", None), ("standard", "standard")):
            for entry_no, entry, volume, _ in self.used_entries(
                contract_uuid, direction, "tap_rates", "tap_uuid", terms
            ):
                yield kind, entry_no, volume, 0.0, calculate_or_none(
                    default_charge, entry, volume
                )

    def settlement_items(self):
        columns = (
            "contract_uuid",
            "direction",
            "kind",
            "entry_no",
            "volume",
            "balanced_volume",
            "charge",
        )
        for contract_uuid in self.deals:
            for direction, opposite_direction in (
                ("inbound", "outbound"),
                ("outbound", "inbound"),
            ):
                for item in self.items(contract_uuid, direction, opposite_direction):
                    yield dict(zip(columns, (contract_uuid, direction, *item)))

    def deal_offer_costing(self):
        lines_by_home_pmn = defaultdict(list)
        previous_charges = {}
        for line in self.lines.values():
            if (
                line["file_type"] == "home"
                and not get_rejection_reason(line)
                and parse_month(line["call_month"]).year == 2025
            ):
                lines_by_home_pmn[line["home_pmn_code"]].append(line)
        for document in sorted(
            PlainDeals(self.data_dir).documents,
            key=itemgetter("received_at", "document_id"),
        ):
            for side_name in (
                side_name
                for side_name in SIDES
                if document["valid"] and document["deal"].get(side_name)
            ):
                side, volumes_by_tariff = document["deal"][side_name], defaultdict(list)
                tariffs = [
                    entry | {"uuid": index}
                    for index, entry in enumerate(side["iot_rates"])
                ]
                for home_pmn in {
                    code for entry in tariffs for code in entry["serving_party"]
                }:
                    for line in lines_by_home_pmn[home_pmn]:
                        volumes_by_tariff[
                            find_first_matching_entry(tariffs, line)
                        ].append(line["volume_charged"])
                volumes_by_tariff.pop(None, None)
                charges = [
                    calculate_or_none(
                        tiered, tariffs[index], sum_to_four_decimals(volumes)
                    )
                    for index, volumes in volumes_by_tariff.items()
                ]
                charge = None if None in charges else sum(charges, 0.0)
                yield {
                    "document_id": document["document_id"],
                    "side_name": side_name,
                    "contract_uuid": document["contract_uuid"],
                    "currency_code": side["currency_code"],
                    "line_count": sum(map(len, volumes_by_tariff.values())),
                    "offer_charge": charge,
                    "previous_charge": previous_charges.get(
                        (document["contract_uuid"], side_name), {}
                    ).get(side["currency_code"]),
                }
                previous_charges[document["contract_uuid"], side_name] = {
                    side["currency_code"]: charge
                }

    def landing_to_reconciliation(self):
        reports = ReferenceReports(self.data_dir)
        groups = defaultdict(list)
        new_files = reports.first_copies(registered=False)
        new_lines = [
            line | {"file_type": reports.role_of(file)}
            for file in new_files
            for line in reports.lines_of(file)
        ]
        key_columns = (
            "home_pmn_code",
            "visitor_pmn_code",
            "usage_month",
            "service_type",
            "currency_code",
        )
        for line in [*self.lines.values(), *new_lines]:
            if line["file_type"] in ("home", "visiting") and get_rejection_reason(
                line
            ) in (None, "bad_country"):
                groups[
                    itemgetter(*key_columns)(
                        line | {"usage_month": parse_month(line["call_month"])}
                    )
                ].append(line)
        for key, lines in groups.items():
            existing_lines = [line for line in lines if "line_id" in line]
            if len(existing_lines) < len(lines):
                change = {
                    "status_before": reconcile_lines(existing_lines)["status"],
                    "added_lines": len(lines) - len(existing_lines),
                }
                yield dict(zip(key_columns, key)) | reconcile_lines(lines) | change
