"""Pure-Python reference implementation of report parsing and loading, used to verify the Spark jobs."""

import csv
import hashlib
import io
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time
from functools import cached_property
from operator import itemgetter

from roamledger.sources.tables import SCHEMAS
from tests.support.compare import read_table_rows

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
PRICED_SERVICES = ("voice_mo", "voice_mt", "sms", "data", "volte")

csv.field_size_limit(2**30)


def parse_number(cell):
    text = (cell or "").strip(" ")
    return float(text) if DECIMAL_PATTERN.fullmatch(text) or text == "NaN" else 0.0


def parse_service_type(call_type):
    name = call_type and call_type.lower().replace(" ", "_")
    return (
        "data"
        if name == "gprs"
        else "sms" if name and name.startswith("sms_") else name
    )


def parse_month(text):
    text = (text or "").strip(" ")
    match = re.fullmatch(
        r"([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})([T ].*)?",
        text + "01" * (len(text) == 6),
        re.S,
    )
    try:
        return date(int(match[1]), int(match[3]), int(match[4])).replace(day=1)
    except (TypeError, ValueError):
        return None


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@dataclass
class Report:
    problem: str | None = None
    raw_names: list = field(default_factory=list)
    names: list = field(default_factory=list)
    records: list = field(default_factory=list)


def read_report(content, skip_rows):
    try:
        text = (content or b"").decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        return Report("bad_encoding")
    body = "\n".join(text.split("\n")[skip_rows:])
    records = [
        record for record in csv.reader(io.StringIO(body, newline="\n")) if record
    ]
    if not records:
        return Report("no_header")
    sanitized_names = (
        "".join(c for c in name if c.isalnum() or c.isspace() or c == "_")
        for name in records[0]
    )
    report = Report(
        None,
        records[0],
        [name.replace(" ", "_").strip().lower() for name in sanitized_names],
    )
    if len(set(report.names)) < len(report.names):
        report.problem = "repeated_name"
    elif max(map(len, records)) > len(report.names):
        report.problem = "long_record"
    else:
        nulls = dict.fromkeys(report.names)
        report.records = [
            nulls | {n: cell for n, cell in zip(report.names, cells) if cell}
            for cells in records[1:]
        ]
    return report


def partner_column(mapping, columns):
    candidates = (
        mapping["partner_col"],
        "tadig",
        "hplmn_operator_id",
        "vplmn_operator_id",
    )
    return next((name for name in candidates if name in columns), None)


def get_rejection_reason(line):
    countries = [
        line[name] or ""
        for name in ("home_country", "destination_country", "called_country_code")
    ]
    if None in (line["home_pmn_code"], line["visitor_pmn_code"]):
        return "no_pair"
    if parse_month(line["call_month"]) is None:
        return "bad_month"
    countries_valid = all(
        len(code) == 3 and all(c.isalpha() and c.isupper() for c in code)
        for code in countries
    )
    return (
        "bad_country"
        if line["service_type"] in ("sms", "voice_mo", "volte") and not countries_valid
        else None
    )


def find_first_matching_entry(entries, line):
    called = line["called_country_code"]
    destination = {
        line["destination_country"]: "local",
        line["home_country"]: "home",
    }.get(called, "international")
    service = line["service_type"]
    for candidate_service in [service] * (service in PRICED_SERVICES) + ["data"] * (
        service == "volte"
    ):
        for entry in entries:
            if (
                candidate_service
                in [rate["service"] for rate in entry.get("service_rates", [entry])]
                and line["home_pmn_code"] in entry["serving_party"]
                and line["visitor_pmn_code"] in entry["served_party"]
                and (
                    candidate_service in ("data", "voice_mt")
                    or entry["destination"] in (destination, "all")
                )
            ):
                return entry["uuid"]
    return None


class ReferenceReports:
    """Computes the expected output rows of the report jobs, with one method per job."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.sources = {row["org_name"]: row for row in self.table("feed_sources")}
        self.mappings = defaultdict(list)
        for mapping in sorted(
            self.table("service_mappings"), key=lambda row: row["mapping_id"]
        ):
            self.mappings[mapping["org_name"]].append(mapping)
        self.codes = {
            row["spelling"]: row["iso3"] for row in self.table("country_names")
        }
        self.deals = sorted(self.table("deals"), key=lambda deal: deal["contract_uuid"])
        self.wide_rows = list(
            {row["row_id"]: row for row in self.table("report_rows")}.values()
        )

    def table(self, name):
        return read_table_rows(self.data_dir, name)

    @cached_property
    def files(self):
        files = [
            file
            for file in self.table("landing_files")
            if file["org_name"] in self.sources
        ]
        for file in files:
            file["report"] = read_report(
                file["file_bytes"], self.sources[file["org_name"]]["skip_rows"]
            )
            file["hash"] = hashlib.sha256(file["file_bytes"] or b"").hexdigest()
        return sorted(files, key=lambda file: (file["landed_at"], file["file_id"]))

    @cached_property
    def registrations(self):
        uuids_by_hash = defaultdict(list)
        for row in sorted(
            self.table("file_registry"),
            key=lambda row: (row["uploaded_at"], row["file_uuid"]),
        ):
            uuids_by_hash[row["sha_256_hash"]].append(row["file_uuid"])
        return dict(uuids_by_hash)

    def first_copies(self, registered):
        earliest_by_hash = {}
        for file in self.files:
            name = file["file_name"]
            pattern = self.sources[file["org_name"]]["file_pattern"]
            if (
                name.lower().endswith(".csv")
                and re.match(pattern, name)
                and file["file_bytes"]
            ):
                earliest_by_hash.setdefault(file["hash"], file)
        return [
            file
            for file in earliest_by_hash.values()
            if (file["hash"] in self.registrations) == registered
        ]

    def line_of(self, record, mapping, owner, role):
        def get_cell(mapping_key):
            return record.get(mapping[mapping_key])

        net = parse_number(get_cell("charge_excl_col"))
        gross = (
            parse_number(get_cell("charge_incl_col"))
            if mapping["charge_incl_col"] in record
            else net
        )
        if mapping["charge_excl_col"] not in record or net == 0 == gross:
            return None
        pair = [owner or None, record.get(partner_column(mapping, record))]
        home, visitor = {"home": pair, "visiting": pair[::-1]}.get(role, (None, None))
        country = record.get("country")
        country_code = (
            None
            if country is None
            else self.codes.get(country.strip(" ").lower(), "not found")
        )
        imsi_count = parse_number(get_cell("imsi_col"))
        has_service = mapping["service_col"] in record
        return {
            "call_month": get_cell("month_col"),
            "currency_code": get_cell("currency_col"),
            "home_country": record.get("country_iso3", country_code),
            "destination_country": get_cell("called_country_col"),
            "called_country_code": get_cell("called_country_col"),
            "home_pmn_code": home,
            "visitor_pmn_code": visitor,
            "service_type": (
                parse_service_type(get_cell("service_col"))
                if has_service
                else mapping["service_name"]
            ),
            "volume_charged": parse_number(get_cell("volume_charged_col")),
            "volume_chargeable": parse_number(get_cell("volume_chargeable_col")),
            "imsi_used": int(imsi_count) if -(2**31) - 1 < imsi_count < 2**31 else 0,
            "charge_excluding_tax": net,
            "charge_including_tax": gross,
            "pct_of_total_charge": parse_number(get_cell("pct_col")),
        }

    def role_of(self, file):
        source = self.sources[file["org_name"]]
        name = file["file_name"]
        return next(
            (
                role
                for role in ("home", "visiting")
                if re.search(source[f"{role}_pattern"], name)
            ),
            None,
        )

    def lines_of(self, file):
        owner = dict(enumerate(file["file_name"].split("_"))).get(
            self.sources[file["org_name"]]["owner_token"]
        )
        role = self.role_of(file)
        return [
            {
                "file_id": file["file_id"],
                "file_row": file_row,
                "mapping_id": mapping["mapping_id"],
                **line,
            }
            for mapping in self.mappings[file["org_name"]]
            for file_row, record in enumerate(file["report"].records, 1)
            if "call_type" in record
            and (line := self.line_of(record, mapping, owner, role))
        ]

    def load(self, file):
        """Return the file's monthly usage rows and its line counts by status."""
        lines_by_pair = defaultdict(list)
        rows_by_key = {}
        status_counts = Counter()
        for line in self.lines_of(file):
            lines_by_pair[line["home_pmn_code"], line["visitor_pmn_code"]].append(line)
        for (home, visitor), lines in lines_by_pair.items():
            latest_month = max(
                parse_month(line["call_month"]) or date.min for line in lines
            )
            month_start = datetime(latest_month.year, latest_month.month, 1, tzinfo=UTC)
            pair_deals = (
                deal
                for deal in self.deals
                if home in deal["home_pmns"] and visitor in deal["visitor_pmns"]
            )
            active_deals = (
                deal
                for deal in pair_deals
                if deal["start_period"] <= month_start <= deal["end_period"]
            )
            deal = max(
                active_deals, key=lambda deal: deal["start_period"], default=None
            )
            for line in lines:
                status = (
                    "quarantined"
                    if get_rejection_reason(line)
                    else "rated" if deal else "without_deal"
                )
                status_counts[status] += 1
                key = {
                    "usage_month": parse_month(line["call_month"]),
                    "hpmn": home,
                    "vpmn": visitor,
                }
                key["service_type"] = line["service_type"] or ""
                if status == "rated":
                    inbound_terms = deal["inbound"] or defaultdict(list)
                    rows_by_key[tuple(key.values())] = {
                        "sha_256_hash": file["hash"],
                        **key,
                        "org_name": file["org_name"],
                        "volume": line["volume_charged"],
                        "contract_uuid": deal["contract_uuid"],
                        "service_uuid": find_first_matching_entry(
                            inbound_terms["iot_rates"], line
                        ),
                        "commitment_uuid": find_first_matching_entry(
                            inbound_terms["commitments"], line
                        ),
                        "tap_uuid": find_first_matching_entry(
                            inbound_terms["tap_rates"], line
                        ),
                    }
        return list(rows_by_key.values()), status_counts

    def landing_to_usage(self):
        return [
            line
            for file in self.first_copies(registered=False)
            for line in self.lines_of(file)
        ]

    def landing_watch_stream(self):
        return [
            row
            for file in self.first_copies(registered=False)
            for row in self.load(file)[0]
        ]

    def landing_to_monthly(self):
        return [
            {name: row[name] for name in row if name != "org_name"}
            for row in self.landing_watch_stream()
        ]

    def ingest_run_audit(self):
        for file in self.first_copies(registered=False):
            report, (rows, status_counts) = file["report"], self.load(file)
            failure_checks = {
                report.problem: report.problem,
                "no_mappings": not self.mappings[file["org_name"]],
                "no_call_type": "call_type" not in report.names,
                "no_lines": not status_counts,
            }
            yield {
                "file_id": file["file_id"],
                "outcome": next(filter(failure_checks.get, failure_checks), "loaded"),
                "record_count": len(report.records),
                "line_count": status_counts.total(),
                "quarantined": status_counts["quarantined"],
                "without_deal": status_counts["without_deal"],
                "overwritten": status_counts["rated"] - len(rows),
                "stored_rows": len(rows),
            }

    def landing_restart_recovery(self):
        loaded_file_uuids = {row["file_uuid"] for row in self.table("monthly_usage")}
        for file in self.first_copies(registered=True):
            if loaded_file_uuids.isdisjoint(self.registrations[file["hash"]]):
                rows = self.load(file)[0]
                yield {
                    "sha_256_hash": file["hash"],
                    "file_id": file["file_id"],
                    "file_uuid": self.registrations[file["hash"]][0],
                    "stored_rows": len(rows),
                    "contracts": len({row["contract_uuid"] for row in rows}),
                    "volume_checksum": sum((row["volume"] for row in rows), 0.0),
                }

    def landing_reload(self):
        get_key = itemgetter("usage_month", "hpmn", "vpmn", "service_type")
        existing = defaultdict(dict)
        for row in sorted(self.table("monthly_usage"), key=itemgetter("monthly_uuid")):
            usage_date = (
                row["usage_month"].date()
                if row["usage_month"].time() == time.min
                else None
            )
            existing[row["file_uuid"]].setdefault(
                get_key(row | {"usage_month": usage_date}), row["monthly_uuid"]
            )
        for file in self.first_copies(registered=True):
            file_uuid = next(
                (uuid for uuid in self.registrations[file["hash"]] if uuid in existing),
                None,
            )
            for row in self.load(file)[0] if file_uuid else []:
                record = row | {
                    "file_uuid": file_uuid,
                    "usage_month": datetime.combine(row["usage_month"], time.min),
                }
                columns = [
                    name for name in SCHEMAS["monthly_usage"] if name != "monthly_uuid"
                ]
                yield {name: record[name] for name in columns} | {
                    "stored_uuid": existing[file_uuid].get(get_key(row))
                }

    def landing_to_contract_volumes(self):
        new_rows = self.landing_to_monthly()
        affected_contracts = {row["contract_uuid"] for row in new_rows}
        groups = defaultdict(list)
        for row in new_rows + self.table("monthly_usage"):
            items = {
                "iot": row["service_uuid"],
                "commitment": row["commitment_uuid"],
                "tap": row["tap_uuid"],
            }
            items["standard"] = (
                row["service_type"] if row["service_uuid"] is None else None
            )
            for kind, item in items.items():
                if item is not None and row["contract_uuid"] in affected_contracts:
                    groups[row["contract_uuid"], kind, item].append(row)
        for key, rows in groups.items():
            yield dict(zip(("contract_uuid", "kind", "item"), key)) | {
                "volume_before": sum(
                    (row["volume"] for row in rows if "monthly_uuid" in row), 0.0
                ),
                "volume_after": sum(row["volume"] for row in rows),
                "added_rows": sum("monthly_uuid" not in row for row in rows),
            }

    def report_csv_read(self):
        for file in self.files:
            if file["report"].problem:
                yield {
                    "file_id": file["file_id"],
                    "file_row": 0,
                    "cells": None,
                    "problem": file["report"].problem,
                }
            for file_row, record in enumerate(file["report"].records, 1):
                cells = [
                    {"clean_name": name, "cell_text": text}
                    for name, text in record.items()
                    if text
                ]
                yield {
                    "file_id": file["file_id"],
                    "file_row": file_row,
                    "cells": cells,
                    "problem": None,
                }

    def report_header_columns(self):
        for file in self.files:
            report = file["report"]
            mapped_columns = {
                mapping[key]
                for mapping in self.mappings[file["org_name"]]
                for key in mapping
                if key.endswith("_col")
            }
            for column_no, (raw_name, name) in enumerate(
                zip(report.raw_names, report.names)
            ):
                yield {
                    "file_id": file["file_id"],
                    "column_no": column_no,
                    "raw_name": raw_name,
                    "clean_name": name,
                    "clashes": report.names.count(name) > 1,
                    "mapped": name in mapped_columns,
                }

    def report_column_types(self):
        type_checks = {
            "empty": lambda text: False,
            "boolean": lambda text: text.lower() in ("true", "false"),
            "integer": re.compile(r"[+-]?[0-9]+").fullmatch,
            "float": lambda text: DECIMAL_PATTERN.fullmatch(text) or text == "NaN",
            "date": lambda text: re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            and parse_month(text),
            "text": lambda text: True,
        }
        for file in self.files:
            for name in [] if file["report"].problem else file["report"].names:
                cells = [record[name] for record in file["report"].records]
                dtype = next(
                    t
                    for t, check in type_checks.items()
                    if all(map(check, filter(None, cells[:5000])))
                )
                yield {
                    "file_id": file["file_id"],
                    "clean_name": name,
                    "inferred_type": dtype,
                    "value_count": sum(map(bool, cells)),
                    "misfit_count": sum(
                        not type_checks[dtype](cell) for cell in cells if cell
                    ),
                }

    def mapping_column_coverage(self):
        for file in self.files:
            names = file["report"].names
            for mapping in (
                [] if file["report"].problem else self.mappings[file["org_name"]]
            ):
                mapped_columns = {
                    mapping[key] for key in mapping if key.endswith("_col")
                }
                yield {
                    "file_id": file["file_id"],
                    "mapping_id": mapping["mapping_id"],
                    "applies": mapping["charge_excl_col"] in names,
                    "incl_falls_back": mapping["charge_excl_col"] in names
                    and mapping["charge_incl_col"] not in names,
                    "partner_column": partner_column(mapping, names),
                    "missing_columns": sorted(mapped_columns - {None, *names}),
                }

    def report_wide_to_long(self):
        return [
            {"row_id": row["row_id"], "mapping_id": mapping["mapping_id"], **line}
            for row in self.wide_rows
            for mapping in self.mappings[row["org_name"]]
            if (line := self.line_of(row, mapping, row["owner_pmn"], row["file_type"]))
        ]

    def uncharged_volume(self):
        groups = defaultdict(list)
        for row in self.wide_rows:
            for mapping in self.mappings[row["org_name"]]:
                columns = ("charge_excl_col", "charge_incl_col", "volume_charged_col")
                net, gross, volume = (
                    parse_number(row.get(mapping[column])) for column in columns
                )
                if mapping["charge_excl_col"] in row and net == gross == 0 != volume:
                    groups[
                        row["owner_pmn"], row["file_type"], mapping["mapping_id"]
                    ].append((row["file_uuid"], volume))
        for key, group in groups.items():
            file_uuids, volumes = zip(*group)
            totals = {
                "row_count": len(group),
                "file_count": len(set(file_uuids)),
                "volume": sum(volumes),
            }
            yield dict(zip(("owner_pmn", "file_type", "mapping_id"), key)) | totals

    def report_number_audit(self):
        value_counts = defaultdict(Counter)
        for row in self.wide_rows:
            for name in row:
                if "__" in name or name in ("no_imsi", "_of_total_charge"):
                    value_counts[row["org_name"], name][
                        (row[name] or "").strip(" ")
                    ] += 1
        for (org_name, name), counts in value_counts.items():
            invalid = sorted(
                text
                for text in counts
                if text not in ("", "NaN") and not DECIMAL_PATTERN.fullmatch(text)
            )
            yield {
                "org_name": org_name,
                "column_name": name,
                "empty_count": counts[""],
                "number_count": sum(
                    counts[text] for text in counts if DECIMAL_PATTERN.fullmatch(text)
                ),
                "nan_count": counts["NaN"],
                "junk_count": sum(counts[text] for text in invalid),
                "commonest_junk": max(invalid, key=counts.get, default=None),
            }

    def call_type_mapping(self):
        for label, count in Counter(row["call_type"] for row in self.wide_rows).items():
            service = parse_service_type(label)
            yield {
                "call_type": label,
                "service_type": service,
                "rateable": service in PRICED_SERVICES,
                "row_count": count,
            }

    def country_code_lookup(self):
        for country, count in Counter(
            row["country"] for row in self.wide_rows if row["country"] is not None
        ).items():
            key = country.strip(" ").lower()
            candidates = (
                []
                if key in self.codes
                else [name for name in self.codes if abs(len(name) - len(key)) <= 2]
            )
            distance, nearest = min(
                ((edit_distance(key, name), name) for name in candidates),
                default=(math.inf, None),
            )
            yield {
                "country": country,
                "iso3": self.codes.get(key, "not found"),
                "suggested_iso3": self.codes[nearest] if distance <= 2 else None,
                "distance": distance if distance <= 2 else None,
                "row_count": count,
            }
