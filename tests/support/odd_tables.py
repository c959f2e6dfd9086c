"""Synthetic test data for all tables, in which nearly every row covers an edge case.

Values are sampled from small pools to produce key collisions, adjacent periods and ties. Some files and
documents are intentionally corrupt.
"""

import copy
import csv
import hashlib
import io
import json
import random
from datetime import timedelta

from tests.support import builders as make
from tests.support.builders import utc_datetime, make_uuid

NAN = float("nan")
NETWORK_CODES = ["XAA01", "XBB02", "XCC_3", "XDÉ04"]
SERVICES = ["voice_mo", "voice_mt", "sms", "data", "volte"]
UNITS = ["seconds", "minutes", "minutes", "sms", "KB", "KB", "MB", "GB", "mb"]
COUNTRIES = {
    "alduria": "XAA",
    "bévaland": "XBB",
    "republic of alduria": "XAA",
    "aldurio": "XCC",
    "xaa": "XAA",
    "q": "ÅÄÖ",
}
COUNTRY_TEXTS = ["Alduria"] * 8 + [
    " BÉVALAND ",
    "Bevaland",
    "Alduri",
    "Aldruia",
    "XAB",
    "Q",
    "",
    "😀lduria",
    "Nowhere",
    None,
]
COUNTRY_CODES = ["XAA", "XBB", "XCC"] * 8 + [
    "ÅÄÖ",
    "xaa",
    " XAA",
    "XAA\n",
    "X1A",
    "not found",
    None,
]
MONTH_TEXTS = ["202503", "202504", "202505"] * 8 + [
    *(
        " 202502 ",
        "20250531",
        "2025-06-01T00:30:00+02:00",
        "20250430 late",
        "2024-02-29",
        "2025-03-31 \n",
    ),
    *(
        "202513",
        "202500",
        "000001",
        "2025-02-30",
        "2025-05",
        "202505T1",
        "2025-W20-1",
        "２０２５０５",
        "202505\n",
        "",
        None,
    ),
]
NUMBER_TEXTS = ["0", "12", "3.25", "40"] * 4 + [
    *(" 7 ", "-2", "+4.", ".5", "3e2", "-0", "0.0", "NaN", "2147483648", "-1.9"),
    *(
        "nan",
        "1,5",
        "1d",
        "0x1F",
        "１２",
        "5\n",
        "\t5",
        "Infinity",
        ".",
        "n/a",
        "",
        None,
    ),
]
CALL_TYPES = ["Voice MO", "Voice MT", "SMS MO", "GPRS", "VoLTE"] * 3 + [
    "sms mt",
    "GPRS ",
    "SMS-MO",
    "VIDÉO Call",
    "",
    None,
]
HEADER = [
    *(
        "Month",
        "Currency",
        "Country",
        "Partner",
        "TADIG",
        "Called",
        "Call Type",
        "No. IMSI",
        "% of Total charge",
    ),
    *(
        f"{group} - {measure}"
        for group in ("Calls", "Texts")
        for measure in ("Gross", "Net", "Billed", "Used")
    ),
]


class EdgeCaseTableGenerator:
    """Generate random edge-case tables, deterministically for a given seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.files = [make_uuid(f"file {index}") for index in range(14)]

    def pick(self, *choices):
        return self.random.choice(choices)

    def seldom(self, rare_value, default, probability=0.1):
        return rare_value if self.random.random() < probability else default

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def with_repeats(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + [rows[0]] * 40
        return self.random.sample(rows, len(rows))

    def volume(self):
        return self.seldom(
            NAN, self.pick(0.0, -20.0, 0.25, 10.0, 30.0, 50.0, 100.0, 1024.0), 0.004
        )

    def instant(self):
        month_start = utc_datetime(f"2025-{self.random.randint(1, 12):02d}-01")
        return month_start + timedelta(
            seconds=self.pick(
                0, 0, 0, 0, -1, 1, -2, -1.000001, 0.5, -86_400, -86_401, 14 * 86_400
            )
        )

    def side(self, home, visitor):
        def make_entry(kind):
            return {
                "uuid": f"{kind} {self.pick(0, 1, 2)}",
                "destination": self.pick(
                    "all", "all", "home", "local", "international", "mars"
                ),
                "serving_party": self.seldom(
                    self.some(lambda: self.pick(*NETWORK_CODES), 2),
                    [*filter(None, home)],
                ),
                "served_party": self.seldom(NETWORK_CODES, [*filter(None, visitor)]),
            }

        def make_price():
            rate = self.seldom(NAN, self.pick(0.0, 0.5, 1.0, 3.0), 0.01)
            service = self.seldom("fax", self.pick(*SERVICES))
            return make.price(
                rate,
                self.pick(*UNITS),
                rate_unit=self.pick(1.0, 1.0, 1.0, 10.0, 0.0, -2.0),
                service=service,
            )

        def make_tier():
            threshold = self.pick(None, 0, 1, 30, 100, 600, 6000, -5)
            return make_price() | {
                "charge_unit": self.pick(1.0, 30.0, 0.5, 0.0),
                "charge_type": self.pick(*UNITS),
                "threshold": threshold,
                "threshold_type": None if threshold is None else self.pick(*UNITS),
            }

        def make_tariff():
            terms = {
                "service": make_price()["service"],
                "back_to_first": self.pick(True, False),
                "tiers": [make_tier(), *self.some(make_tier, 3)],
            }
            balanced_terms = {"model_type": "balanced"} | {
                f"balanced_{name}": value for name, value in make_price().items()
            }
            return (
                make_entry("iot")
                | terms
                | self.pick({"model_type": "structured"}, balanced_terms)
            )

        def make_commitment():
            rates = self.some(
                lambda: make_price() | {"uuid": make_uuid(self.random.random())}, 3
            )
            volume_terms = {
                "commitment_type": "volume",
                "volume": self.pick(0, 1, 100, 6000),
                "volume_type": self.pick(*UNITS),
            }
            financial_terms = {
                "commitment_type": "financial",
                "amount": self.pick(0.0, 50.5, 777.7),
            }
            return (
                make_entry("commitment")
                | {"service_rates": rates}
                | self.pick(volume_terms, financial_terms)
            )

        return make.side(
            tax=self.pick(True, False),
            tap_rate_tax=self.pick(True, False, None),
            tap_rate_currency_code=self.pick("EUR", "EUR", "EUR", "USD", None),
            iot_rates=self.some(make_tariff, 6),
            commitments=self.some(make_commitment, 3),
            tap_rates=self.some(
                lambda: make_entry("tap") | make_tier() | {"model_type": "tap_rate"}, 4
            ),
        )

    def deal(self, index):
        first, second, third, fourth = NETWORK_CODES
        home = self.pick(
            [first],
            [first],
            [first, first],
            [second],
            [second, third],
            [third, None, second],
            [],
        )
        visitor = self.pick(
            [second],
            [second],
            [first],
            [fourth, first],
            [f"XZZ{index:02d}", f"XZZ{index + 3:02d}"],
        )
        start, end = sorted(
            [
                self.instant(),
                self.seldom(utc_datetime("2031-12-31 23:59:59"), self.instant()),
            ]
        )
        side_names = self.pick(
            *[["inbound"], ["inbound", "outbound"]] * 3,
            ["outbound"],
            ["partner_to_client"],
            ["inbound", "client_to_partner"],
        )
        return make.deal(
            f"deal {index}",
            home_pmns=home,
            visitor_pmns=visitor,
            start_period=start,
            end_period=end,
            partner_uuid=make_uuid(self.seldom("client", "partner", 0.3)),
            laterality=self.pick("unilateral", "bilateral"),
            direction=self.pick("inbound", "outbound", None),
            **{
                name: self.side(
                    *((visitor, home) if name == "outbound" else (home, visitor))
                )
                for name in side_names
            },
        )

    def usage_line(self, index):
        return make.line(
            line_id=index * 7 - 100,
            file_uuid=self.pick(*self.files),
            file_type=self.pick("home", "home", "visiting", "visiting", "unknown"),
            received_at=self.instant(),
            call_month=self.pick(*MONTH_TEXTS),
            currency_code=self.seldom(
                self.pick("USD", " EUR", "", 'E,"R\n', None), "EUR", 0.2
            ),
            home_pmn_code=self.seldom(
                self.pick(None, "", "xaa01", "XAA01 "),
                self.pick(*NETWORK_CODES[:3], NETWORK_CODES[0]),
            ),
            visitor_pmn_code=self.seldom(
                self.pick(None, "😀"), self.pick(*NETWORK_CODES, NETWORK_CODES[1])
            ),
            service_type=self.seldom(
                self.pick(None, "", "fax", "SMS"), self.pick(*SERVICES)
            ),
            volume_charged=self.volume(),
            charge_excluding_tax=self.seldom(float("inf"), self.volume(), 0.002),
            charge_including_tax=self.volume(),
            **{
                column: self.pick(*COUNTRY_CODES)
                for column in (
                    "home_country",
                    "destination_country",
                    "called_country_code",
                )
            },
        )

    def stored_ids(self):
        kind_by_column = {
            "service_uuid": "iot",
            "commitment_uuid": "commitment",
            "tap_uuid": "tap",
        }
        return {"file_uuid": self.pick(*self.files)} | {
            column: f"{kind} {self.pick(0, 1, 1, 3)}"
            for column, kind in kind_by_column.items()
        }

    def monthly_row(self, index):
        return (
            make.monthly_row(
                monthly_uuid=make_uuid(f"month {index}"),
                usage_month=self.instant()
                - self.seldom(timedelta(days=365), timedelta()),
                volume=self.volume(),
                service_type=self.pick(*SERVICES, "", "fax"),
                hpmn=self.pick(*NETWORK_CODES[:2], NETWORK_CODES[0], ""),
                vpmn=self.seldom(
                    self.pick(f"XZZ0{index % 9}", ""), self.pick(*NETWORK_CODES[:2])
                ),
                contract_uuid=self.seldom(
                    self.pick(None, "gone"), f"deal {self.random.randrange(40)}"
                ),
            )
            | self.stored_ids()
            | self.seldom(
                {self.pick("service_uuid", "commitment_uuid", "tap_uuid"): None},
                {},
                0.3,
            )
        )

    def monthly_rows(self):
        rows = [self.monthly_row(index) for index in range(1500)]
        amended_deal_rows = [
            row
            | {
                "monthly_uuid": make_uuid(f"amended {index}"),
                "contract_uuid": f"deal {40 + index % 50}",
            }
            for index, row in enumerate(rows[:200])
        ]
        return rows + amended_deal_rows

    def link(self, index):
        imsi = f"00101{self.random.randrange(6):010d}"
        return {
            "link_uuid": make_uuid(f"link {index}"),
            "daily_uuid": self.pick(
                None, make_uuid(f"day {self.random.randrange(330)}")
            ),
            "monthly_uuid": self.seldom(
                None, make_uuid(f"month {self.random.randrange(1600)}")
            ),
            "imsi": self.seldom(
                self.pick(f" {imsi} ", imsi[1:], f"{imsi}\n", "00101**********", ""),
                imsi,
            ),
        }

    def cell(self, column):
        values_by_column = {
            "Month": MONTH_TEXTS,
            "Currency": ["EUR", "EUR", None, "true", "FALSE"],
            "Country": COUNTRY_TEXTS,
            "Country ISO3": COUNTRY_CODES,
            "Called": COUNTRY_CODES,
            "Call Type": CALL_TYPES,
            "Remark": [
                'said "no", twice\r\n\r\nand left',
                '"',
                "x," * 20_000,
                "2025-02-28",
                "2025-02-30",
                None,
            ],
        }
        return self.pick(
            *values_by_column.get(
                column,
                (
                    [*NETWORK_CODES[:2] * 4, "XCC_3", None]
                    if column in ("Partner", "TADIG")
                    else NUMBER_TEXTS
                ),
            )
        )

    def report(self, skip_rows):
        header = [column for column in HEADER if self.random.random() > 0.06]
        header += self.seldom(
            [self.pick("Country ISO3", "Remark", " Größe²\t", "", "MONTH!")], [], 0.5
        )
        self.random.shuffle(header)
        records = self.some(
            lambda: [self.cell(column) for column in header][
                : self.seldom(self.pick(0, 3), None)
            ],
            30,
        )
        records += self.seldom([["total"] * (len(header) + 1)], [], 0.05)
        buffer = io.StringIO(newline="")
        buffer.write(
            self.seldom("\ufeff", "")
            + "".join(self.pick('"Usage\n', "\n", "a,b\r\n") for _ in range(skip_rows))
        )
        quoting = self.seldom(csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
        writer = csv.writer(
            buffer, lineterminator=self.pick("\n", "\r\n"), quoting=quoting
        )
        writer.writerows([*self.seldom([[]], []), header, *records])
        return self.seldom(
            self.pick(None, b"", b"title only", "Bévaland\n".encode("latin-1")),
            buffer.getvalue().encode(),
        )

    def landing_files(self, sources):
        files = []
        for file_id in range(70):
            source = self.pick(*sources, *sources[:2] * 3, make.feed_source("stranger"))
            role = self.pick(*["OUT", "IN"] * 4, "IN_OUT", "X")
            owner = self.seldom("", self.pick(*NETWORK_CODES[:2]))
            kind = self.seldom("use", "USE")
            file_name = (
                f"{owner}_{kind}_{role}_1.{self.seldom('txt', self.pick('csv', 'CSV'))}"
            )
            content = (
                self.pick(*files)["file_bytes"]
                if file_id % 6 == 5
                else self.report(source["skip_rows"])
            )
            files.append(
                make.landed_file(
                    content,
                    file_id=file_id,
                    org_name=source["org_name"],
                    file_name=file_name,
                    landed_at=self.instant(),
                )
            )
        return files

    def registry(self, files):
        hashes = [
            hashlib.sha256(file["file_bytes"] or b"").hexdigest() for file in files[:22]
        ]
        return [
            {
                "file_uuid": file_uuid,
                "sha_256_hash": self.pick(*hashes),
                "uploaded_at": self.instant(),
                "org_name": self.pick("north", None),
            }
            for file_uuid in self.files[2:]
            + [make_uuid(f"not stored {index}") for index in range(16)]
        ]

    def submitted_deal(self):
        terms = make.side(
            iot_rates=[
                make.tariff(
                    make_uuid(1),
                    "sms",
                    "home",
                    tiers=[make.tier(), make.tier(0.5, 10), make.tier(0.25, 20)],
                ),
                make.tariff(None, "sms", "local"),
                make.balanced_tariff(),
            ],
            commitments=[
                make.volume_commitment(),
                make.financial_commitment(None, 5, "sms", "home"),
            ],
            tap_rates=[
                make.default_tariff(),
                make.default_tariff(None, 1e-7, "sms", "local"),
            ],
        )
        side_pair = self.pick(
            ("inbound", "outbound"),
            ("inbound", "outbound"),
            ("client_to_partner", "partner_to_client"),
        )
        addendum = {
            "heading": "Fees",
            "content": "None.",
            "org_uuid": make_uuid("client"),
            "addendum_type": "custom",
        }
        sides = {"inbound": None} | {name: copy.deepcopy(terms) for name in side_pair}
        return make.submitted_deal(
            laterality="bilateral", addendums=[addendum], editor={"tax": 1}, **sides
        )

    def tamper(self, deal):
        """Mutate one random value in a deal, usually to violate a validation rule, otherwise the schema."""
        mutations_by_field = {
            "destination": ["all", "home", "local"],
            "service": ["sms", "voice_mo", "data"],
            "serving_party": [
                [],
                ["ÄÖÜ0١", "AB123", "ABC-1", "ABC1", "ABC12\n", "ABC😀"],
            ],
            "threshold": [None, 0, -1, 10, 15, 2.5, 1e30],
            "tiers": [[]],
            "service_rates": [[], [make.price(service="voice_mo")] * 2],
            "volume_type": ["seconds", "MB", "Minutes"],
            "model_type": ["structured", "balanced", "tap_rate"],
            "balanced_rate": [0.25],
            "laterality": ["unilateral", "unilateral", "Bilateral"],
            "addendum_type": ["system"],
            "start_period": [
                "2025-12-31T22:59:59Z",
                "2025-12-31T23:00+00:00",
                "2025-02-30T00:00:00Z",
                "2025-01-01T00:00:00",
            ],
            "client_uuid": [make_uuid("client").upper(), "client"],
        } | dict.fromkeys(
            (
                "tap_rate_currency_code",
                "org_uuid",
                "inbound",
                "outbound",
                "client_to_partner",
            ),
            [None],
        )

        def iter_locations(container):
            for key in (
                container if isinstance(container, dict) else range(len(container))
            ):
                yield container, key
                if isinstance(container[key], dict | list):
                    yield from iter_locations(container[key])

        field = self.seldom(
            None,
            self.pick(
                *mutations_by_field,
                "destination",
                "destination",
                "service",
                "threshold",
            ),
            0.25,
        )
        container, key = self.pick(
            *(
                [location for location in iter_locations(deal) if location[1] == field]
                or iter_locations(deal)
            )
        )
        container[key] = copy.deepcopy(
            self.pick(
                *mutations_by_field.get(
                    field, [None, "word", 7, True, [], {}, [None], "absent"]
                )
            )
        )
        if container[key] == "absent":
            del container[key]

    def document(self, document_id):
        deal = self.submitted_deal()
        self.some(lambda: self.tamper(deal), 3)
        payload = json.dumps(
            deal,
            indent=self.pick(None, 1),
            ensure_ascii=self.pick(True, False),
            sort_keys=self.pick(True, False),
        )
        edge_case_payload = self.pick(
            None,
            "",
            "null",
            f"[{payload}]",
            payload[:-9],
            payload + " x",
            payload + "]",
            '{"laterality": 1,' + payload[1:],
        )
        return make.document(
            self.seldom(edge_case_payload, payload),
            document_id=document_id,
            contract_uuid=f"deal {self.random.randrange(40, 90)}",
            org_uuid=self.pick(
                make_uuid("client"),
                make_uuid("client").upper(),
                make_uuid("partner"),
                None,
            ),
            received_at=self.instant(),
        )

    def tables(self):
        sources = [
            make.feed_source("north"),
            make.feed_source("south", skip_rows=0, file_pattern="XAA|XBB", pmn_token=4),
            make.feed_source("idle", skip_rows=3, owner_token=9, pmn_length=3),
        ]
        files = self.landing_files(sources)
        normalized_names = [
            name.lower()
            .replace("- ", " ")
            .replace(" ", "_")
            .replace(".", "")
            .replace("%", "")
            for name in HEADER
        ]
        wide_rows = [
            {
                "row_id": row_id,
                "file_uuid": self.pick(*self.files),
                "org_name": self.pick("north", "south", "idle"),
            }
            | {
                "owner_pmn": self.pick("XAA01", ""),
                "file_type": self.pick("home", "visiting", "unknown"),
            }
            | {
                normalized_name: self.cell(name)
                for name, normalized_name in zip(HEADER, normalized_names)
            }
            for row_id in range(400)
        ]
        return {
            "feed_sources": sources,
            "service_mappings": [
                make.mapping(20, "calls"),
                make.mapping(3, "texts"),
                make.mapping(4, "faxes", charge_incl_col="calls__gross"),
                make.mapping(
                    5,
                    "calls",
                    org_name="south",
                    partner_col="nobody",
                    charge_incl_col="nothing",
                ),
                make.mapping(
                    6,
                    "texts",
                    org_name="south",
                    service_col=None,
                    service_name="sms",
                    pct_col="nothing",
                ),
            ],
            "country_names": [
                {"spelling": spelling, "iso3": code}
                for spelling, code in COUNTRIES.items()
            ],
            "landing_files": files,
            "file_registry": self.registry(files),
            "report_rows": self.with_repeats(wide_rows),
            "usage_lines": self.with_repeats(
                [self.usage_line(index) for index in range(2000)]
            ),
            "deals": [self.deal(index) for index in range(70)],
            "deal_documents": self.with_repeats(
                [self.document(index) for index in range(300)]
            ),
            "monthly_usage": self.monthly_rows(),
            "daily_usage": [
                make.daily_row(
                    volume=self.volume(),
                    daily_uuid=make_uuid(f"day {index}"),
                    usage_day=self.instant(),
                    **self.stored_ids(),
                )
                for index in range(300)
            ],
            "imsi_links": [self.link(index) for index in range(400)],
        }
