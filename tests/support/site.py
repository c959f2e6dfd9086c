"""Test helpers for landing directories, synthetic reports and the input tables needed to ingest them."""

import os
from itertools import count
from pathlib import Path

from roamledger import Store
from tests.support import builders as make
from tests.support.builders import HOME, VISITOR

HEADER = "Month,Country,Partner,Called,Call Type,Calls - Net,Calls - Billed"


def report(*records: str, header: str = HEADER) -> bytes:
    return "\n".join(["Usage report", header, *records]).encode()


def calls(
    volume: float,
    month: str = "202505",
    partner: str = VISITOR,
    country: str = "Homeland",
) -> str:
    return f"{month},{country},{partner},XHO,Voice MO,1.5,{volume}"


class Workspace:
    """Input tables, landing directories and an output directory for a single test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.out_dir = str(folder / "out")
        self.landing_dir = folder / "landing"
        self.landing_dir.mkdir()
        self.clock = count(1_750_000_000)
        self.data_dir = make.write_tables(
            folder / "data",
            feed_sources=[
                make.feed_source("north"),
                make.feed_source("south", skip_rows=0),
            ],
            service_mappings=[make.mapping(1), make.mapping(2, org_name="south")],
            country_names=[{"spelling": "homeland", "iso3": "XHO"}],
            deals=[make.deal(inbound=make.side(iot_rates=[make.tariff("iot")]))],
            monthly_usage=[
                make.monthly_row(volume=100.0, file_uuid="old", service_uuid="iot"),
                make.monthly_row(volume=7.0, file_uuid="old", contract_uuid="other"),
            ],
        )

    def land(self, content, name=None, source="north"):
        mtime = next(self.clock)
        path = Path(self.landing_dir, source, name or f"{HOME}_USE_OUT_{mtime}.csv")
        path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = path.with_name(f".{path.name}")
        staging_path.write_bytes(content)
        os.utime(staging_path, (mtime, mtime))
        return staging_path.rename(path)

    def run(self, job, **options):
        return job(
            self.spark,
            self.data_dir,
            self.out_dir,
            landing_dir=str(self.landing_dir),
            **options,
        )

    def read(self, table):
        return Store(self.spark, self.data_dir, self.out_dir).read(table)
