"""Pipeline steps that load landed reports into the usage and monthly tables, shared by batch loads and the watcher.

    screen -> parse -> store lines -> validate -> aggregate -> rate -> store and register

A file in a folder is read once for hashing when first seen, and again for parsing if it is loaded. Records that a
step rejects are written to a separate table, in the same transaction as the lines and the monthly rows.
"""

from concurrent.futures import Future
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull

from roamledger.operators import intake, load_audit
from roamledger.operators.lines import validate_lines
from roamledger.operators.monthly import (
    ENTRY_IDS,
    MONTHLY_COLUMNS,
    KeepStrategy,
    by_month,
    aggregate_by_monthly_key,
    rate_monthly,
)
from roamledger.operators.reshape import (
    ID_LANES,
    LINE_VALUE_COLUMNS,
    reports_to_lines,
    with_persistent_ids,
)
from roamledger.scaling import broadcast_if_few_keys, skew_join, spread
from roamledger.session import checkpointed, save_with_metrics
from roamledger.sources.csv_reports import IS_LARGE, repartition_large_reports
from roamledger.sources.landing import (
    FILE_IDENTITY_COLUMNS,
    HASH_COLUMN,
    open_landed_reports,
    with_hash,
)
from roamledger.sources.store import Store, Transaction

# Tables where a load writes rows keyed by file uuid, in addition to the registry and the monthly table.
TABLES_PER_FILE = (
    "usage_lines",
    "quarantined_report_lines",
    "pairs_without_deal",
    "load_audit",
)

# Key of the mark holding the next free line id. Ids below _MIN_LINE_ID are reserved for imported lines.
_NEXT_LINE_ID = "next_line_id"
_MIN_LINE_ID = 2**48


class ParsedBatch(NamedTuple):
    """The ``rows`` returned by ``reports_to_lines``, their file count, and the number of line ids they need."""

    rows: DataFrame
    file_count: int
    id_count: int


class RatedBatch(NamedTuple):
    """A batch's rated monthly ``rows``, usage lines and audit records. The contract is null where no deal is active."""

    rows: DataFrame
    lines: Future[DataFrame]
    audit: Future[DataFrame]


class LoadResult(NamedTuple):
    """The rows that loading new files adds to the registry, usage line, monthly and audit tables."""

    registrations: DataFrame
    lines: Future[DataFrame]
    monthly: Future[DataFrame]
    audit: Future[DataFrame]


def _read_intake_log(store: Store) -> DataFrame | None:
    return store.read("intake_log") if store.was_written("intake_log") else None


def screen_files(store: Store, files: DataFrame, hash_all: bool = False) -> DataFrame:
    """Hash each landed file and assign its status based on the store's feed sources and file registry.

    Files rejected by name are not opened unless ``hash_all`` is set.
    """
    name_checked = intake.with_rejection_reason(files, store.read("feed_sources"))
    hashed = with_hash(
        name_checked, None if hash_all else isnull("rejection"), _read_intake_log(store)
    )
    return intake.classify_files(hashed, store.read("file_registry"))


@dataclass(frozen=True)
class Loader:
    """Loads a subset of the landed ``files`` in a single transaction.

    ``keep`` controls how a file's lines with the same month, pair and service are deduplicated: keep the last, keep
    the first, or sum them. Set ``again`` to reprocess files that may already be loaded, overwriting all their
    existing lines, quarantine records and audit records.
    """

    store: Store
    transaction: Transaction
    files: DataFrame
    keep: KeepStrategy = "last"
    again: bool = False

    def load_new_files(self) -> LoadResult:
        """Screen the files, then store the lines and monthly rows of the new ones and register them."""
        new_files = self.screen_and_log().filter("status = 'new'")
        rated = self.rate(new_files)
        monthly = self.insert(rated.rows)
        registrations = intake.get_new_registrations(new_files)
        self.transaction.append("file_registry", registrations)
        return LoadResult(registrations, rated.lines, monthly, rated.audit)

    def screen_and_log(self, hash_all: bool = False) -> DataFrame:
        """Screen the files and upsert new or changed entries into ``intake_log``."""
        screened = screen_files(self.store, self.files, hash_all)
        intake_log = _read_intake_log(self.store)
        if intake_log is None:
            return self.transaction.upsert("intake_log", screened, ["file_id"]).result()
        screened = checkpointed(screened)
        changed = skew_join(
            screened, intake_log, ["file_id", HASH_COLUMN, "status"], "left_anti"
        )
        self.transaction.upsert("intake_log", changed, ["file_id"])
        return screened

    def parse(self, selected_files: DataFrame) -> ParsedBatch:
        """Parse the screened ``selected_files`` with ``reports_to_lines`` and quarantine those that yield no lines."""
        file_count, has_large_files = selected_files.selectExpr(
            "count(*)", f"bool_or({IS_LARGE})"
        ).first()
        file_keys = broadcast_if_few_keys(
            selected_files.select(*FILE_IDENTITY_COLUMNS, "file_uuid"), file_count
        )
        contents = spread(self.files).join(file_keys, list(FILE_IDENTITY_COLUMNS))
        reports = open_landed_reports(
            intake.with_source_settings(contents, self.store.read("feed_sources"))
        )
        if has_large_files:
            reports = repartition_large_reports(reports)
        mappings = self.store.read("service_mappings")
        countries = self.store.read("country_names")
        lines = reports_to_lines(reports, mappings, countries)
        parsed, _, id_count = save_with_metrics(
            lines, "sum(IF(file_row = 0, id_count, 0))"
        )

        invalid_files = parsed.filter("file_row = 0 AND obstacle IS NOT NULL").join(
            file_keys, ["file_id", "file_uuid"]
        )
        quarantine_records = invalid_files.selectExpr(
            *FILE_IDENTITY_COLUMNS, "obstacle AS reason"
        )
        self._note(
            "quarantined_files", selected_files.select("file_id"), quarantine_records
        )
        return ParsedBatch(parsed, file_count, id_count or 0)

    def rate(self, selected_files: DataFrame) -> RatedBatch:
        """Store the lines of ``selected_files``, rate their monthly rows, and record rejected or unmatched data."""
        parsed = self.parse(selected_files)
        file_keys = selected_files.select("file_uuid")
        validated = validate_lines(parsed.rows.filter("file_row > 0"))
        quarantine_columns = (
            "file_id",
            "file_uuid",
            "file_row",
            "mapping_id",
            *LINE_VALUE_COLUMNS,
            "reason",
        )
        self._note(
            "quarantined_report_lines",
            file_keys,
            validated.filter("reason IS NOT NULL").select(*quarantine_columns),
        )
        lines = self._store_lines(file_keys, parsed)

        aggregated, row_count = save_with_metrics(
            aggregate_by_monthly_key(validated, self.keep)
        )
        rated_rows = checkpointed(
            rate_monthly(aggregated, self.store.read("deals"), row_count)
        )
        self._note(
            "pairs_without_deal", file_keys, load_audit.pairs_without_deal(rated_rows)
        )
        audit = self._note(
            "load_audit",
            file_keys,
            load_audit.audit_files(parsed.rows, rated_rows, parsed.file_count),
        )
        return RatedBatch(rated_rows, lines, audit)

    def insert(self, rated_rows: DataFrame) -> Future[DataFrame]:
        """Append the rated rows that matched a deal. Only for files with no existing monthly rows.

        The file is part of the monthly key, so an upsert would only insert and there is no need to read the table.
        """
        matched_rows = rated_rows.filter("contract_uuid IS NOT NULL")
        return self.transaction.append(
            "monthly_usage", matched_rows.select(*MONTHLY_COLUMNS)
        )

    def _next_line_id(self) -> int:
        if next_id := self.store.mark(_NEXT_LINE_ID):
            return next_id
        assigned_ids = (
            self.store.read("usage_lines")
            .filter(col("line_id") >= _MIN_LINE_ID)
            .select("line_id")
        )
        max_id_row = assigned_ids.orderBy(desc("line_id")).first()
        return max_id_row.line_id + 1 if max_id_row else _MIN_LINE_ID

    def _store_lines(
        self, file_keys: DataFrame, parsed: ParsedBatch
    ) -> Future[DataFrame]:
        first_id = self._next_line_id()
        self.transaction.marks[_NEXT_LINE_ID] = first_id + ID_LANES * parsed.id_count
        lines = with_persistent_ids(
            parsed.rows, first_id, parsed.id_count, parsed.file_count
        )
        if self.again:
            return self.transaction.overwrite("usage_lines", file_keys, lines)
        return self.transaction.append("usage_lines", lines)

    def _note(
        self, table: str, file_keys: DataFrame, rows: DataFrame
    ) -> Future[DataFrame]:
        if self.again:
            return self.transaction.overwrite(table, file_keys, rows)
        return self.transaction.upsert(table, rows, file_keys.columns)


def key_rows_by_file_hash(monthly: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return the monthly rows of the registered files, keyed by file hash and source instead of file uuid."""
    return skew_join(by_month(monthly), registrations, ["file_uuid"], "inner").select(
        HASH_COLUMN,
        "usage_month",
        "hpmn",
        "vpmn",
        "service_type",
        "org_name",
        "volume",
        "contract_uuid",
        *ENTRY_IDS,
    )
