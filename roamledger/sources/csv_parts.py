"""Read CSV reports of any size from folders. Files too large for one task are split into parts at record boundaries.

Each part is prefixed with the file's title lines and header, so it can be parsed as a standalone report.
"""

import codecs
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from roamledger.scaling import broadcast_if_few_keys
from roamledger.session import checkpointed
from roamledger.sources.csv_reports import INSIDE_QUOTES, open_reports
from roamledger.sources.folders import flat_map_files, open_file

_PART_BYTES = 32 * 1024**2

# A file with a record this long is invalid. It is quarantined as ``long_record`` without being held in memory.
_MAX_RECORD_BYTES = 512 * 1024**2

_ALL_QUOTED = re.compile(INSIDE_QUOTES.encode())
_ENDS_IN_QUOTES = re.compile(
    f'(?:(?:"{INSIDE_QUOTES}"|(?!"))[^,]*+,)*"{INSIDE_QUOTES}'.encode()
)


def _iter_record_end_offsets(stream: BinaryIO, skip_rows: int) -> Iterator[int]:
    """Yield the byte offset at the end of the header and of each subsequent non-empty record."""
    lines = iter(partial(stream.readline, _MAX_RECORD_BYTES), b"")
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    for _ in range(skip_rows):
        next(lines, None)
    offset, open_quote_line_end = stream.tell(), None
    for line in lines:
        offset += len(line)
        if open_quote_line_end and _ALL_QUOTED.fullmatch(line):
            continue
        in_quotes = b'"' in line and _ENDS_IN_QUOTES.fullmatch(
            b'"' + line if open_quote_line_end else line
        )
        open_quote_line_end = offset if in_quotes else None
        if not in_quotes and line not in (b"\n", b"\r\n"):
            yield offset
    if open_quote_line_end:
        # The last quote was never closed. Treat it as a literal character; no later field spans multiple lines.
        yield stream.seek(open_quote_line_end)
        yield from (stream.tell() for line in stream if line not in (b"\n", b"\r\n"))


def _plan_parts(file: dict, part_bytes: int) -> Iterator[tuple]:
    """Yield ``(head_end, part_start, part_end, records_before, too_long)`` for each part of a file."""
    if file["file_size"] <= part_bytes:
        yield 0, 0, file["file_size"], 0, False
        return
    with open_file(file) as stream:
        end_offsets = _iter_record_end_offsets(stream, file["skip_rows"])
        start = end = header_end = next(end_offsets, file["file_size"])
        records_before = 0
        for record_index, record_end in enumerate(end_offsets):
            if record_end - start > part_bytes and end > start:
                yield header_end, start, end, records_before, header_end + end - start >= _MAX_RECORD_BYTES
                start, records_before = end, record_index
            end = record_end
    yield header_end, start, end, records_before, header_end + end - start >= _MAX_RECORD_BYTES


def _read_part(part: dict) -> Iterator[tuple[bytes]]:
    if part["too_long"]:
        yield (b"",)
        return
    with open_file(part) as stream:
        header_bytes = stream.read(part["head_end"])
        stream.seek(part["part_start"])
        yield (header_bytes + stream.read(part["part_end"] - part["part_start"]),)


def _open_parts(parts: DataFrame) -> DataFrame:
    return open_reports(flat_map_files(parts, _read_part, "file_bytes binary"))


def open_folder_reports(files: DataFrame) -> DataFrame:
    """Parse files in folders with ``open_reports``. A large file produces one row per part, starting at ``first_row``.

    The part size is 32 MB, or ``spark.sql.sources.binaryFile.maxLength`` if that is smaller. An error in any part
    invalidates the whole file, so large files are read in an extra validation pass first.
    """
    part_bytes = min(
        _PART_BYTES,
        int(files.sparkSession.conf.get("spark.sql.sources.binaryFile.maxLength")),
    )
    part_ddl = "head_end bigint, part_start bigint, part_end bigint, records_before bigint, too_long boolean"
    parts = checkpointed(
        flat_map_files(files, partial(_plan_parts, part_bytes=part_bytes), part_ddl)
    )
    large_file_parts = parts.filter(col("file_size") > part_bytes)
    if not (part_count := large_file_parts.count()):
        return _open_parts(parts)
    file_summaries = (
        _open_parts(large_file_parts)
        .groupBy("file_id")
        .agg(
            expr("min(IF(too_long, 'long_record', problem)) AS file_problem"),
            F.sum("record_count").alias("file_records"),
        )
    )
    return (
        _open_parts(parts)
        .join(
            broadcast_if_few_keys(checkpointed(file_summaries), part_count),
            "file_id",
            "left",
        )
        .filter("records_before = 0 OR file_problem IS NULL")
        .withColumns(
            {
                "problem": coalesce("file_problem", "problem"),
                "header": expr("IF(file_problem = 'bad_encoding', NULL, header)"),
                "record_count": expr(
                    "IF(file_problem IS NULL, coalesce(file_records, record_count), 0L)"
                ),
                "first_row": expr("IF(records_before = 0, 0L, records_before + 1)"),
                "records": expr(
                    "IF(records_before = 0, records, slice(records, 2, size(records)))"
                ),
            }
        )
    )
