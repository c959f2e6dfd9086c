"""Fuzz tests comparing the CSV reader with Python's csv module on randomly generated edge cases."""

import random

from roamledger.sources.csv_reports import explode_records, open_reports
from tests.support.compare import collect_rows
from tests.support.plain_reports import read_report

CSV_FRAGMENTS = [
    "a",
    "B",
    "é",
    "😀",
    " ",
    "\t",
    "%",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "\0",
]


def random_file(rng: random.Random) -> bytes:
    def generate_field() -> str:
        text = "".join(
            rng.choices(
                CSV_FRAGMENTS if use_quoting else CSV_FRAGMENTS[:7], k=rng.randint(0, 4)
            )
        )
        if use_quoting and (rng.random() < 0.2 or set(text) & set(',"\r\n')):
            return '"' + text.replace('"', '""') + '"'
        return text

    use_quoting = rng.random() < 0.6
    num_columns = rng.randint(1, 4)
    field_counts = [
        num_columns,
        *rng.choices([num_columns] * 12 + [0, 1, num_columns + 1], k=rng.randint(0, 5)),
    ]
    records = [
        ",".join(generate_field() for _ in range(field_count))
        for field_count in field_counts
    ]
    text = (
        "".join(record + rng.choice(["\n", "\r\n"]) for record in records[:-1])
        + records[-1]
    )
    return text.encode() + rng.choice([b"", b"\n", b"\r\n\r\n"] * 8 + [b"\xe9"])


def test_reader_matches_python_csv_on_random_files(spark):
    rng, files = random.Random(2), []
    for file_id in range(3_000):
        title_lines = rng.choices(
            [b'a "title\n', b"\r\n", "é,é\n".encode()], k=rng.randint(0, 2)
        )
        content = (
            rng.choice([b"", b"\xef\xbb\xbf"])
            + b"".join(title_lines)
            + random_file(rng)
        )
        files.append((file_id, content, len(title_lines)))
    reports_df = open_reports(
        spark.createDataFrame(files, "file_id int, file_bytes binary, skip_rows int")
    )

    rows = collect_rows(explode_records(reports_df, "file_id", "header", "problem"))

    expected = {
        file_id: read_report(content, skip_rows)
        for file_id, content, skip_rows in files
    }
    problems = {row["file_id"]: row["problem"] for row in rows if row["file_row"] == 0}
    assert problems == {file_id: report.problem for file_id, report in expected.items()}
    assert set(problems.values()) == {
        None,
        "bad_encoding",
        "no_header",
        "repeated_name",
        "long_record",
    }

    def drop_nulls(cells):
        return {name: text for name, text in cells if text is not None}

    records = [row for row in rows if row["file_row"] > 0]
    assert {
        (row["file_id"], row["file_row"]): drop_nulls(zip(row["header"], row["cells"]))
        for row in records
    } == {
        (file_id, file_row): drop_nulls(record.items())
        for file_id, report in expected.items()
        for file_row, record in enumerate(report.records, 1)
    }


def test_long_quoted_cell_is_not_truncated(spark):
    remark = 'one, "two"\n' * 50_000
    content = 'Remark,Next\n"' + remark.replace('"', '""') + '",1'
    files_df = spark.createDataFrame(
        [(content.encode(), 0)], "file_bytes binary, skip_rows int"
    )
    assert explode_records(open_reports(files_df)).filter(
        "file_row = 1"
    ).first().cells == [remark, "1"]
