import csv
from collections import Counter
from unittest.mock import patch

import pytest

from closecast.runtime import settings
from closecast.sources import csv_files
from closecast.sources.csv_files import CSV_OPTIONS
from closecast.sources.files import read_plan_sheets, read_report
from tests.support import create_df, recorded_writes, values

# Synthetic descriptions covering whitespace, quoting, escaping and Unicode edge cases.
TEXTS = [
    " padded ",
    'a "quote", b',
    "one\ntwo",
    "one\r\ntwo",
    "ends in \\",
    '\\"',
    "再送 😀",
    "#1",
]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_report_files_round_trip_with_empty_strings_as_null(
    spark, tmp_path, file_format
):
    report_df = create_df(
        spark, "id bigint, note string", enumerate([*TEXTS, "", None])
    )
    writer = report_df.write.format(file_format)
    if file_format == "csv":
        writer = writer.options(**CSV_OPTIONS, header=True)
    writer.save(str(tmp_path / "report"))
    loaded_df = read_report(
        spark, str(tmp_path / "report"), file_format, report_df.schema
    )
    assert values(loaded_df) == list(enumerate([*TEXTS, None, None]))


@pytest.mark.parametrize("text", ["note,id\n1,2\n", "id,note\nseven,a\n"])
def test_read_report_raises_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "report.csv").write_text(text)
    with pytest.raises(Exception, match="report.csv"):
        read_report(spark, str(tmp_path), "csv", "id bigint, note string").collect()


def test_read_plan_sheets_applies_per_sheet_parsing_rules(spark, tmp_path, caplog):
    populated_csv = 'row_no,zone,figure\r\n1, N ,"12,5"\r\n2,,3\r\n'
    csv_by_sheet = dict.fromkeys(
        ["outpatient", "pharmacy_spend", "stock"], populated_csv
    )
    csv_by_sheet |= {"pharmacy_qty": "row_no,zone,figure\n", "credit": ""}
    for name, text in csv_by_sheet.items():
        (tmp_path / name).write_text(text, newline="")
    sheets_df = read_plan_sheets(
        spark, {name: str(tmp_path / name) for name in csv_by_sheet}
    )
    assert values(sheets_df, "row_no", "sheet", "zone", "figure", "readable") == [
        (1, "outpatient", " N ", 0, False),
        (1, "pharmacy_spend", " N ", 12.5, True),
        (1, "stock", " N ", None, False),
        *(
            (2, name, None, 3, True)
            for name in ["outpatient", "pharmacy_spend", "stock"]
        ),
    ]
    assert caplog.text.count("has no data") == 2


def write_csv(path, notes, line_ending):
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(f"id,note{line_ending}")
        writer = csv.writer(file, lineterminator=line_ending, quoting=csv.QUOTE_STRINGS)
        writer.writerows(enumerate(notes))
    return str(path)


def read_in_small_blocks(spark, path):
    """Read a CSV in small splits; return the sorted rows and the largest partition's share."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        rows = read_report(spark, path, "csv", "id bigint, note string")
        rows = rows.selectExpr("*", "spark_partition_id() AS task").collect()
    [(_, max_partition_rows)] = Counter(row.task for row in rows).most_common(1)
    return sorted((row.id, row.note) for row in rows), max_partition_rows / len(rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_without_multiline_records_is_read_in_parallel(spark, tmp_path, ending):
    notes = [text for text in TEXTS if "\n" not in text] * 300
    with recorded_writes() as writes:
        rows, max_share = read_in_small_blocks(
            spark, write_csv(tmp_path / "a.csv", notes, ending)
        )
    assert rows == list(enumerate(notes)) and max_share < 0.2 and not writes


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_blocks(
    spark, tmp_path, ending, caplog
):
    embedded_csv = "id,note\n" + '7,seven\n\n8,"eight\n' * 600
    notes = [
        *TEXTS * 150,
        embedded_csv,
        "\n",
        '"\n"',
        "lone\rreturn",
        *TEXTS * 150,
        None,
    ]
    path = write_csv(tmp_path / "a.csv", notes, ending)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows, max_share = read_in_small_blocks(spark, path)
    assert rows == values(read_report(spark, path, "csv", "id bigint, note string"))
    assert rows == list(
        enumerate(note and note.replace(ending, "\n") for note in notes)
    )
    assert max_share < 0.5 and not caplog.text


def test_only_header_and_multiline_records_are_reassembled(spark, tmp_path):
    notes = ["one\ntwo\nthree" if n % 500 == 0 else "plain" for n in range(3000)]
    line_counts = []

    def join_spy(lines, blocks, original_join=csv_files._joined):
        line_counts.append(lines.count())
        return original_join(lines, blocks)

    with patch.object(csv_files, "_joined", join_spy):
        rows, _ = read_in_small_blocks(
            spark, write_csv(tmp_path / "a.csv", notes, "\n")
        )
    assert rows == list(enumerate(notes)) and line_counts == [1 + 6 * 3]


def test_unescaped_quote_falls_back_to_single_task_read(spark, tmp_path, caplog):
    lines = "".join(f'{2 * n},5" pipe\n{2 * n + 1},"two\nlines"\n' for n in range(400))
    (tmp_path / "a.csv").write_text(f"id,note\n{lines}")
    rows, _ = read_in_small_blocks(spark, str(tmp_path))
    assert (
        rows == list(enumerate(['5" pipe', "two\nlines"] * 400))
        and "irregular" in caplog.text
    )


@pytest.mark.parametrize(
    ("header", "last"), [("note,id", ""), ("id,note", "seven,a\n")]
)
def test_large_csv_raises_on_schema_mismatch(spark, tmp_path, header, last):
    (tmp_path / "a.csv").write_text(f"{header}\n" + '1,"two\nlines"\n' * 900 + last)
    with pytest.raises(Exception, match="header|MALFORMED|a.csv"):
        read_in_small_blocks(spark, str(tmp_path))
