"""Tests for rejected record handling. All invalid records are synthetic."""

import pytest

from closecast.cli import main
from closecast.runtime import settings
from closecast.sources.rejects import sifted
from closecast.sources.warehouse import Warehouse
from tests.support import values

NOTE_SCHEMA = "id bigint, note string"


@pytest.mark.parametrize("block_bytes", ["500", "1000000"])
@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_every_csv_record_is_loaded_or_rejected(spark, tmp_path, note, block_bytes):
    valid = [f'{row_id},"{note}"' for row_id in range(200)]
    invalid = {
        f'seven,"{note}"': "mistyped",
        "8": "malformed",
        "9,one,too many": "malformed",
    }
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,note", *valid[:90], *invalid, *valid[90:], ',""\n'])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        with sifted(spark, str(tmp_path), "csv", NOTE_SCHEMA) as export:
            assert values(export.rows) == [*enumerate([note] * 200), (None, None)]
            assert values(export.rejects, "record", "reason") == sorted(invalid.items())
            assert all(
                file.endswith("/a.csv") for [file] in values(export.rejects, "file")
            )
            assert (export.row_count, export.rejected_lines) == (
                201,
                3 + note.count("\n"),
            )


def test_every_json_line_is_loaded_or_rejected(spark, tmp_path):
    invalid = {
        '{"id": "seven"}': "mistyped",
        '{"id": 8, "note": "cut': "malformed",
        "9": "malformed",
    }
    (tmp_path / "a.json").write_text(
        "\n".join(['{"id": 1, "note": ""}', *invalid, '{"id": 2}'])
    )
    with sifted(spark, str(tmp_path), "json", NOTE_SCHEMA) as export:
        assert (
            values(export.rows) == [(1, None), (2, None)]
            and export.rejected_share == 0.6
        )
        assert values(export.rejects, "record", "reason") == sorted(invalid.items())


def test_all_lines_after_unclosed_quote_count_as_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,a\n"2,b\n' + "3,c\n" * 50)
    with sifted(spark, str(tmp_path), "csv", NOTE_SCHEMA) as export:
        assert (export.row_count, export.rejects.count(), export.rejected_lines) == (
            1,
            1,
            51,
        )


def test_empty_export_has_no_rejects_and_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n")
    with sifted(spark, f"{tmp_path}/a.csv", "csv", NOTE_SCHEMA) as export:
        assert export.rows.isEmpty() and export.rejected_share == 0
    (tmp_path / "b.csv").write_text("note,id\n1,2\n")
    with pytest.raises(Exception, match="b.csv"), sifted(
        spark, f"{tmp_path}/b.csv", "csv", NOTE_SCHEMA
    ):
        pass


def test_ingest_succeeds_only_within_reject_threshold(spark, tmp_path):
    def ingest(name, *lines):
        (tmp_path / name).write_text(
            "\n".join(["row_no,event_date,day_name,kind", *lines])
        )
        options = f"--data {tmp_path}/data --rejects {tmp_path}/{name}-rejects --max-rejected 0.5"
        exit_code = main(
            ["ingest", "special_days", f"{tmp_path}/{name}", *options.split()]
        )
        loaded_df = Warehouse(spark, f"{tmp_path}/data").table("special_days")
        rejects_df = spark.read.parquet(f"{tmp_path}/{name}-rejects")
        return exit_code, values(loaded_df, "row_no"), values(rejects_df, "record")

    assert ingest("monday", "1,1/5/2026,,holiday", "total: 1") == (
        0,
        [(1,)],
        [("total: 1",)],
    )
    assert ingest("tuesday", "2,2/5/2026,,holiday", "3;", "4;") == (
        1,
        [(1,)],
        [("3;",), ("4;",)],
    )
