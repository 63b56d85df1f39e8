"""Tests for parsing raw CSV text back into records. The malformed records are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from orderlens.sources.csv_records import scan_records, split_record
from orderlens.sources.export_lines import ingest_exports
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _written(record: list[str]) -> str:
    csv.writer(buffer := io.StringIO()).writerow(record)
    return buffer.getvalue()


def _scan_fields(spark, path, records, quoted_line_breaks=True) -> list[tuple]:
    path.write_bytes("".join(map(_written, records)).encode())
    records_df = scan_records(spark, str(path), quoted_line_breaks)
    return collect_sorted_rows(records_df, "line_no", split_record(F.col("line_text")))


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_csv_writer_output_round_trips_across_partition_boundaries(
    spark, tmp_path, tiny_blocks, large_data_paths, quoted_line_breaks
):
    rng, alphabet = random.Random(0), 'a,"\r\\ é#' + "\n" * quoted_line_breaks
    fields = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(1000)]
    records = [rng.sample(fields, rng.randint(1, 4)) for _ in range(1000)] + [
        [""],
        ["true"],
    ]
    actual = _scan_fields(spark, tmp_path / "a.csv", records, quoted_line_breaks)
    expected = [
        record for record in records if quoted_line_breaks or _written(record).strip()
    ]
    assert actual == list(enumerate(expected, 1))


def test_very_long_and_very_wide_records(spark, tmp_path):
    records = [['a"' * 100_000, "b"], ["x,"] * 20_000]
    assert _scan_fields(spark, tmp_path / "a.csv", records) == list(
        enumerate(records, 1)
    )


def test_scan_recovers_from_malformed_records_without_data_loss(spark, tmp_path):
    records = [
        '1,"cut of',
        "2,b",
        '3,"two\nlines"',
        '4,st"ray',
        "5,b",
        '6,"cut of',
        "7,b",
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    actual = [
        text
        for _, _, text in collect_sorted_rows(
            scan_records(spark, str(tmp_path / "a.csv"))
        )
    ]
    assert "\n".join(actual) == "\n".join(records) and "5,b" in actual


def test_ingest_exports_round_trips_records_with_balanced_quotes(
    spark, sample_dir, tmp_path
):
    exports = connect_duckdb(sample_dir).sql("""
        SELECT folder || ' +100%', file_name, list(line_text ORDER BY line_no)
        FROM export_lines WHERE file_name LIKE '%.csv' AND len(split(line_text, '"')) % 2 = 1
        GROUP BY ALL ORDER BY ALL""")
    expected = []
    for folder, name, lines in exports.fetchall():
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_bytes(
            "".join(f"{text}\r\n" for text in lines).encode()
        )
        expected += [
            (folder, name, text.encode().decode("utf-8-sig")) for text in lines
        ]
    ingested_rows = collect_sorted_rows(ingest_exports(spark, str(tmp_path)))
    assert [(folder, name, text) for folder, name, _, text in ingested_rows] == expected
