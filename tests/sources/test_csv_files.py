"""Tests for CSV round trips and raw export discovery and parsing. All test data is synthetic."""

import random
from decimal import Decimal

import pytest

from orderlens import session
from orderlens.analytics.fact import build_fact
from orderlens.analytics.prepare import prepare_shop
from orderlens.schema import PURCHASE_TS_COL, InputError
from orderlens.session import create_local_df
from orderlens.sources.csv_files import csv_scan, load_raw_tables
from orderlens.sources.outputs import OutputFolder
from tests.support import at, collect_sorted_rows

RAW_FILES = {
    "df_Orders.csv": "\ufeff Order ID ,Customer-ID,order_purchase_timestamp,Door.Note,order id\r\n"
    '01,c1,2024-01-01 10:00:00,"two\nlines, ""quoted""",x\r\n1,NA,not a date,,y\r\n',
    "orders.csv": "order_id\nstale\n",
    "Order_Items [v2].csv": "product_id,order_id\np1,01\np1,01\np2,01\n",
    "payments.csv": 'order_id,payment_value\n01,1.5\n01,2\n1,"12,50"\n01,"cut of\n',
    "customers.csv": "customer_id,customer_zip_code_prefix\nc1,00123\n",
    "products.csv": "product_id,product_category_name\np1,crème\np2,a\n",
}


def _write_files(folder, contents) -> str:
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_round_trip_preserves_values_and_overwrites_existing_table(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*"a,\"\\\n\r\t #'\0é😀\xa0\u2028\ufeff", '""', "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    texts += ["NA", "null", "x" * 300_000, "", None]
    timestamp = at("2024-03-10 02:30:00.000001")
    amount = Decimal("-1234567890123456.70")
    rows = [(text, timestamp, amount, 0.1 + 0.2, True, text) for text in texts] + [
        (None,) * 6
    ]
    schema = "first string, t timestamp_ntz, m decimal(18,2), d double, b boolean, last string"
    output = OutputFolder(spark, str(tmp_path))
    df = create_local_df(spark, rows, schema)
    output.write("table", df.repartition(5), "csv")
    expected_df = df.replace("", None, subset=["first", "last"])
    assert collect_sorted_rows(output.store("table", df, "csv")) == collect_sorted_rows(
        expected_df
    )
    assert output.count_csv_rows("table") == len(rows)


def test_rejects_partially_written_table(spark, tmp_path):
    (tmp_path / "table.csv").mkdir()
    (tmp_path / "table.csv" / "part-0.csv").write_text("a\n1\n")
    with pytest.raises(InputError, match="not written completely"):
        OutputFolder(spark, str(tmp_path)).read("table", "csv")


def test_discovers_raw_files_and_maps_columns_by_header(spark, tmp_path):
    shop = load_raw_tables(spark, _write_files(tmp_path, RAW_FILES))
    assert collect_sorted_rows(shop.quarantine, "line_no", "line_text") == [
        (5, '01,"cut of')
    ]
    fact_df = build_fact(prepare_shop(shop))
    columns = [
        "order_id",
        "customer_id",
        PURCHASE_TS_COL,
        "`door.note`",
        "items",
        "payment_value",
    ]
    assert collect_sorted_rows(
        fact_df, *columns, "dominant_category", "customer_zip_code_prefix"
    ) == [
        (
            "01",
            "c1",
            at("2024-01-01 10:00"),
            'two\nlines, "quoted"',
            3,
            3.5,
            "crème",
            "00123",
        ),
        ("1", None, None, None, None, 0.0, None, None),
    ]


def _scan_csv_text(spark, folder, text: str, **options) -> tuple[list, list]:
    path = _write_files(folder, {"a.csv": text}) + "/a.csv"
    valid_df, malformed_df = csv_scan(spark, path, **options)
    return collect_sorted_rows(valid_df), collect_sorted_rows(
        malformed_df, "flaw", "line_text"
    )


def test_large_multiline_field_is_not_truncated(spark, tmp_path):
    note = "ring twice\n" * 150_000
    actual = _scan_csv_text(spark, tmp_path, f'order_id,note\n1,"{note}"\n2,b\n')
    assert actual == ([("1", note), ("2", "b")], [])


def test_unterminated_quote_is_reported_without_creating_spurious_rows(spark, tmp_path):
    truncated_record = '2,"ring twice\nthen leave at do'
    actual = _scan_csv_text(
        spark, tmp_path, f"order_id,note\n1,a\n3,b,c\n{truncated_record}"
    )
    expected_errors = [
        ("more fields than the header", "3,b,c"),
        ("wrong quoting", truncated_record),
    ]
    assert actual == ([("1", "a")], expected_errors)


def test_quoting_error_affects_only_its_line_when_multiline_is_disabled(
    spark, tmp_path
):
    text = 'order_id,note\n1,"cut of\n2,b\n3,c\n4,"\n'
    valid_rows, malformed_rows = _scan_csv_text(
        spark, tmp_path, text, quoted_line_breaks=False
    )
    assert valid_rows == [("2", "b"), ("3", "c")]
    assert malformed_rows == [("wrong quoting", '1,"cut of'), ("wrong quoting", '4,"')]


def test_scan_materializes_records_once(spark, tmp_path, monkeypatch):
    folders = []
    original_scratch_folder = session.scratch_folder

    def scratch_folder_spy(spark):
        folders.append(original_scratch_folder(spark))
        return folders[-1]

    monkeypatch.setattr(session, "scratch_folder", scratch_folder_spy)
    actual = _scan_csv_text(spark, tmp_path, "id,note\n1,a\nid,note\n")
    assert actual == ([("1", "a"), ("id", "note")], [])
    assert len(folders) == 1


def test_headers_and_line_numbers_are_handled_per_file(spark, tmp_path):
    files = {
        "a.csv": 'ID,"a,""b",NA\n1,x,y\n',
        "b.csv": '\ufeff"id","A,""B",na\n2,,z\n3,x,y,z\n',
    }
    valid_df, malformed_df = csv_scan(spark, _write_files(tmp_path, files))
    assert collect_sorted_rows(valid_df) == [("1", "x", "y"), ("2", None, "z")]
    assert collect_sorted_rows(malformed_df, "line_no", "line_text") == [(3, "3,x,y,z")]


@pytest.mark.parametrize("header", ["id", "id,text", "id,note,more"])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, header):
    folder = _write_files(
        tmp_path, {"a.csv": "id,note\n1,a\n", "b.csv": f"{header}\n2\n"}
    )
    with pytest.raises(InputError, match="differ in theirs"):
        csv_scan(spark, folder)


def test_parses_only_complete_iso_timestamps(spark, tmp_path):
    timestamps = [
        "45123",
        "2024",
        "2024-01-02 10:00:00+05:00",
        "2024-02-30",
        "2024-01-02T10:00:00",
    ]
    rows, _ = _scan_csv_text(spark, tmp_path, "\n".join([PURCHASE_TS_COL, *timestamps]))
    assert rows == [(None,)] * 4 + [(at("2024-01-02 10:00"),)]


@pytest.mark.parametrize(
    "changes, message",
    [
        ({"payments.csv": None}, r"\['payments'\]; available: .*'orders.csv'"),
        (
            {"products.csv": "sku\np1\n"},
            r"products.csv lacks columns \['product_id'\].*'sku'",
        ),
        ({"products.csv": ""}, "no readable header"),
        (dict.fromkeys(RAW_FILES), "no CSV files"),
    ],
)
def test_incomplete_export_raises_descriptive_error(spark, tmp_path, changes, message):
    contents = {
        name: text for name, text in (RAW_FILES | changes).items() if text is not None
    }
    with pytest.raises(InputError, match=message):
        load_raw_tables(spark, _write_files(tmp_path, contents))
