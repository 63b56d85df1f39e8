"""Test the side outputs of the export jobs. The malformed records are synthetic."""

import json

import pytest

from orderlens.jobs import exports
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import EXPORT_LINES
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def out(spark, messy_dir, tmp_path_factory) -> OutputFolder:
    root = str(tmp_path_factory.mktemp("exports"))
    exports.build_dataset_from_csv(spark, messy_dir, root)
    return OutputFolder(spark, root)


def _read_complete_export(out: OutputFolder, name: str):
    return out.read(name, "csv").where("folder = 'complete'")


def test_malformed_records_are_quarantined_with_source_location(out):
    assert collect_sorted_rows(
        _read_complete_export(out, "quarantine"), "file_name", "line_no", "flaw"
    ) == [
        ("Orders.csv", "10", "wrong quoting"),
        ("Orders.csv", "11", "more fields than the header"),
        ("Orders.csv", "8", "wrong quoting"),
        ("Orders.csv", "9", "wrong quoting"),
    ]


def test_rejected_folders_are_reported_with_reasons(out):
    assert collect_sorted_rows(
        out.read("rejected_folders", "csv").where("folder <> 'no csv'")
    ) == [
        ("broken header", "orders", "no column order_id", None),
        ("no product ids", "products", "no column product_id", "sku"),
        ("wrong suffix", "payments", "no file", None),
    ]
    missing_tables_df = out.read("missing_tables", "csv").where(
        "folder = 'wrong suffix'"
    )
    assert ("payments", "Orders.csv") in collect_sorted_rows(
        missing_tables_df, "table_name", "available_file"
    )


def test_extra_order_columns_are_written_as_json(out):
    for name in ("orders_processed", "fact_orders"):
        first_order_df = _read_complete_export(out, name).where("order_id = '01'")
        ((extra_fields,),) = collect_sorted_rows(first_order_df, "extra_fields")
        assert json.loads(extra_fields).items() >= {
            ("door.note", 'a "b",\r\nc'),
            ("items", "7"),
        }


def test_very_wide_header_does_not_break_any_folder(spark, tmp_path):
    extra_fields = {f"c{i}": str(i) for i in range(3000)}
    base_files = {
        "orders.csv": ["order_id", "1"],
        "order_items.csv": ["order_id,product_id", "1,p"],
        "payments.csv": ["order_id,payment_value", "1,5"],
        "customers.csv": ["customer_id"],
        "products.csv": ["product_id,product_category_name", "p,tea"],
    }
    header, record = base_files["products.csv"]
    wide_lines = [
        ",".join([header, *extra_fields]),
        ",".join([record, *extra_fields.values()]),
    ]
    lines = [
        (folder, file_name, line_no, line)
        for folder, files in {
            "plain": base_files,
            "wide": base_files | {"products.csv": wide_lines},
        }.items()
        for file_name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    out = OutputFolder(spark, str(tmp_path / "out"))
    data_dir = write_tables(tmp_path / "in", {EXPORT_LINES: lines})
    fact_df = exports.build_dataset_from_csv(spark, data_dir, out.root)
    assert collect_sorted_rows(fact_df, "folder", "dominant_category") == [
        ("plain", "tea"),
        ("wide", "tea"),
    ]
    plain_row, wide_row = collect_sorted_rows(
        out.read("products_processed", "csv"), "extra_fields"
    )
    assert plain_row == (None,) and json.loads(*wide_row) == extra_fields


def test_sanity_metrics_are_computed_per_folder(out):
    assert collect_sorted_rows(_read_complete_export(out, "dataset_sanity")) == [
        ("complete", "3", "0.2", "0.5")
    ]
