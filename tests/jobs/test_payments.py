"""Test every payment reconciliation outcome and the rejected rows with hand-calculated cases."""

from decimal import Decimal

from orderlens.jobs.payments import payment_reconciliation_job
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import ORDER_ITEMS, ORDERS, PAYMENTS
from tests.support import collect_sorted_rows, write_tables


def test_writes_payment_exceptions_and_rows_with_null_order_id(spark, tmp_path):
    amounts = [(1, 11), (1, -4), (2, 12), (3, 10), (4, None), (6, 11), (None, 1)]
    contents = {
        ORDERS: [(order_id,) for order_id in (1, 1, 2, 3, 4, 5, 6)],
        ORDER_ITEMS: [
            (order_id, 1, 1, Decimal(10), Decimal(1))
            for order_id in (1, 2, 3, 4, 5, 7, None)
        ],
        PAYMENTS: [
            (order_id, 1, "card", 1, amount and Decimal(amount))
            for order_id, amount in amounts
        ],
    }
    out = OutputFolder(spark, str(tmp_path / "out"))
    result_df = payment_reconciliation_job(
        spark, write_tables(tmp_path / "in", contents), out.root
    )
    assert collect_sorted_rows(result_df)[0] == (1, 2, 1, 2, 11, 11, 4, 0, "matched")
    assert collect_sorted_rows(
        out.read("payment_exceptions", "csv"), "order_id", "outcome"
    ) == [
        ("2", "overpaid"),
        ("3", "underpaid"),
        ("4", "amount_missing"),
        ("5", "no_payment"),
        ("6", "no_items"),
        ("7", "unknown_order"),
    ]
    assert [
        out.count_csv_rows(f"{name}_without_order") for name in ("items", "payments")
    ] == [1, 1]
