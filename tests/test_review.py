"""Each post-load review table is computed only once."""

from unittest.mock import Mock

from tallyhouse.operators import review
from tallyhouse.operators.reconciliation import match_lines
from tallyhouse.plans import loads
from tallyhouse.sources.tables import open_tables
from tests.support import NEW_YEAR, make_acknowledgement, invoice, write_tables


def write_sample_orders(output_dir):
    """Write tables with one matching PO and one PO billed in two currencies."""
    line = {
        "product_code": "A",
        "ship_qty": 1,
        "qty": 1,
        "net_price": 10,
        "extension": 10,
    }
    statement_line = {
        "statement_line_id": 1,
        "vendor": "ACME",
        "statement_no": "S",
        "received_at": NEW_YEAR,
    }
    return write_tables(
        output_dir,
        invoice_summary=[
            invoice(1),
            invoice(2, po="PO-2"),
            invoice(3, po="PO-2", currency="EUR"),
        ],
        invoice_line_items=[
            line | {"invoice_line_id": n, "invoice_id": n} for n in (1, 2)
        ],
        oa_summary=[make_acknowledgement(1), make_acknowledgement(2, po="PO-2")],
        oa_line_items=[line | {"oa_line_id": n, "oa_id": n} for n in (1, 2)],
        statement_lines=[statement_line | {"po": "PO-1", "amount": 10}],
    )


def test_report_and_overview_share_one_three_way_match(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(review, "match_three_ways", Mock(wraps=review.match_three_ways))
    overview_df = loads.cross_validate_backlog(
        spark, write_sample_orders(tmp_path / "tables"), tmp_path / "store"
    )
    rows = sorted(
        map(
            tuple,
            overview_df.select(
                "po", "documents", "status", "findings", "exported_lines"
            ).collect(),
        )
    )
    assert rows == [("PO-1", 2, "match", 0, 1), ("PO-2", 3, "not_comparable", 2, 0)]
    assert review.match_three_ways.call_count == 1


def test_mixed_currency_check_does_not_reshuffle_matched_products(
    spark, tmp_path, as_if_large
):
    matched_df = match_lines(open_tables(spark, write_sample_orders(tmp_path)))
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Aggregate")[0]
    assert dict(matched_df.select("po", "status").collect()) == {
        "PO-1": "match",
        "PO-2": "not_comparable",
    }
