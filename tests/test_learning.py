"""Models meet accuracy thresholds on held-out rows without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import mean, median

import numpy as np
import pytest

from tallyhouse import model
from tallyhouse.plans import forecasts
from tests.brute_force import key_path, iter_leaves, read_object_responses
from tests.support import (
    answer,
    assert_rows_equal,
    call,
    invoice,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

MARCH = datetime(2026, 3, 1, tzinfo=timezone.utc)

BILLING_LAGS_SQL = """
    SELECT oa_id, vendor, o.order_date < '2025-01-01' AS known,
           min(invoice_date) - o.order_date AS actual_days
    FROM oa_summary o LEFT JOIN invoice_summary USING (vendor, order_no)
    WHERE o.order_date IS NOT NULL GROUP BY oa_id, vendor, o.order_date"""

MISMATCHES_SQL = """
    SELECT vendor, po, billed <> confirmed AS mismatched
    FROM (SELECT vendor, po, sum(total) AS confirmed FROM oa_summary
          GROUP BY ALL HAVING min(order_date) >= '2025-01-01')
    LEFT JOIN (SELECT vendor, po, sum(total) AS billed FROM invoice_summary
               GROUP BY ALL HAVING count(DISTINCT currency) = 1) USING (vendor, po)"""

LINE_ROLES_SQL = """
    SELECT invoice_line_id, vendor, product_code,
           CASE WHEN coalesce(product_code, '') = '' THEN 'missing'
                WHEN invoice_date >= '2025-07-01' THEN 'held_out' END AS line_role
    FROM invoice_line_items JOIN invoice_summary USING (invoice_id) WHERE description <> ''"""


def test_document_type_classification(spark, sample):
    rows = collect_rows(forecasts.detect_misfiled_documents(spark, sample))
    held_out = (
        row for row, _ in read_object_responses(sample) if row["parsed_at"] >= MARCH
    )
    assert_rows_equal(
        rows, held_out, ignoring=("invoice_score", "predicted_type", "suspect")
    )
    assert all(
        (row["invoice_score"] >= 0.5) == (row["predicted_type"] == "invoice")
        for row in rows
    )
    assert all(
        row["suspect"] == (row["predicted_type"] != row["doc_type"]) for row in rows
    )
    assert mean(row["suspect"] for row in rows) < 0.03


def test_misfiled_document_is_flagged_and_score_ignores_folder(spark, tmp_path):
    payloads = {
        "invoice": answer(lines=({"shipQty": 1},)),
        "oa": answer(lines=({"qty": 1},)),
    }
    rows = [
        call(n, payloads[doc_type], doc_type=doc_type)
        for n, doc_type in enumerate(list(payloads) * 10)
    ]
    rows += [
        call(100 + n, payloads["oa"], doc_type=doc_type, parsed_at=MARCH)
        for n, doc_type in enumerate(payloads)
    ]
    source = write_tables(tmp_path, parsed_files=rows)
    misfiled, correctly_filed = sorted(
        forecasts.detect_misfiled_documents(spark, source).collect()
    )
    assert misfiled.invoice_score == correctly_filed.invoice_score
    assert (misfiled.suspect, correctly_filed.suspect) == (True, False)


def test_layout_clusters(spark, source):
    path_counts = defaultdict(Counter)
    file_counts = Counter()
    for row, root in read_object_responses(source):
        file_counts[row["vendor"], row["doc_type"]] += 1
        path_counts[row["vendor"], row["doc_type"]].update(
            {key_path(segments) for segments, _ in iter_leaves(root)}
        )
    paths = sorted(set().union(*path_counts.values()))
    rows = forecasts.cluster_payload_layouts(spark, source).collect()
    assert {(row.vendor, row.doc_type): row.files for row in rows} == file_counts
    profiles = np.array(
        [[path_counts[row[:2]][path] / row.files for path in paths] for row in rows]
    )
    cluster_ids = np.array([row.layout_id for row in rows])
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = np.linalg.norm(profiles - centroids, axis=1)
    assert set(cluster_ids) <= set(range(10))
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= 0.15 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_share_a_cluster_even_when_empty(spark, tmp_path):
    payloads = {"A": answer(), "B": answer("2"), "C": {}, "D": {"empty": []}}
    rows = [
        call(n, payload, vendor=vendor)
        for n, (vendor, payload) in enumerate(payloads.items())
    ]
    source = write_tables(tmp_path, parsed_files=rows)
    a, b, c, d = sorted(forecasts.cluster_payload_layouts(spark, source).collect())
    assert a.layout_id == b.layout_id != c.layout_id == d.layout_id
    assert {row.distance for row in (a, b, c, d)} == {0}


def test_suggested_mappings_meet_recall_and_precision_thresholds(spark, large):
    def to_mapping_set(rows):
        return {
            tuple(row[name] for name in model.FIELD_MAPPINGS.columns) for row in rows
        }

    known = to_mapping_set(read_rows(large, model.FIELD_MAPPINGS))
    suggested = to_mapping_set(
        collect_rows(forecasts.suggest_field_mappings(spark, large))
    )
    assert len(known & suggested) >= 0.9 * len(known), known - suggested
    assert len(known & suggested) >= 0.75 * len(suggested), suggested - known


def test_suggests_mapping_for_sparse_field(spark, tmp_path):
    responses = [
        call(n, answer(str(n), **({"rep": f"R-{n:03d}"} if n % 5 == 0 else {})))
        for n in range(50)
    ]
    invoices = [invoice(n, salesman=f"S-{n:03d}") for n in range(20)]
    source = write_tables(tmp_path, parsed_files=responses, invoice_summary=invoices)
    suggested = forecasts.suggest_field_mappings(spark, source).collect()
    assert [(row.target_column, row.json_path, row.coverage) for row in suggested] == [
        ("salesman", "rep", 0.2)
    ]


def test_high_cardinality_keys_do_not_collide(spark, tmp_path):
    doc_types = ("invoice", "oa")
    after_cutoff = MARCH + timedelta(days=9)
    train = [
        call(n, {f"{doc_type}{k}": 1 for k in range(10_000)}, doc_type=doc_type)
        for n, doc_type in enumerate(doc_types)
    ]
    held_out = [
        call(n, {f"{doc_types[n % 2]}{n}": 1}, parsed_at=after_cutoff)
        for n in range(2, 100)
    ]
    scored = forecasts.detect_misfiled_documents(
        spark, write_tables(tmp_path, parsed_files=train + held_out)
    ).collect()
    assert sorted(row.parse_id for row in scored if row.suspect) == list(
        range(3, 100, 2)
    )


def test_product_code_imputation(spark, sample):
    lines = run_sql(sample, LINE_ROLES_SQL)
    train_products = {
        (row["vendor"], row["product_code"]) for row in lines if not row["line_role"]
    }
    train_vendors = {vendor for vendor, _ in train_products}
    rows = collect_rows(forecasts.impute_product_codes(spark, sample))
    assert_rows_equal(
        rows, (row for row in lines if row["line_role"]), ignoring=["predicted_code"]
    )
    for row in rows:
        is_known_product = (row["vendor"], row["predicted_code"]) in train_products
        assert (
            is_known_product
            if row["vendor"] in train_vendors
            else row["predicted_code"] is None
        )
    seen_label_rows = [
        row for row in rows if (row["vendor"], row["product_code"]) in train_products
    ]
    assert (
        mean(row["predicted_code"] == row["product_code"] for row in seen_label_rows)
        >= 0.95
    )


def test_billing_lag(spark, sample):
    orders = run_sql(sample, BILLING_LAGS_SQL)
    baseline_days = median(
        o["actual_days"] for o in orders if o["known"] and o["actual_days"] is not None
    )
    rows = collect_rows(forecasts.predict_billing_lag(spark, sample))
    assert_rows_equal(
        rows,
        (order for order in orders if not order["known"]),
        ignoring=["predicted_days"],
    )
    assert all(np.isfinite(row["predicted_days"]) for row in rows)
    billed = [row for row in rows if row["actual_days"] is not None]
    mae = mean(abs(row["actual_days"] - row["predicted_days"]) for row in billed)
    assert mae <= 0.3 * mean(abs(row["actual_days"] - baseline_days) for row in billed)


def test_mismatch_risk(spark, large):
    rows = collect_rows(forecasts.predict_mismatch_risk(spark, large))
    assert_rows_equal(rows, run_sql(large, MISMATCHES_SQL), ignoring=["risk"])
    assert all(0 <= row["risk"] <= 1 for row in rows)
    positive_scores, negative_scores = (
        np.array([row["risk"] for row in rows if row["mismatched"] is label])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.68


@pytest.mark.parametrize(
    ("job", "answers"),
    [
        (forecasts.predict_billing_lag, ["actual_days"]),
        (forecasts.predict_mismatch_risk, ["mismatched"]),
        (forecasts.impute_product_codes, ["product_code"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample, tmp_path, job, answers
):
    tables = {table.name: read_rows(sample, table) for table in model.DOCUMENT_TABLES}
    train_orders = [
        oa
        for oa in tables["oa_summary"]
        if (oa["order_date"] or date.max) < date(2025, 1, 1)
    ]
    train_keys = {
        (oa["vendor"], oa[key]) for oa in train_orders for key in ("po", "order_no")
    }
    altered_ids = set()
    for header in tables["invoice_summary"]:
        join_keys = {
            (header["vendor"], header["po"]),
            (header["vendor"], header["order_no"]),
        }
        if (header["invoice_date"] or date.min) >= date(
            2025, 7, 1
        ) and not join_keys & train_keys:
            header.update(invoice_date=date(2030, 1, 1), total=header["total"] + 1)
            altered_ids.add(header["invoice_id"])
    for line in tables["invoice_line_items"]:
        if line["invoice_id"] in altered_ids and line["product_code"]:
            line["product_code"] = "ALTERED"
    assert altered_ids
    assert_rows_equal(
        job(spark, write_tables(tmp_path, **tables)),
        collect_rows(job(spark, sample)),
        answers,
    )
