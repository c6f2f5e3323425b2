"""Predict billing lag and invoice mismatch risk for acknowledged orders."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import INVOICE_SUMMARY, OA, OA_SUMMARY, PO_KEY
from tallyhouse.operators.billing import with_first_invoice_date
from tallyhouse.operators.reconciliation import IS_COMPARABLE, aggregate_by_po
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.spend import compute_median_days
from tallyhouse.operators.stored import aggregate, documents, lines, with_line_metrics
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize

# Pseudo-count of orders used to smooth a vendor's mismatch rate towards the global rate.
PRIOR_ORDERS = 20


def billing_lag(invoices: DataFrame, oas: DataFrame, train_before: str) -> DataFrame:
    """Predict the days from order to first invoice for orders placed on or after ``train_before``.

    Vendors bill a typical number of days after the promised ship date, so the estimate is the
    promised lead time plus the vendor's median delay. Without a ship date it falls back to the vendor's
    median lag, and unseen vendors use the global medians. Medians minimise the absolute error.
    """
    orders = materialize(
        with_first_invoice_date(
            oas.where("order_date IS NOT NULL"), invoices
        ).selectExpr(
            "oa_id",
            "vendor",
            f"order_date < DATE '{train_before}' AS known",
            "datediff(first_invoice_date, order_date) AS actual_days",
            "datediff(ship_date, order_date) AS promised_days",
        )
    )
    train_df = (
        orders.where("known")
        .selectExpr("* EXCEPT (vendor)", "explode(array(vendor, NULL)) AS vendor")
        .selectExpr(
            "vendor",
            "stack(2, 'lag', actual_days, 'delay', actual_days - promised_days) (what, span)",
        )
    )
    medians = materialize(
        aggregate(
            compute_median_days(train_df, ["vendor", "what"], "span", "median"),
            ["vendor"],
            lag="max(if(what = 'lag', median, NULL))",
            delay="max(if(what = 'delay', median, NULL))",
        )
    )
    global_lag, global_delay = medians.where("vendor IS NULL").select(
        "lag", "delay"
    ).first() or (0, 0)
    promised_days = F.col("promised_days")
    estimate = F.coalesce(
        promised_days + F.col("delay"),
        "lag",
        promised_days + F.lit(global_delay),
        F.lit(global_lag),
    )
    return (
        orders.where("NOT known")
        .join(medians, "vendor", "left")
        .select(
            "oa_id",
            "vendor",
            "actual_days",
            estimate.cast("double").alias("predicted_days"),
        )
    )


def mismatch_risk(tables: Tables, train_before: str) -> DataFrame:
    """Predict the probability of an invoice total mismatch for POs first ordered on or after ``train_before``.

    Fits a logistic regression on the vendor's historical mismatch rate and acknowledgement
    features: document count, line count, total amount and whether the amounts are internally consistent.
    """
    oa_features = aggregate(
        with_line_metrics(
            documents(tables, [OA]), lines(tables, [OA]), "line_count", "line_total"
        ),
        PO_KEY,
        known=f"min(order_date) < DATE '{train_before}'",
        traits="""array(
            ln(count(*)),
            log1p(sum(line_count)),
            log1p(abs(sum(total))),
            double(bool_or(total <= 0)),
            double(bool_or(total < coalesce(subtotal, line_total))),
            double(bool_or(line_total != coalesce(subtotal, line_total))))""",
    )
    outcomes = aggregate_by_po(
        tables.read(INVOICE_SUMMARY), tables.read(OA_SUMMARY)
    ).selectExpr(
        *PO_KEY, f"if({IS_COMPARABLE}, invoice_total != oa_total, NULL) AS mismatched"
    )
    orders = materialize(
        oa_features.join(outcomes, PO_KEY).selectExpr(
            "*", "if(known, int(mismatched), NULL) AS label"
        )
    )

    train_count, mismatch_count = orders.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    base_rate = (mismatch_count + 1) / (train_count + 2)
    vendor_stats = aggregate(
        orders, ["vendor"], cases="count(label)", failures="count_if(label = 1)"
    )
    # Leave-one-out encoding: exclude each training order from its vendor's rate to avoid target leakage.
    vendor_rate = f"""(failures - coalesce(label, 0) + {PRIOR_ORDERS * base_rate}D)
        / (cases - int(label IS NOT NULL) + {PRIOR_ORDERS})"""
    features_df = join_per_key(orders, vendor_stats, ["vendor"]).withColumn(
        "features",
        array_to_vector(
            F.expr(f"array_append(traits, ln({vendor_rate}) - ln(1 - {vendor_rate}))")
        ),
    )
    scoring_df = features_df.where("NOT known")
    risk = F.lit(base_rate)
    if 0 < mismatch_count < train_count:
        estimator = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)
        scoring_df = estimator.fit(features_df.where("label IS NOT NULL")).transform(
            scoring_df
        )
        risk = vector_to_array("probability")[1]
    return scoring_df.select(*PO_KEY, "mismatched", risk.alias("risk"))
