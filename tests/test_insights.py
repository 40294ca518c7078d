"""Customer, product and basket jobs against their SQL statements and against each other."""

import pytest
from pyspark.sql import functions as F
from ledgerlight.plans import insights, reports, sql_statements
from tests.support import assert_frames_equal, duck, spark_frame

LINE = ["source_file", "row_id", "invoice_no", "stock_code", "loaded_at", "quantity"]
CASES = [
    ("basket_discounts", reports.basket_discounts, sql_statements.BASKET_DISCOUNTS, ["invoice_no", "stock_code"]),
    ("late_invoice_lines", insights.late_invoice_lines, sql_statements.LATE_INVOICE_LINES, LINE),
    ("cohort_retention", insights.cohort_retention, sql_statements.COHORT_RETENTION, ["cohort_month", "month"]),
    ("products_bought_together", insights.products_bought_together, sql_statements.PRODUCTS_BOUGHT_TOGETHER, ["product_a", "product_b"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql, key):
    assert_frames_equal(spark_frame(job(spark, sf001)), duck(sf001).execute(sql).df(), key)


def test_lines_of_one_invoice(spark, sf0001):
    longest = [tuple(r) for r in insights.invoice_lines(spark, sf0001).collect()]
    want = duck(sf0001).execute(sql_statements.INVOICE_LINES).fetchall()
    assert sorted(map(repr, longest)) == sorted(map(repr, want))
    assert insights.invoice_lines(spark, sf0001, "no such invoice").count() == 0


def test_segment_moves_and_profiles_add_up(spark, sf0001):
    moves = insights.segment_migration(spark, sf0001, days=60).cache()
    arrived = {r.snapshot_date: r.n for r in moves.where("to_code > 0").groupBy("snapshot_date").agg(F.sum("customers").alias("n")).collect()}
    left = {r.previous_date: r.n for r in moves.where("from_code > 0").groupBy("previous_date").agg(F.sum("customers").alias("n")).collect()}
    assert arrived and all(left[day] == n for day, n in arrived.items() if day in left)
    profiles = insights.segment_profiles(spark, sf0001)
    per = profiles.groupBy("feature", "overall_mean").agg((F.sum(F.col("mean") * F.col("customers")) / F.sum("customers")).alias("again"))
    rows = per.collect()
    assert len(rows) == 39 and all(abs(r.again - r.overall_mean) <= 1e-6 * max(1, abs(r.again)) for r in rows)
