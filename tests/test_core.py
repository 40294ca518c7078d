"""Batch jobs against their SQL statements over the sf0.01 tables."""

import pytest

from ledgerlight.plans import core, sql_statements
from tests.support import assert_frames_equal, duck, spark_frame

CASES = [
    ("clean_order_lines", core.clean_order_lines, sql_statements.CLEAN_ORDER_LINES, ["source_file", "row_id"]),
    ("first_prices", core.first_prices, sql_statements.FIRST_PRICES, ["stock_code"]),
    ("price_tiers", core.price_tiers, sql_statements.PRICE_TIERS, ["stock_code"]),
    ("line_amounts", core.line_amounts, sql_statements.LINE_AMOUNTS, ["source_file", "row_id"]),
    ("build_invoices", core.build_invoices, sql_statements.BUILD_INVOICES, ["invoice_no"]),
    ("order_gaps", core.order_gaps, sql_statements.ORDER_GAPS, ["invoice_no"]),
    ("data_clock", core.data_clock, sql_statements.DATA_CLOCK, []),
    ("invoice_month_spend", core.invoice_month_spend, sql_statements.INVOICE_MONTH_SPEND, ["invoice_no"]),
    ("suspicious_lines", core.suspicious_lines, sql_statements.SUSPICIOUS_LINES, []),
    ("score_customers", core.score_customers, sql_statements.SCORE_CUSTOMERS, ["customer_id"]),
    ("customer_profile", core.customer_profile, sql_statements.CUSTOMER_PROFILE, ["customer_id"]),
    ("score_stored_invoices", core.score_stored_invoices, sql_statements.SCORE_STORED_INVOICES, ["customer_id"]),
    ("score_customers_as_of", core.score_customers_as_of, sql_statements.SCORE_CUSTOMERS_AS_OF, ["customer_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql, key):
    got = spark_frame(job(spark, sf001))
    want = duck(sf001).execute(sql).df()
    assert_frames_equal(got, want, key)
