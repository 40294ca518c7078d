"""Cancelled, recommended and repeated purchases against plain loops over small tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import baskets, invoices
from ledgerlight.plans import core, insights, reorders

DAY = dt.datetime(2011, 3, 1, 12)


def taken_back(moves):
    """Each cancellation looks through all earlier purchases of its customer and product."""
    left = {(code, no): q for _, code, no, _, q in moves if q > 0 and not no.startswith("C")}
    out = []
    for customer, code, no, at, quantity in sorted(moves, key=lambda m: (m[3], m[2])):
        if quantity > 0 or not no.startswith("C"):
            continue
        missing = -quantity
        sources = [m for m in moves if m[:2] == (customer, code) and m[3] <= at and (code, m[2]) in left]
        for source in sorted(sources, key=lambda m: (m[3], m[2]), reverse=True):
            if units := min(missing, left[code, source[2]]):
                left[code, source[2]] -= units
                missing -= units
                out.append((no, code, source[2], customer, units, (at - source[3]).days))
        if missing:
            out.append((no, code, None, customer, missing, None))
    return sorted(out, key=repr)


def test_cancellations_take_back_the_latest_units(spark):
    # Made-up moves: a tie in time, a partial return, a return before any purchase, and odd signs.
    moves = [
        (1, "A", "10", DAY, 5), (1, "A", "11", DAY, 2), (1, "A", "C12", DAY, -3), (1, "A", "C13", DAY + dt.timedelta(days=2), -9),
        (1, "A", "14", DAY + dt.timedelta(days=3), 4), (1, "A", "C15", DAY + dt.timedelta(days=3, hours=23), -1),
        (2, "A", "C16", DAY, -1), (2, "A", "17", DAY + dt.timedelta(days=1), 1), (2, "B", "18", DAY, -6), (2, "B", "C19", DAY, 7),
        (3, "a", "20", DAY, 1), (3, "A", "C21", DAY + dt.timedelta(days=1), -1),
    ]
    table = spark.createDataFrame(moves, "customer_id long, stock_code string, invoice_no string, invoice_ts timestamp_ntz, quantity long")
    got = sorted(map(tuple, baskets.match_cancellations(table).collect()), key=repr)
    assert got == taken_back(moves)
    assert ("C12", "A", "11", 1, 2, 0) in got and ("C12", "A", "10", 1, 1, 0) in got and ("C13", "A", None, 1, 5, None) in got


def test_cancellations_of_a_shop(spark, sf0001):
    moves = [tuple(r) for r in baskets.moved_units(core.cleaned(spark, sf0001)).collect()]
    got = sorted(map(tuple, insights.match_cancellations(spark, sf0001).collect()), key=repr)
    assert got and got == taken_back(moves)


def test_recommendations_of_a_shop(spark, sf0001):
    bought = baskets.bought(core.cleaned(spark, sf0001)).collect()
    owned, sold = defaultdict(set), Counter(r.stock_code for r in bought)
    for r in bought:
        owned[r.customer_id].add(r.stock_code)
    partners = defaultdict(dict)
    for r in insights.products_bought_together(spark, sf0001).collect():
        partners[r.product_a][r.product_b] = r.together / sold[r.product_a]
        partners[r.product_b][r.product_a] = r.together / sold[r.product_b]
    want = []
    for customer, products in owned.items():
        best = {}
        for a in sorted(products):
            for b, confidence in partners[a].items():
                if b not in products and confidence > best.get(b, (0, ""))[0]:
                    best[b] = (confidence, a)
        order = sorted(best, key=lambda b: (-best[b][0], b))[:10]
        want += [(customer, i, b, *best[b]) for i, b in enumerate(order, start=1)]
    assert want and sorted(map(tuple, insights.recommend_products(spark, sf0001).collect())) == sorted(want)


def test_late_lines_complete_their_invoices(spark):
    # Made-up invoices: one misses two lines, one is a cancellation, one is complete.
    table = spark.createDataFrame(
        [("1", DAY, 7, 10.0, 8.0, 2.0, 0.0, 1.25, 0), ("C2", DAY, 7, -3.0, -3.0, 0.0, -3.0, 1.0, 0), ("3", DAY + dt.timedelta(days=2), 7, 1.0, 0.0, 1.0, 0.0, 0.0, 9)],
        "invoice_no string, invoice_ts timestamp_ntz, customer_id long, total double, list_total double, savings double, cancelled_amount double, discount double, gap_days int",
    )
    early = DAY - dt.timedelta(days=1)
    late = spark.createDataFrame(
        [("1", "A", 2, early, 0.1, 7, 1), ("1", "new", 1, DAY, 5.0, 7, 2), ("C2", "new", -1, DAY, 4.0, 6, 3)],
        "invoice_no string, stock_code string, quantity int, invoice_ts timestamp_ntz, unit_price double, customer_id long, row_id long",
    )
    prices = spark.createDataFrame([("A", 0.2)], "stock_code string, unit_price double")
    got = {r.invoice_no: r for r in invoices.add_late_lines(table, late, prices).collect()}
    one, two, three = got["1"], got["C2"], got["3"]
    assert (one.total, one.list_total, one.savings, one.invoice_ts, one.late_lines) == (15.2, 13.4, 1.8, early, 2)
    assert (two.total, two.list_total, two.cancelled_amount, two.customer_id, two.late_lines) == (-7.0, -8.0, -7.0, 6, 1)
    assert (three.total, three.discount, three.gap_days, three.late_lines) == (1.0, 0.0, 3, 0)


def test_reorder_chances_ignore_later_invoices(spark, sf0001):
    table = core.invoice_rows(spark, sf0001)
    latest = table.agg(F.max("invoice_ts")).first()[0]
    then = latest - dt.timedelta(days=30)
    got = reorders.predict_from(table).cache()
    past = {r.customer_id: r for r in got.where(F.col("as_of") == F.lit(then)).collect()}
    assert {r.as_of for r in got.select("as_of").distinct().collect()} == {latest, then}
    assert all(0 <= r.probability <= 1 and (r.reordered is None) == (r.as_of == latest) for r in got.collect())
    mean = lambda outcome: sum(r.probability for r in past.values() if r.reordered == outcome) / max(1, sum(r.reordered == outcome for r in past.values()))
    if len(past) >= 100:
        assert mean(1) > mean(0)
    # Without the later invoices (but for one that keeps the clock) the past chances stay.
    cut = table.where((F.col("invoice_ts") <= F.lit(then)) | (F.col("invoice_ts") == F.lit(latest)))
    again = {r.customer_id: r.probability for r in reorders.predict_from(cut).where(F.col("as_of") == F.lit(then)).collect()}
    assert again == {customer: r.probability for customer, r in past.items()}


def test_young_shop_has_even_chances(spark, sf0001):
    table = core.invoice_rows(spark, sf0001)
    first = table.agg(F.min("invoice_ts")).first()[0]
    got = reorders.predict_from(table.where(F.col("invoice_ts") < F.lit(first + dt.timedelta(days=20)))).collect()
    assert got and {r.probability for r in got} == {0.5}
    assert reorders.predict_from(table.limit(0)).count() == 0


@pytest.mark.parametrize("page", [1, 3, 10_000])
def test_pages_of_segment_profiles(spark, sf0001, page):
    rows = insights.page_segment_profiles(spark, sf0001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.segment_code, r.feature) for r in rows] == sorted((r.segment_code, r.feature) for r in rows)
    one = insights.page_segment_profiles(spark, sf0001, page).collect()
    want = rows[50 * (page - 1) : 50 * page]
    assert sorted((r.position, r.page, r.segment_code, r.feature) for r in one) == [(r.position, page, r.segment_code, r.feature) for r in want]
