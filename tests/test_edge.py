"""Golden values on the hand-made edge rows: cleaning, tiers, invoices, gaps, scores."""

from ledgerlight.operators import cleaning, customers, invoices, pricing
from tests.fixtures import edge_lines


def _invoices(spark):
    clean = cleaning.clean_lines(edge_lines(spark))
    tiers = pricing.price_tiers(pricing.first_prices(clean))
    return clean, tiers, invoices.invoice_table(invoices.rollup_invoices(pricing.price_lines(clean, tiers)))


def test_cleaning_keeps_nine_lines(spark):
    clean, _, _ = _invoices(spark)
    assert sorted(r.row_id for r in clean.collect()) == [0, 3, 4, 5, 6, 7, 8, 9, 10]


def test_price_tiers(spark):
    _, tiers, _ = _invoices(spark)
    assert {r.stock_code: r.tier for r in tiers.collect()} == {"E": 1, "F": 2, "A": 4, "B": 5}


def test_invoice_values(spark):
    _, _, inv = _invoices(spark)
    got = {r.invoice_no: (r.total, r.savings, r.cancelled_amount, r.gap_days, r.daypart) for r in inv.collect()}
    assert got == {
        "1001": (100.0, 0.0, 0.0, 0, 3),
        "1002": (80.0, -20.0, 0.0, 0, 3),
        "1003": (100.0, 0.0, 0.0, 0, 1),
        "C1004": (-100.0, 0.0, -100.0, 1, 2),
        "1005": (51.0, 0.0, 0.0, 0, 1),
        "C1006": (-1.0, 0.0, -1.0, 1, 2),
        "1007": (108.0, 0.0, 0.0, 0, 3),
        "C1008": (-8.0, 0.0, -8.0, 0, 1),
        "C1009": (-12.0, -2.0, -12.0, 0, 1),
    }


def test_breakdowns_add_up(spark):
    _, _, inv = _invoices(spark)
    for r in inv.collect():
        assert abs(sum(getattr(r, f"tier_spend_{i}") for i in range(1, 6)) - r.total) < 1e-9
        assert abs(sum(getattr(r, f"daypart_spend_{j}") for j in range(1, 4)) - r.total) < 1e-9
        assert abs(sum(getattr(r, f"weekday_spend_{w}") for w in range(7)) - r.total) < 1e-9


def test_scores(spark):
    _, _, inv = _invoices(spark)
    scored = customers.score_window(customers.trailing_window(inv))
    got = {r.customer_id: (r.recency, r.frequency, r.spent_sum, r.segment_code) for r in scored.collect()}
    assert got == {
        1: (6, 2, 180.0, 42141),
        2: (4, 2, 0.0, 32321),
        3: (2, 2, 50.0, 22322),
        4: (1, 2, 100.0, 22223),
        5: (0, 1, -12.0, 14431),
    }
