"""Business constants of the shop and the defaults of every job.

Values here are shop rules, not tuning knobs: changing them changes results.
"""

from __future__ import annotations

import datetime as _dt

# Only orders from the home market are analysed; compared exactly (case and spaces matter).
HOME_COUNTRY = "United Kingdom"

# Stock codes that are fees or charges, not products: postage, dotcom postage,
# carriage, charity, manual, bank charges, pads, discount.
FEE_CODES = ("POST", "DOT", "C2", "CRUK", "M", "BANK CHARGES", "PADS", "D")

# A line must cost at least one penny per unit to count as a sale.
MIN_UNIT_PRICE = 0.01

# An invoice number starting with this upper-case letter is a cancellation.
CANCEL_PREFIX = "C"

# The eight data columns of an order line; equal lines in all of them are copies.
DATA_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

# Price tiers of the product list (1 cheapest).
PRICE_TIERS = 5

# Classes of the recency, frequency, spend and discount scores.
SCORE_CLASSES = 4

# Cancel-score cuts on the negated cancel ratio: below 2% is class 1, below 8% class 2.
CANCEL_CUTS = ("0.02", "0.08")

# The scoring window is a number of 30-day "months" before the latest invoice.
WINDOW_MONTHS = 5
DAYS_PER_MONTH = 30

# The data clock when there is no invoice at all.
EMPTY_CLOCK = _dt.datetime(1950, 1, 1)

# Seed of every reproducible draw (samples, holdouts, folds, models).
SEED = 42

# Share of customers per class held out for testing, spread over the five scores.
HOLDOUT_SHARE = 0.28

# Score targets in the order the holdout draws them.
HOLDOUT_TARGETS = ("m", "f", "r", "d", "c")
SCORE_TARGETS = ("r", "f", "m", "d", "c")

# Exact money type: prices carry at most four decimals.
MONEY_SCALE = 4
