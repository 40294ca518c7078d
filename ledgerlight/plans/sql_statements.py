"""Plain SQL statements of what the batch jobs compute, for cross-checking.

Each constant is a self-contained query over the stored tables registered as
views under their table names (order_lines, invoice_store, price_store,
customer_requests). It restates the job's definition in another engine's SQL
so that a test can compare the Spark result with it; the jobs themselves do
not use these statements.
"""

from __future__ import annotations

_FEES = "('POST', 'DOT', 'C2', 'CRUK', 'M', 'BANK CHARGES', 'PADS', 'D')"

# Cleaned lines: home country, known customer, no fees, a penny or more, one copy of equal lines.
_CLEAN = f"""
clean AS (
  SELECT source_file, row_id, invoice_no, stock_code, description, quantity, invoice_ts,
         unit_price, customer_id, country,
         CASE WHEN starts_with(invoice_no, 'C') THEN 1 ELSE 0 END AS is_cancel
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY invoice_no, stock_code, description, quantity, invoice_ts,
                          unit_price, customer_id, country
             ORDER BY loaded_at, source_file, row_id) AS copy_no
    FROM order_lines
    WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
      AND stock_code NOT IN {_FEES} AND unit_price >= 0.01
  ) WHERE copy_no = 1
)"""

# First price per product, then five mid-rank tiers over products.
_PRICES = """
first_price AS (
  SELECT stock_code, unit_price AS first_price, invoice_ts AS first_seen, lines FROM (
    SELECT stock_code, unit_price, invoice_ts,
           row_number() OVER (PARTITION BY stock_code ORDER BY invoice_ts, row_id, unit_price) AS k,
           count(*) OVER (PARTITION BY stock_code) AS lines
    FROM clean) WHERE k = 1
),
tiers AS (
  SELECT stock_code, first_price, CAST((5 * (2 * le - cnt) + 2 * n - 1) // (2 * n) AS INTEGER) AS tier
  FROM (SELECT stock_code, first_price,
               count(*) OVER (ORDER BY first_price RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
               count(*) OVER (PARTITION BY first_price) AS cnt,
               count(*) OVER () AS n
        FROM first_price)
)"""

_PRICED = """
priced AS (
  SELECT c.*, t.first_price, t.tier,
         CAST(c.unit_price AS DECIMAL(18,4)) * c.quantity AS total_x,
         CAST(t.first_price AS DECIMAL(18,4)) * c.quantity AS list_x
  FROM clean c JOIN tiers t USING (stock_code)
)"""


def _tier_sums(col: str, name: str) -> str:
    return ",\n         ".join(
        f"sum(CASE WHEN tier = {i} THEN {col} ELSE 0 END) AS {name}_{i}" for i in range(1, 6)
    )


_INVOICES = f"""
inv_x AS (
  SELECT invoice_no, min(invoice_ts) AS invoice_ts, min(customer_id) AS customer_id,
         sum(total_x) AS total_x, sum(list_x) AS list_x, sum(total_x - list_x) AS savings_x,
         sum(CASE WHEN is_cancel = 1 THEN total_x ELSE 0 END) AS cancelled_x,
         {_tier_sums('total_x', 'tier_spend')},
         {_tier_sums('total_x - list_x', 'tier_savings')}
  FROM priced GROUP BY invoice_no
),
inv_base AS (
  SELECT invoice_no, invoice_ts, customer_id,
         CAST(total_x AS DOUBLE) AS total, CAST(list_x AS DOUBLE) AS list_total,
         CAST(savings_x AS DOUBLE) AS savings, CAST(cancelled_x AS DOUBLE) AS cancelled_amount,
         {", ".join(f"CAST(tier_spend_{i} AS DOUBLE) AS tier_spend_{i}" for i in range(1, 6))},
         {", ".join(f"CAST(tier_savings_{i} AS DOUBLE) AS tier_savings_{i}" for i in range(1, 6))},
         CASE WHEN list_x = 0 THEN 0.0 ELSE CAST(total_x AS DOUBLE) / CAST(list_x AS DOUBLE) END AS discount,
         CASE WHEN hour(invoice_ts) BETWEEN 7 AND 11 THEN 1
              WHEN hour(invoice_ts) BETWEEN 12 AND 19 THEN 2 ELSE 3 END AS daypart,
         isodow(invoice_ts) - 1 AS weekday
  FROM inv_x
),
invoices AS (
  SELECT *,
         {", ".join(f"CASE WHEN daypart = {j} THEN total ELSE 0.0 END AS daypart_spend_{j}" for j in range(1, 4))},
         {", ".join(f"CASE WHEN weekday = {w} THEN total ELSE 0.0 END AS weekday_spend_{w}" for w in range(7))},
         CAST(COALESCE((epoch_us(invoice_ts) - epoch_us(lag(invoice_ts) OVER (
             PARTITION BY customer_id ORDER BY invoice_ts, invoice_no))) // 86400000000, 0) AS INTEGER) AS gap_days
  FROM inv_base
)"""

INVOICE_PIPELINE = ",".join([_CLEAN, _PRICES, _PRICED, _INVOICES])

_INVOICE_COLUMNS = (
    "invoice_no, invoice_ts, customer_id, total, list_total, savings, cancelled_amount, "
    + ", ".join(f"tier_spend_{i}" for i in range(1, 6))
    + ", "
    + ", ".join(f"tier_savings_{i}" for i in range(1, 6))
    + ", discount, daypart, "
    + ", ".join(f"daypart_spend_{j}" for j in range(1, 4))
    + ", weekday, "
    + ", ".join(f"weekday_spend_{w}" for w in range(7))
    + ", gap_days"
)

CLEAN_ORDER_LINES = f"WITH {_CLEAN} SELECT * FROM clean"

FIRST_PRICES = f"WITH {_CLEAN}, {_PRICES} SELECT stock_code, first_price, first_seen FROM first_price"

PRICE_TIERS = f"WITH {_CLEAN}, {_PRICES} SELECT stock_code, first_price, tier FROM tiers"

LINE_AMOUNTS = f"""WITH {_CLEAN}, {_PRICES}, {_PRICED}
SELECT source_file, row_id, invoice_no, stock_code, first_price, tier,
       CAST(total_x AS DOUBLE) AS total, CAST(list_x AS DOUBLE) AS list_total,
       CAST(total_x - list_x AS DOUBLE) AS savings,
       CAST(CASE WHEN is_cancel = 1 THEN total_x ELSE 0 END AS DOUBLE) AS cancelled_amount,
       first_price / unit_price AS price_ratio
FROM priced"""

BUILD_INVOICES = f"WITH {INVOICE_PIPELINE} SELECT {_INVOICE_COLUMNS} FROM invoices"

ORDER_GAPS = f"WITH {INVOICE_PIPELINE} SELECT invoice_no, customer_id, invoice_ts, gap_days FROM invoices"

DATA_CLOCK = f"""WITH {INVOICE_PIPELINE}
SELECT COALESCE(max(invoice_ts), TIMESTAMP '1950-01-01 00:00:00') AS today,
       COALESCE(min(invoice_ts), TIMESTAMP '1950-01-01 00:00:00') AS first,
       count(*) AS invoices
FROM invoices"""

INVOICE_MONTH_SPEND = f"""WITH {INVOICE_PIPELINE}
SELECT invoice_no, month(invoice_ts) AS month,
       {", ".join(f"CASE WHEN month(invoice_ts) = {m} THEN total ELSE 0.0 END AS month_spend_{m}" for m in range(1, 13))}
FROM invoices"""

SUSPICIOUS_LINES = """
SELECT source_file, row_id, invoice_no, stock_code, quantity, unit_price,
       CASE WHEN unit_price = 0 AND quantity < 0 AND NOT starts_with(invoice_no, 'C') THEN 'both'
            WHEN unit_price = 0 THEN 'zero_price' ELSE 'negative_quantity' END AS reason
FROM order_lines
WHERE unit_price = 0 OR (quantity < 0 AND NOT starts_with(invoice_no, 'C'))"""


def _bucket(value: str, k: int = 4, source: str = "cust") -> str:
    """Mid-rank bucket of ``value`` over all rows of ``source`` as a scalar subquery-free window."""
    return (
        f"CAST(({k} * (2 * count(*) OVER (ORDER BY {value} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        f" - count(*) OVER (PARTITION BY {value})) + 2 * count(*) OVER () - 1)"
        f" // (2 * count(*) OVER ()) AS INTEGER)"
    )


def _scores_from(invoices_cte: str) -> str:
    """Scores over the invoices of ``invoices_cte`` in the 150-day window before their latest time."""
    return f"""
win AS (
  SELECT * FROM {invoices_cte}
  WHERE invoice_ts > (SELECT max(invoice_ts) FROM {invoices_cte}) - INTERVAL 150 DAY
),
cust AS (
  SELECT customer_id,
         CAST((epoch_us((SELECT max(invoice_ts) FROM win)) - epoch_us(max(invoice_ts))) // 86400000000 AS INTEGER) AS recency,
         count(*) AS frequency,
         sum(CAST(total AS DECIMAL(18,4))) AS spent,
         sum(CAST(savings AS DECIMAL(18,4))) AS savings,
         sum(CAST(cancelled_amount AS DECIMAL(18,4))) AS cancelled
  FROM win GROUP BY customer_id
),
ratios AS (
  SELECT *, CASE WHEN spent <> 0 THEN CAST(cancelled AS DOUBLE) / CAST(spent AS DOUBLE) END AS finite_ratio
  FROM cust
),
scored AS (
  SELECT customer_id,
         {_bucket('recency')} AS r,
         5 - {_bucket('frequency')} AS f,
         5 - {_bucket('spent')} AS m,
         5 - {_bucket('savings')} AS d,
         CASE WHEN spent <> 0 THEN finite_ratio
              WHEN cancelled <> 0 THEN max(finite_ratio) OVER () END AS ratio
  FROM ratios
),
final AS (
  SELECT customer_id, r, f, m, d,
         CASE WHEN ratio IS NULL THEN 3 WHEN -ratio < 0.02 THEN 1 WHEN -ratio < 0.08 THEN 2 ELSE 3 END AS c
  FROM scored
)"""


SCORE_CUSTOMERS = f"""WITH {INVOICE_PIPELINE}, {_scores_from('invoices')}
SELECT customer_id, r, f, m, d, c, r * 10000 + f * 1000 + m * 100 + d * 10 + c AS segment_code FROM final"""

SCORE_STORED_INVOICES = f"""WITH {_scores_from('invoice_store')}
SELECT customer_id, r, f, m, d, c, r * 10000 + f * 1000 + m * 100 + d * 10 + c AS segment_code FROM final"""

SCORE_CUSTOMERS_AS_OF = f"""WITH {INVOICE_PIPELINE},
upto AS (SELECT * FROM invoices WHERE invoice_ts <= (SELECT max(invoice_ts) FROM invoices) - INTERVAL 30 DAY),
{_scores_from('upto')}
SELECT customer_id, r, f, m, d, c, r * 10000 + f * 1000 + m * 100 + d * 10 + c AS segment_code FROM final"""


def _std(col: str) -> str:
    return f"CASE WHEN count({col}) = 1 THEN 0.0 ELSE stddev_samp({col}) END"


CUSTOMER_PROFILE = f"""WITH {INVOICE_PIPELINE},
win AS (
  SELECT * FROM invoices WHERE invoice_ts > (SELECT max(invoice_ts) FROM invoices) - INTERVAL 150 DAY
),
agg AS (
  SELECT customer_id, max(invoice_ts) AS last_invoice,
         CAST((epoch_us((SELECT max(invoice_ts) FROM win)) - epoch_us(max(invoice_ts))) // 86400000000 AS INTEGER) AS recency,
         CAST(count(*) AS INTEGER) AS frequency,
         CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) AS spent_sum, avg(total) AS spent_mean,
         min(total) AS spent_min, max(total) AS spent_max, {_std('total')} AS spent_std,
         CAST(sum(CAST(savings AS DECIMAL(18,4))) AS DOUBLE) AS savings_sum, avg(savings) AS savings_mean,
         min(savings) AS savings_min, max(savings) AS savings_max, {_std('savings')} AS savings_std,
         CAST(sum(CAST(cancelled_amount AS DECIMAL(18,4))) AS DOUBLE) AS cancelled_sum,
         avg(cancelled_amount) AS cancelled_mean, min(cancelled_amount) AS cancelled_min,
         max(cancelled_amount) AS cancelled_max, {_std('cancelled_amount')} AS cancelled_std,
         avg(gap_days) AS gap_days_mean, CAST(min(gap_days) AS DOUBLE) AS gap_days_min,
         CAST(max(gap_days) AS DOUBLE) AS gap_days_max, {_std('gap_days')} AS gap_days_std,
         avg(discount) AS discount_mean, min(discount) AS discount_min, max(discount) AS discount_max,
         {_std('discount')} AS discount_std
  FROM win GROUP BY customer_id
)
SELECT *, CASE WHEN spent_sum <> 0 THEN cancelled_sum / spent_sum
               WHEN cancelled_sum <> 0 THEN max(CASE WHEN spent_sum <> 0 THEN cancelled_sum / spent_sum END) OVER ()
          END AS cancel_ratio
FROM agg"""


# ---- reports ------------------------------------------------------------------------

_WITH_INV = f"WITH {INVOICE_PIPELINE}"

LINES_BY_COUNTRY = "SELECT country, count(*) AS lines FROM order_lines GROUP BY country"

NULL_COUNTS = """
SELECT column_name AS "column", nulls, rows FROM (
  SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS nulls, count(*) AS rows FROM order_lines
  UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'row_id', count(*) FILTER (WHERE row_id IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'invoice_no', count(*) FILTER (WHERE invoice_no IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'stock_code', count(*) FILTER (WHERE stock_code IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'invoice_ts', count(*) FILTER (WHERE invoice_ts IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM order_lines
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL), count(*) FROM order_lines
)"""

DISTINCT_COUNTS = f"""WITH {_CLEAN}
SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT CAST(invoice_ts AS DATE)) AS days, count(DISTINCT stock_code) AS products
FROM clean"""

SALES_BY_DAY_OF_MONTH = f"""{_WITH_INV}
SELECT CAST(day(invoice_ts) AS INTEGER) AS day, CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       count(*) AS invoices
FROM invoices GROUP BY 1"""

SALES_BY_HOUR = f"""{_WITH_INV}
SELECT CAST(hour(invoice_ts) AS INTEGER) AS hour, CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       count(*) AS invoices
FROM invoices GROUP BY 1"""

SALES_BY_WEEKDAY = f"""{_WITH_INV}
SELECT CAST(weekday AS INTEGER) AS weekday, 'Weekday_' || weekday || '_' || dayname(min(invoice_ts)) AS label,
       CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) AS revenue, avg(total) AS mean_invoice, count(*) AS invoices
FROM invoices GROUP BY weekday"""

SALES_BY_MONTH = f"""{_WITH_INV}
SELECT 'year_month' AS grain, strftime(invoice_ts, '%Y-%m') AS period,
       CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE) AS revenue, avg(total) AS mean_invoice, count(*) AS invoices
FROM invoices GROUP BY 2
UNION ALL
SELECT 'month', strftime(invoice_ts, '%m'), CAST(sum(CAST(total AS DECIMAL(18,4))) AS DOUBLE), avg(total), count(*)
FROM invoices GROUP BY 2"""

SAVINGS_BY_MONTH = f"""{_WITH_INV}
SELECT month_start, strftime(month_start, '%Y - %b') AS label, savings_sum, savings_mean, se,
       savings_mean - se AS low, savings_mean + se AS high
FROM (
  SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month_start,
         CAST(sum(CAST(savings AS DECIMAL(18,4))) AS DOUBLE) AS savings_sum, avg(savings) AS savings_mean,
         CASE WHEN count(*) > 1 THEN stddev_samp(savings) / sqrt(count(*)) END AS se
  FROM invoices GROUP BY 1)"""

SAVINGS_BY_TIER = f"""{_WITH_INV}
SELECT * FROM (
  {" UNION ALL ".join(f"SELECT {i} AS tier, avg(tier_savings_{i}) AS mean_savings, CAST(sum(CAST(tier_savings_{i} AS DECIMAL(18,4))) AS DOUBLE) AS total_savings FROM invoices" for i in range(1, 6))}
)"""

SHIPMENTS_BY_MONTH = f"""{_WITH_INV}
SELECT CAST(month(invoice_ts) AS INTEGER) AS month, count(*) AS shipments
FROM invoices WHERE cancelled_amount = 0 GROUP BY 1"""

ORDERS_PER_CUSTOMER = f"""{_WITH_INV}
SELECT customer_id, count(*) AS orders,
       count(*) FILTER (WHERE invoice_ts > (SELECT max(invoice_ts) FROM invoices) - INTERVAL 30 DAY) AS orders_30d
FROM invoices GROUP BY customer_id"""

PRODUCT_PRICES = f"""WITH {_CLEAN}, {_PRICES}, {_PRICED}
SELECT stock_code, min(first_price) AS first_price, min(tier) AS tier, avg(unit_price) AS mean_paid,
       min(unit_price) AS min_paid, max(unit_price) AS max_paid, count(*) AS lines
FROM priced GROUP BY stock_code"""

PRODUCT_SALES = f"""WITH {_CLEAN}, {_PRICES}, {_PRICED},
sold AS (SELECT * FROM priced WHERE is_cancel = 0),
descs AS (
  SELECT stock_code, description FROM (
    SELECT stock_code, description, row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) AS k
    FROM sold WHERE description IS NOT NULL GROUP BY stock_code, description) WHERE k = 1)
SELECT s.stock_code, CAST(sum(total_x) AS DOUBLE) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT invoice_no) AS invoices, min(d.description) AS description
FROM sold s LEFT JOIN descs d USING (stock_code) GROUP BY s.stock_code"""

INVOICE_SUMMARY = f"""WITH {_CLEAN}, {_PRICES}, {_PRICED}
SELECT invoice_no, min(invoice_ts) AS invoice_ts, arg_min(customer_id, (invoice_ts, row_id)) AS customer_id,
       CAST(sum(total_x) AS DOUBLE) AS total, CAST(sum(list_x) AS DOUBLE) AS list_total,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CASE WHEN sum(list_x) = 0 THEN NULL
            ELSE CAST(sum(total_x) - sum(list_x) AS DOUBLE) / CAST(sum(list_x) AS DOUBLE) END AS discount_rate
FROM priced GROUP BY invoice_no"""

INVOICE_ROLLUP_BY_SPEC = f"""WITH {_CLEAN}, {_PRICES}, {_PRICED}
SELECT invoice_no, CAST(sum(total_x) AS DOUBLE) AS total, avg(customer_id) AS customer_id_mean,
       min(invoice_ts) AS invoice_ts
FROM priced GROUP BY invoice_no"""

BASKET_QUANTITIES = f"""WITH {_CLEAN}
SELECT invoice_no, stock_code, CAST(sum(quantity) AS BIGINT) AS quantity
FROM clean GROUP BY invoice_no, stock_code HAVING sum(quantity) <> 0"""

CUSTOMER_INVOICE_HISTORY = f"""{_WITH_INV}
SELECT invoice_no, invoice_ts, total, savings, cancelled_amount, gap_days,
       CAST(row_number() OVER (ORDER BY invoice_ts, invoice_no) AS INTEGER) AS seq
FROM invoices WHERE customer_id = 19001"""

TAG_INVOICES_WITH_SCORES = f"""WITH {INVOICE_PIPELINE}, {_scores_from('invoices')}
SELECT i.invoice_no, i.customer_id, i.total, f.r, f.f, f.m, f.d
FROM invoices i LEFT JOIN final f USING (customer_id)"""

SEGMENT_SIZES = f"""WITH {INVOICE_PIPELINE}, {_scores_from('invoices')},
codes AS (SELECT r * 10000 + f * 1000 + m * 100 + d * 10 + c AS segment_code FROM final)
SELECT CAST(segment_code AS INTEGER) AS segment_code, count(*) AS customers,
       count(*) / (SELECT count(*) FROM codes) AS share
FROM codes GROUP BY segment_code"""

RAREST_SEGMENTS = f"""WITH {INVOICE_PIPELINE}, {_scores_from('invoices')},
sizes AS (SELECT r * 10000 + f * 1000 + m * 100 + d * 10 + c AS segment_code, count(*) AS customers FROM final GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY customers, segment_code) AS INTEGER) AS rank,
       CAST(segment_code AS INTEGER) AS segment_code, customers
FROM sizes ORDER BY customers, segment_code LIMIT 5"""

CUSTOMER_MONTH_SPEND = f"""{_WITH_INV},
win AS (SELECT * FROM invoices WHERE invoice_ts > (SELECT max(invoice_ts) FROM invoices) - INTERVAL 150 DAY),
spread AS (SELECT customer_id, {", ".join(f"CASE WHEN month(invoice_ts) = {m} THEN total ELSE 0.0 END AS m{m}" for m in range(1, 13))} FROM win)
SELECT customer_id,
       {", ".join(f"sum(m{m}) AS month_spend_{m}_sum, avg(m{m}) AS month_spend_{m}_mean, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(m{m}) END AS month_spend_{m}_std" for m in range(1, 13))}
FROM spread GROUP BY customer_id"""

FREQUENCY_THRESHOLDS = f"""{_WITH_INV},
win AS (SELECT * FROM invoices WHERE invoice_ts > (SELECT max(invoice_ts) FROM invoices) - INTERVAL 150 DAY),
freq AS (SELECT customer_id, count(*) AS frequency FROM win GROUP BY customer_id)
SELECT t.threshold, count(f.customer_id) AS customers, count(f.customer_id) / (SELECT count(*) FROM freq) AS share
FROM (VALUES (1), (2), (4)) t(threshold) LEFT JOIN freq f ON f.frequency <= t.threshold
GROUP BY t.threshold"""

CUSTOMER_LIFETIME = f"""WITH {_CLEAN}, {_PRICES}, {_PRICED},
summary AS (
  SELECT invoice_no, min(invoice_ts) AS invoice_ts, arg_min(customer_id, (invoice_ts, row_id)) AS customer_id,
         sum(total_x) AS total_x,
         CASE WHEN sum(list_x) = 0 THEN NULL
              ELSE CAST(sum(total_x) - sum(list_x) AS DOUBLE) / CAST(sum(list_x) AS DOUBLE) END AS discount_rate
  FROM priced GROUP BY invoice_no),
clock AS (SELECT max(invoice_ts) AS as_of FROM summary)
SELECT customer_id, min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase, count(*) AS orders,
       CAST(sum(total_x) AS DOUBLE) AS spend_sum, CAST(min(total_x) AS DOUBLE) AS spend_min,
       CAST(max(total_x) AS DOUBLE) AS spend_max, CAST(sum(total_x) AS DOUBLE) / count(*) AS spend_mean,
       avg(discount_rate) AS discount_rate_mean,
       CAST((epoch_us(min(as_of)) - epoch_us(min(invoice_ts))) // 86400000000 AS INTEGER) AS days_since_first,
       CAST((epoch_us(min(as_of)) - epoch_us(max(invoice_ts))) // 86400000000 AS INTEGER) AS days_since_last,
       ((epoch_us(min(as_of)) - epoch_us(min(invoice_ts))) // 86400000000) / count(*) AS days_per_order
FROM summary, clock GROUP BY customer_id"""

NEW_PRODUCTS = f"""WITH {_CLEAN}, {_PRICES}
SELECT stock_code, first_price, first_seen, lines FROM first_price
WHERE stock_code NOT IN (SELECT stock_code FROM price_store)"""

UPDATE_PRICE_LIST = f"""WITH {_CLEAN}, {_PRICES},
merged AS (
  SELECT stock_code, unit_price, 0 AS is_new FROM price_store
  UNION ALL
  SELECT stock_code, first_price, 1 FROM first_price WHERE stock_code NOT IN (SELECT stock_code FROM price_store))
SELECT stock_code, unit_price,
       CAST((5 * (2 * count(*) OVER (ORDER BY unit_price RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               - count(*) OVER (PARTITION BY unit_price)) + 2 * count(*) OVER () - 1) // (2 * count(*) OVER ()) AS INTEGER) AS tier,
       CAST(is_new AS INTEGER) AS is_new
FROM merged"""

RESTORE_INVOICE_STATE = f"""
SELECT invoice_no, invoice_ts, customer_id, total, list_total, savings, cancelled_amount,
       {", ".join(f"COALESCE(tier_spend_{i}, 0.0) AS tier_spend_{i}" for i in range(1, 6))},
       {", ".join(f"COALESCE(tier_savings_{i}, 0.0) AS tier_savings_{i}" for i in range(1, 6))},
       discount, daypart,
       {", ".join(f"COALESCE(daypart_spend_{j}, 0.0) AS daypart_spend_{j}" for j in range(1, 4))},
       weekday,
       {", ".join(f"COALESCE(weekday_spend_{w}, 0.0) AS weekday_spend_{w}" for w in range(7))},
       gap_days
FROM invoice_store"""

READ_CUSTOMER_REQUESTS = "SELECT request_file, requested_at, position, customer_id FROM customer_requests"

MISSING_CUSTOMERS = f"""WITH {INVOICE_PIPELINE}, {_scores_from('invoices')},
ids AS (SELECT DISTINCT request_file, customer_id FROM customer_requests WHERE customer_id IS NOT NULL)
SELECT ids.request_file, ids.customer_id,
       CASE WHEN ids.customer_id IN (SELECT customer_id FROM clean) THEN 'inactive' ELSE 'unknown' END AS reason
FROM ids WHERE ids.customer_id NOT IN (SELECT customer_id FROM final)"""

SAMPLE_CUSTOMERS = f"""WITH {INVOICE_PIPELINE}, {_scores_from('invoices')}
SELECT customer_id, r, f, m, d, c FROM final
ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)), customer_id LIMIT 500"""

SNAPSHOT_DATES = f"""{_WITH_INV},
days AS (SELECT DISTINCT CAST(invoice_ts AS DATE) AS snapshot_date FROM invoices
         WHERE CAST(invoice_ts AS DATE) >= (SELECT max(CAST(invoice_ts AS DATE)) FROM invoices) - INTERVAL 7 DAY)
SELECT snapshot_date, CAST(row_number() OVER (ORDER BY snapshot_date DESC) AS INTEGER) AS seq FROM days"""

LINE_PRICE_DECILES = f"""WITH {_CLEAN}
SELECT source_file, row_id, unit_price,
       CAST((10 * (2 * count(*) OVER (ORDER BY unit_price RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               - count(*) OVER (PARTITION BY unit_price)) + 2 * count(*) OVER () - 1) // (2 * count(*) OVER ()) AS INTEGER) AS decile
FROM clean"""

DESCRIBE_INVOICES = f"""{_WITH_INV},
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM invoices" for c in ("total", "list_total", "savings", "cancelled_amount", "discount", "gap_days"))})
SELECT col AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY col"""

# Dropped order files read back: every line of the order-line table, unchanged.
READ_ORDER_FILES = """
SELECT source_file, loaded_at, row_id, invoice_no, stock_code, description, quantity, invoice_ts,
       unit_price, customer_id, country
FROM order_lines"""


# ---- ingest of order files in arrival order -------------------------------------------

_INGEST = f"""
files AS (
  SELECT source_file, min(loaded_at) AS loaded_at,
         row_number() OVER (ORDER BY min(loaded_at), source_file) AS file_seq
  FROM order_lines GROUP BY source_file
),
numbered AS (SELECT l.*, f.file_seq FROM order_lines l JOIN files f USING (source_file)),
file_dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY source_file, invoice_no, stock_code, description, quantity, invoice_ts,
                          unit_price, customer_id, country ORDER BY row_id) AS copy_no
    FROM numbered WHERE country = 'United Kingdom') WHERE copy_no = 1
),
file_clean AS (
  SELECT *, CASE WHEN starts_with(invoice_no, 'C') THEN 1 ELSE 0 END AS is_cancel FROM file_dedup
  WHERE customer_id IS NOT NULL AND stock_code NOT IN {_FEES} AND unit_price >= 0.01
),
first_files AS (SELECT invoice_no, min(file_seq) AS first_seq FROM file_clean GROUP BY invoice_no),
kept AS (
  SELECT c.* FROM file_clean c JOIN first_files f USING (invoice_no)
  WHERE c.file_seq = f.first_seq AND c.invoice_no NOT IN (SELECT invoice_no FROM invoice_store)
),
arrived AS (
  SELECT stock_code, arg_min(unit_price, (file_seq, invoice_ts, row_id, unit_price)) AS price
  FROM kept WHERE stock_code NOT IN (SELECT stock_code FROM price_store) GROUP BY stock_code
),
price_list AS (SELECT stock_code, unit_price AS price FROM price_store UNION ALL SELECT stock_code, price FROM arrived),
kept_priced AS (
  SELECT k.*, CAST(k.unit_price AS DECIMAL(18,4)) * k.quantity AS total_x,
         CAST(p.price AS DECIMAL(18,4)) * k.quantity AS list_x
  FROM kept k JOIN price_list p USING (stock_code)
),
appended AS (
  SELECT invoice_no, min(invoice_ts) AS invoice_ts, min(customer_id) AS customer_id,
         sum(total_x) AS total_x, sum(list_x) AS list_x,
         sum(CASE WHEN is_cancel = 1 THEN total_x ELSE 0 END) AS cancelled_x
  FROM kept_priced GROUP BY invoice_no
),
all_invoices AS (
  SELECT invoice_no, invoice_ts, customer_id, total, list_total, savings, cancelled_amount, discount FROM invoice_store
  UNION ALL
  SELECT invoice_no, invoice_ts, customer_id, CAST(total_x AS DOUBLE), CAST(list_x AS DOUBLE),
         CAST(total_x - list_x AS DOUBLE), CAST(cancelled_x AS DOUBLE),
         CASE WHEN list_x = 0 THEN 0.0 ELSE CAST(total_x AS DOUBLE) / CAST(list_x AS DOUBLE) END
  FROM appended
),
ingested AS (
  SELECT *, CAST(COALESCE((epoch_us(invoice_ts) - epoch_us(lag(invoice_ts) OVER (
             PARTITION BY customer_id ORDER BY invoice_ts, invoice_no))) // 86400000000, 0) AS INTEGER) AS gap_days
  FROM all_invoices
)"""

INGEST_ORDER_FILES = f"""WITH {_INGEST}
SELECT invoice_no, invoice_ts, customer_id, total, list_total, savings, cancelled_amount, discount, gap_days
FROM ingested"""

REPLAYED_INVOICES = f"""WITH {_INGEST}
SELECT c.source_file, c.invoice_no,
       CASE WHEN c.invoice_no IN (SELECT invoice_no FROM invoice_store) THEN NULL ELSE ff.source_file END AS first_file,
       count(*) AS lines
FROM file_clean c JOIN first_files f USING (invoice_no) JOIN files ff ON ff.file_seq = f.first_seq
WHERE c.file_seq > f.first_seq OR c.invoice_no IN (SELECT invoice_no FROM invoice_store)
GROUP BY c.source_file, c.invoice_no, 3"""

SCORE_AFTER_INGEST = f"""WITH {_INGEST}, {_scores_from('ingested')}
SELECT customer_id, r, f, m, d, c, r * 10000 + f * 1000 + m * 100 + d * 10 + c AS segment_code FROM final"""


# ---- customers, products and baskets ----------------------------------------------------

BASKET_DISCOUNTS = f"""WITH {_CLEAN}, {_PRICES}, {_PRICED}
SELECT invoice_no, stock_code, sum((unit_price - first_price) / first_price) AS discount_rate
FROM priced GROUP BY ALL HAVING sum((unit_price - first_price) / first_price) <> 0"""

INVOICE_LINES = """
SELECT source_file, loaded_at, row_id, invoice_no, stock_code, description, quantity, invoice_ts,
       unit_price, customer_id, country
FROM order_lines
WHERE invoice_no = (SELECT invoice_no FROM order_lines GROUP BY invoice_no ORDER BY count(*) DESC, invoice_no LIMIT 1)"""

LATE_INVOICE_LINES = f"""WITH genuine AS (
  SELECT *, row_number() OVER (
           PARTITION BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
           ORDER BY loaded_at, source_file, row_id) AS copy_no
  FROM order_lines
  WHERE country = 'United Kingdom' AND customer_id IS NOT NULL AND stock_code NOT IN {_FEES} AND unit_price >= 0.01
),
placed AS (
  SELECT *, rank() OVER (PARTITION BY invoice_no ORDER BY loaded_at, source_file) AS file_rank,
         first_value(source_file) OVER (PARTITION BY invoice_no ORDER BY loaded_at, source_file) AS kept_file
  FROM genuine WHERE copy_no = 1
)
SELECT source_file, loaded_at, row_id, invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, unit_price * quantity AS amount, kept_file
FROM placed WHERE file_rank > 1 AND invoice_no NOT IN (SELECT invoice_no FROM invoice_store)"""

COHORT_RETENTION = f"""WITH {_INGEST},
bought AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, CAST(total AS DECIMAL(18,4)) AS total
  FROM ingested WHERE NOT starts_with(invoice_no, 'C')
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
grid AS (
  SELECT cohort_month, cohort_size,
         CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
)
SELECT g.cohort_month, g.month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT b.customer_id) AS active, count(DISTINCT b.customer_id) / cohort_size AS retention,
       CAST(coalesce(sum(b.total), 0) AS DOUBLE) AS revenue
FROM grid g LEFT JOIN (SELECT * FROM bought JOIN firsts USING (customer_id)) b
  ON b.cohort_month = g.cohort_month AND b.month = g.month
GROUP BY g.cohort_month, g.month, cohort_size"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {_CLEAN},
items AS (SELECT DISTINCT invoice_no, stock_code FROM clean WHERE is_cancel = 0 AND quantity > 0),
counts AS (SELECT stock_code, count(*) AS n FROM items GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS together,
         (SELECT count(DISTINCT invoice_no) FROM items) AS baskets
  FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL
)
SELECT product_a, product_b, together, a.n AS count_a, b.n AS count_b, together / baskets AS support,
       together / a.n AS confidence_ab, together / b.n AS confidence_ba, together * baskets / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.stock_code = product_a JOIN counts b ON b.stock_code = product_b
WHERE 1000 * together >= baskets"""
