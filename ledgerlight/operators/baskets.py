"""What customers buy together, take back, and might buy next."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.functions.expressions import elapsed_days

# Two products count as bought together if they share one in this many baskets.
PAIR_SHARE = 1000

TAKEN_BACK = (
    "customer_id long, stock_code string, cancel_invoice string, cancelled_at timestamp_ntz, "
    "purchase_invoice string, purchased_at timestamp_ntz, units long"
)


def bought(clean: DataFrame) -> DataFrame:
    """Distinct products of each basket (``invoice_no``, ``stock_code``) with the invoice's customer.

    Cancellations and lines without a positive quantity are not purchases."""
    # The clean lines are already partitioned by invoice, so the window moves no rows.
    customer = F.min("customer_id").over(Window.partitionBy("invoice_no")).alias("customer_id")
    lines = clean.select("invoice_no", "stock_code", "quantity", "is_cancel", customer)
    return lines.where((F.col("is_cancel") == 0) & (F.col("quantity") > 0)).select("customer_id", "invoice_no", "stock_code").distinct()


def frequent_pairs(items: DataFrame) -> DataFrame:
    """Pairs of products that share at least one in ``PAIR_SHARE`` baskets, with support, confidence and lift.

    ``items`` holds each ``invoice_no`` and ``stock_code`` once. A pair cannot be more
    frequent than either product, so rare products leave before the baskets are paired
    with themselves."""
    baskets = items.select("invoice_no").distinct().agg(F.count(F.lit(1)).alias("baskets"))
    frequent = F.col("n") * PAIR_SHARE >= F.col("baskets")
    counts = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(baskets)).where(frequent)
    common = items.join(counts.select("stock_code"), "stock_code", "left_semi").select("invoice_no", "stock_code")
    a, b = common.toDF("invoice_no", "product_a"), common.toDF("invoice_no", "product_b")
    together = a.join(b, "invoice_no").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    named = together.join(counts.toDF("product_a", "count_a", "baskets"), "product_a").join(
        counts.select("stock_code", "n").toDF("product_b", "count_b"), "product_b"
    )
    return named.where(F.col("together") * PAIR_SHARE >= F.col("baskets")).select(
        "product_a",
        "product_b",
        "together",
        "count_a",
        "count_b",
        (F.col("together") / F.col("baskets")).alias("support"),
        (F.col("together") / F.col("count_a")).alias("confidence_ab"),
        (F.col("together") / F.col("count_b")).alias("confidence_ba"),
        (F.col("together") * F.col("baskets") / (F.col("count_a") * F.col("count_b"))).alias("lift"),
    )


def recommend(owned: DataFrame, pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products that go best with those a customer has, and the product that speaks for each.

    ``owned`` holds each ``customer_id`` and ``stock_code`` once; ``pairs`` comes from
    :func:`frequent_pairs`. A product's best partners are tried only as far as they can
    matter: of the first n + k partners, a customer with k products lacks at least n."""
    partners = pairs.select(F.col("product_a").alias("because"), F.col("product_b").alias("stock_code"), F.col("confidence_ab").alias("confidence"))
    partners = partners.unionByName(
        pairs.select(F.col("product_b").alias("because"), F.col("product_a").alias("stock_code"), F.col("confidence_ba").alias("confidence"))
    )
    best_first = Window.partitionBy("because").orderBy(F.desc("confidence"), "stock_code")
    partners = partners.withColumn("place", F.row_number().over(best_first))
    sizes = owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    has = owned.join(sizes, "customer_id").withColumnRenamed("stock_code", "has")
    offers = has.join(partners, (F.col("has") == F.col("because")) & (F.col("place") <= F.col("products") + n))
    # The smallest pair is the highest confidence with the smallest code.
    best = F.min(F.struct((-F.col("confidence")).alias("less"), "because")).alias("best")
    lacking = offers.groupBy("customer_id", "stock_code").agg(best).join(owned, ["customer_id", "stock_code"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("best.less", "stock_code"))
    return lacking.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "customer_id", "rank", "stock_code", (-F.col("best.less")).alias("confidence"), "best.because"
    )


def moved_units(clean: DataFrame) -> DataFrame:
    """Summed quantity of each product on each invoice, with the invoice's customer and time."""
    cells = clean.groupBy("invoice_no", "stock_code").agg(
        F.sum("quantity").cast("long").alias("quantity"), F.min("customer_id").alias("customer_id"), F.min("invoice_ts").alias("invoice_ts")
    )
    invoice = Window.partitionBy("invoice_no")
    return cells.select(
        F.min("customer_id").over(invoice).alias("customer_id"), "stock_code", "invoice_no",
        F.min("invoice_ts").over(invoice).alias("invoice_ts"), "quantity",
    )


def _take_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match cancelled units in rows sorted by customer, product and time; open purchases form a stack."""
    names = [column.split()[0] for column in TAKEN_BACK.split(", ")]
    current, purchases = None, []
    for batch in batches:
        found = []
        for customer, product, invoice, moment, quantity in batch.itertuples(index=False, name=None):
            if (customer, product) != current:
                current, purchases = (customer, product), []
            if quantity > 0:
                purchases.append((invoice, moment, quantity))
                continue
            missing = -quantity
            while missing and purchases:
                source, bought_at, units = purchases.pop()
                taken = min(units, missing)
                found.append((customer, product, invoice, moment, source, bought_at, taken))
                missing -= taken
                if units > taken:
                    purchases.append((source, bought_at, units - taken))
            if missing:
                found.append((customer, product, invoice, moment, None, None, missing))
        yield pd.DataFrame(found, columns=names)


def match_cancellations(moved: DataFrame) -> DataFrame:
    """The purchases that each cancellation takes units back from, latest purchase first.

    ``moved`` comes from :func:`moved_units`. Units that find no purchase make a row
    without one. A task reads its rows in order and holds only the open purchases of one
    customer and product; products that a customer never cancelled are left out before."""
    cancelled = F.startswith("invoice_no", F.lit(config.CANCEL_PREFIX))
    moves = moved.where(F.when(cancelled, F.col("quantity") < 0).otherwise(F.col("quantity") > 0))
    key = ["customer_id", "stock_code"]
    touched = moves.join(moves.where("quantity < 0").select(*key).distinct(), key, "left_semi")
    # Purchases of the same moment come before a cancellation.
    ordered = touched.repartition(*key).sortWithinPartitions(*key, "invoice_ts", F.col("quantity") < 0, "invoice_no")
    taken = ordered.select(*key, "invoice_no", "invoice_ts", "quantity").mapInPandas(_take_back, TAKEN_BACK)
    days = elapsed_days("purchased_at", "cancelled_at").alias("days")
    return taken.select("cancel_invoice", "stock_code", "purchase_invoice", "customer_id", "units", days)
