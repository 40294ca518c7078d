"""Which customers order again within 30 days: learned from the past two months,
checked on the last one and predicted for the next."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.functions.expressions import minus_days
from ledgerlight.ml import boosting
from ledgerlight.ml.features import clean_inputs
from ledgerlight.operators import customers
from ledgerlight.plans import core
from ledgerlight.session import materialize

INPUTS = [c for c in customers.BASE_FEATURES if c != "last_invoice"]
SETTINGS = boosting.Settings(rounds=40, depth=3, child_weight=5.0)
# The model learns from at most this many customers, drawn by a hash of customer and time.
TRAIN_ROWS = 20_000


def customers_at(invoices: DataFrame) -> DataFrame:
    """Profiles of the active customers at the latest invoice (``age`` 0) and 30 and 60 days before it.

    ``reordered`` tells whether a customer ordered in the 30 days after ``as_of``; it is
    null for age 0, whose outcome is not known. Profiles use no invoice after ``as_of``."""
    latest = invoices.agg(F.max("invoice_ts").alias("latest")).where("latest is not null")
    ages = F.explode(F.array(*[F.struct(minus_days("latest", 30 * age).alias("as_of"), F.lit(age).alias("age")) for age in range(3)]))
    moments = F.broadcast(latest.select(ages.alias("m")).select("m.*"))  # three rows
    ts, as_of = F.col("invoice_ts"), F.col("as_of")
    before = (ts <= as_of) & (ts > minus_days(as_of, config.DAYS_PER_MONTH * config.WINDOW_MONTHS))
    by = ["as_of", "age"]
    profile = customers.customer_aggregates(invoices.join(moments, before).withColumn("anchor", as_of), by)
    profile = customers.cancel_scores(profile, by)
    orders = invoices.where(~F.startswith("invoice_no", F.lit(config.CANCEL_PREFIX)))
    after = orders.join(moments, (ts > as_of) & (minus_days(ts, 30) <= as_of))
    again = after.select("as_of", "customer_id").distinct().withColumn("again", F.lit(1))
    outcome = F.when(F.col("age") > 0, F.coalesce("again", F.lit(0))).alias("reordered")
    return profile.join(again, ["as_of", "customer_id"], "left").select(*by, "customer_id", outcome, *INPUTS)


def _predict(rows: DataFrame, age: int) -> DataFrame:
    """Chances of the customers at ``age``, learned from the earlier moments; one half if there are none."""
    asked = rows.where(F.col("age") == age)
    drawn = F.xxhash64("customer_id", "as_of")
    known = rows.where(F.col("age") > age).orderBy(drawn, "customer_id", "as_of").limit(TRAIN_ROWS)
    if known.isEmpty():
        return asked.withColumn("probability", F.lit(0.5))
    data = boosting.binned_rows(known, ["reordered"], {})
    [(_, trees)] = boosting.fit_all(rows.sparkSession, data, [("reordered", 2, SETTINGS, None)])
    return trees.probability(asked, of=1)


def predict_from(invoices: DataFrame) -> DataFrame:
    """The chance of each customer to order again, 30 days ago (with the outcome) and now."""
    # Rounded, so that the order in which sums were added up cannot move a value across a split.
    rounded = clean_inputs(customers_at(invoices), INPUTS).withColumns({c: F.round(c, 6) for c in INPUTS})
    inputs = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(rounded)
    rows = materialize(inputs.select("as_of", "age", "customer_id", "reordered", "features"), "reorder-rows")
    return _predict(rows, 1).unionByName(_predict(rows, 0)).select("as_of", "customer_id", "probability", "reordered")


def predict_reorders(spark: SparkSession, root: str) -> DataFrame:
    """Which customers order again within 30 days, from the invoice table."""
    return predict_from(core.invoice_rows(spark, root))
