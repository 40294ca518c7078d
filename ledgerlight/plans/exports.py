"""Export of the analyst and training tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import history
from ledgerlight.plans import core, reports, snapshots
from ledgerlight.session import checkpoint_root, materialize


def export_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write each table to ``out``/name (overwriting a previous export) and
    return one row per table with its row count as written."""
    # Priced lines and invoices are computed once and feed all tables.
    priced = core.priced_rows(spark, root)
    inv = materialize(core.invoices_of(priced), "invoices")
    results = {
        "score_customers": core.scores_of(inv).select(*core.SCORE_OUTPUT),
        "training_snapshots": snapshots.training_rows_of(inv),
        "rolling_snapshots": snapshots.rolling_rows_of(inv),
        "purchase_history": reports.history_of(priced),
        "basket_quantities": history.basket_quantities(priced),
        "basket_discounts": reports.discounts_of(priced),
    }
    rows = []
    for name, result in results.items():
        path = f"{out.rstrip('/')}/{name}"
        result.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "name string, rows bigint")


def export_customer_tables(spark: SparkSession, root: str) -> DataFrame:
    return export_tables(spark, root, f"{checkpoint_root(spark)}/ledgerlight-export")
