"""Model inputs: feature selection, cleaning and population standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.expressions import finite_or_zero
from ledgerlight.operators.customers import FULL_FEATURES

# Model inputs: every customer feature except the id and the last invoice time,
# plus the weekday (Monday = 0) of the snapshot date.
MODEL_FEATURES = [c for c in FULL_FEATURES if c != "last_invoice"] + ["weekday"]


def with_weekday(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    return df.withColumn("weekday", F.weekday(F.col(date_col)).cast("double"))


def clean_inputs(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Nulls, NaN and infinities become 0 in every feature column."""
    return df.withColumns({c: finite_or_zero(c) for c in features})


def fit_scaler(train: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One row of means and population standard deviations of the features."""
    exprs = []
    for i, c in enumerate(features):
        exprs += [F.avg(c).alias(f"mean_{i}"), F.stddev_pop(c).alias(f"std_{i}")]
    return train.agg(*exprs)


def apply_scaler(df: DataFrame, stats: DataFrame, features: Sequence[str] = MODEL_FEATURES, out: str = "features") -> DataFrame:
    """z = (x - mean) / std per feature (0 for a constant feature), assembled
    into a vector column. The statistics table is one row, so it is broadcast."""
    joined = df.crossJoin(F.broadcast(stats))
    z = {}
    for i, c in enumerate(features):
        std = F.col(f"std_{i}")
        z[f"_z_{i}"] = F.when((std.isNull()) | (std == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"mean_{i}")) / std)
    scaled = joined.withColumns(z).drop(*stats.columns)
    names = [f"_z_{i}" for i in range(len(features))]
    return VectorAssembler(inputCols=names, outputCol=out).transform(scaled).drop(*names)


def scaled_long(df: DataFrame, stats: DataFrame, key: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(key, feature, z) rows of the standardised matrix."""
    joined = df.crossJoin(F.broadcast(stats))
    rows = []
    for i, c in enumerate(features):
        std = F.col(f"std_{i}")
        z = F.when((std.isNull()) | (std == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"mean_{i}")) / std)
        rows.append(F.struct(F.lit(c).alias("feature"), z.alias("z")))
    return joined.select(*key, F.inline(F.array(*rows)))
