"""Bounded samples of rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows with the lowest hash of their key, at most ``rows``: the same table gives the same draw.

    Rows far above the expected border are passed over in the scan, so that what
    reaches the final sort stays near ``rows`` however large the table is."""
    drawn, total = F.xxhash64(key), df.count()
    share = min(1.0, (1.5 * rows + 100) / max(total, 1))
    border = int(-(2**63) + share * (2**64 - 2048))
    return df.where(drawn <= border).orderBy(drawn, key).limit(rows)


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    Rows without a key, text or label do not count. At most ``rows``
    small label rows are sent to all executors; the documents stay where they are."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    if usable is not None:
        known = known.where(usable)
    drawn = draw(known.select(key, F.col(label).alias("label")), key, rows)
    found = documents.select(key, F.col(text).alias("text")).where(F.col(text).isNotNull())
    return found.join(F.broadcast(drawn), key).select("text", "label")


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC32 of the key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
