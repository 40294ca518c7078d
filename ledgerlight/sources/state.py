"""Versioned storage of the ingest state: invoice deltas, price list, audit.

Version 1 holds the saved invoice table; every later version holds only the
invoices its files appended, the whole re-tiered price list, and the audit
and replay rows of its files. Each version folder ``v{number:08d}`` gets an
empty ``_COMMITTED`` marker written last. Readers use only marked versions,
so a run that died between writing tables and the marker is not seen, and a
retry rewrites that version from the state before it. Nothing is modified in
place, and the current invoice table is the union of the committed deltas
with order gaps recomputed on read (late files repair later gaps).

Every ``MERGE`` versions, their invoice deltas are also written as one folder
``v{first}-{last}``, and ``MERGE`` such folders as a larger one. A reader opens
the largest ones that fit, so the number of folders it reads grows with the
logarithm of the versions, and each invoice is rewritten that often."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.invoices import fill_breakdowns, order_gaps
from ledgerlight.sources.tables import INVOICE_COLUMNS, INVOICE_SCHEMA, PRICE_SCHEMA

MARKER = "_COMMITTED"
# Versions whose invoices are merged into one folder, and such folders into a larger one.
MERGE = 10
_SPAN = re.compile(r"v(\d{8})(?:-(\d{8}))?")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Time of the last change, bytes and number of files of a stored table."""
    fs, p, _ = _fs(spark, path)
    held = fs.getContentSummary(p)
    return fs.getFileStatus(p).getModificationTime(), held.getLength(), held.getFileCount()


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return exists(spark, f"{version_path(root, version)}/{MARKER}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` that carry the commit marker."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                out.append(int(name[1:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def empty_invoices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], INVOICE_SCHEMA)


def empty_prices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PRICE_SCHEMA)


def invoice_folders(spark: SparkSession, root: str, first: int = 1, last: int | None = None) -> list[str]:
    """The fewest committed folders that hold the invoices of versions ``first`` to ``last``."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    spans = []
    for status in fs.listStatus(p):
        if found := _SPAN.fullmatch(status.getPath().getName()):
            start, end = int(found[1]), int(found[2] or found[1])
            if start >= first and (last is None or end <= last):
                spans.append((start, -end, found[0]))
    chosen, following = [], first
    for start, end, name in sorted(spans):  # the longest folder of each start comes first
        folder = f"{root.rstrip('/')}/{name}"
        if start >= following and exists(spark, f"{folder}/{MARKER}"):
            chosen.append(folder)
            following = 1 - end
    return chosen


def _read_invoices(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(INVOICE_SCHEMA).parquet(*[f"{folder}/invoices" for folder in folders])


def stored_invoices(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Union of the committed invoice deltas up to ``upto`` (gaps as stored)."""
    folders = invoice_folders(spark, root, last=upto)
    return _read_invoices(spark, folders) if folders else empty_invoices(spark)


def merge_versions(spark: SparkSession, root: str, version: int) -> None:
    """Merge the invoice deltas that end with ``version``, if a run of ``MERGE`` (or its square, ...) ends there.

    Merged folders only save time: where a stopped run left one out, readers use the smaller ones."""
    size = MERGE
    while version % size == 0:
        first = version - size + 1
        merged = f"{version_path(root, first)}-{version:08d}"
        fs, marker, _ = _fs(spark, f"{merged}/{MARKER}")
        if not fs.exists(marker):
            _read_invoices(spark, invoice_folders(spark, root, first, version)).write.mode("overwrite").parquet(f"{merged}/invoices")
            fs.create(marker, True).close()
        size *= MERGE


def prices_at(spark: SparkSession, root: str, version: int | None) -> DataFrame:
    if version is None:
        return empty_prices(spark)
    return spark.read.schema(PRICE_SCHEMA).parquet(f"{version_path(root, version)}/prices")


def current_invoices(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The invoice table of the committed state with gaps recomputed."""
    return order_gaps(stored_invoices(spark, root, upto).drop("gap_days")).select(*INVOICE_COLUMNS)


def commit_version(spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame], before_marker=None) -> bool:
    """Write the tables of one version, then its marker.

    Returns False without writing when the version is already committed
    (replaying a batch changes nothing). An unmarked leftover of a failed
    attempt is overwritten. ``before_marker`` runs between the two steps."""
    base = version_path(root, version)
    fs, _, jvm = _fs(spark, base)
    marker = jvm.org.apache.hadoop.fs.Path(f"{base}/{MARKER}")
    if fs.exists(marker):
        return False
    if tables:
        # Side by side: most of them are small, and each would wait for the one before.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(lambda table: table[1].write.mode("overwrite").parquet(f"{base}/{table[0]}"), tables.items()))
    if before_marker is not None:
        before_marker(version)
    fs.create(marker, True).close()
    return True


def restore_invoices(spark: SparkSession, path: str | None) -> DataFrame:
    """A saved invoice table ready for further ingest: empty breakdown cells
    become 0, all other values unchanged; a missing table gives zero rows."""
    if path is None or not exists(spark, path):
        return empty_invoices(spark)
    df = spark.read.parquet(path)
    return fill_breakdowns(df.select(*[F.col(c).cast(INVOICE_SCHEMA[c].dataType).alias(c) for c in INVOICE_COLUMNS]))
