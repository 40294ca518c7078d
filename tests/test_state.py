"""Stored ingest state: merged folders hold what the versions hold."""

import tempfile

from pyspark.sql import functions as F
from ledgerlight.sources import state
from ledgerlight.sources.tables import INVOICE_SCHEMA


def invoice(spark, number):
    """One made-up invoice; all columns but its number are null."""
    columns = [F.lit(str(number) if f.name == "invoice_no" else None).cast(f.dataType).alias(f.name) for f in INVOICE_SCHEMA]
    return spark.range(1).select(*columns)


def numbers(df):
    return sorted(int(row.invoice_no) for row in df.collect())


def names(folders):
    return [folder.rsplit("/", 1)[1] for folder in folders]


def test_merged_versions_hold_every_invoice_once(spark, monkeypatch):
    monkeypatch.setattr(state, "MERGE", 2)
    root = tempfile.mkdtemp(prefix="ledgerlight-state-")
    assert state.invoice_folders(spark, root) == [] and state.stored_invoices(spark, root).count() == 0
    for version in range(1, 8):
        state.commit_version(spark, root, version, {"invoices": invoice(spark, version)})
        state.merge_versions(spark, root, version)
    assert names(state.invoice_folders(spark, root)) == ["v00000001-00000004", "v00000005-00000006", "v00000007"]
    for upto in range(1, 8):
        assert numbers(state.stored_invoices(spark, root, upto)) == list(range(1, upto + 1))
    assert state.committed_versions(spark, root) == list(range(1, 8))


def test_a_merge_that_stopped_half_way_is_not_read(spark, monkeypatch):
    monkeypatch.setattr(state, "MERGE", 2)
    root = tempfile.mkdtemp(prefix="ledgerlight-state-")
    for version in (1, 2):
        state.commit_version(spark, root, version, {"invoices": invoice(spark, version)})
    # A merge that wrote only a part and no marker.
    invoice(spark, 99).write.parquet(f"{root}/v00000001-00000002/invoices")
    assert numbers(state.stored_invoices(spark, root)) == [1, 2]
    state.merge_versions(spark, root, 2)
    assert names(state.invoice_folders(spark, root)) == ["v00000001-00000002"]
    assert numbers(state.stored_invoices(spark, root)) == [1, 2]
