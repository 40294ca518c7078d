"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns documents with
the same columns; the last one returns the packed pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import fingerprints, packing, rules, secrets, voting
from ledgerlight.llm.queries import read, tokenizer_file
from ledgerlight.llm.samples import labelled_texts
from ledgerlight.llm.storage import Workspace, limit_batches


def _labelled(spark: SparkSession, sf_dir: str, rows: int) -> DataFrame:
    # Labels are looked up in the stored documents: those that a stage dropped teach the next one too.
    return labelled_texts(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), "quality", rows)


def _set_aside(docs: DataFrame) -> DataFrame:
    """Id and text of each document, its other columns in one: operators may add columns of the same names."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("-"), *rest).alias("rest"))


def _restore(done: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return done.select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly of poor quality.

    Null and empty texts are judged like any others, repeated rows each."""
    voters = voting.fit_voters(_labelled(spark, sf_dir, voting.TRAIN_ROWS))
    return _restore(voting.score_quality(_set_aside(docs), voters).where("good"), docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive or whose statistics speak against them.

    Null and empty texts are too short; repeated rows are judged each."""
    trees = rules.fit_rules(_labelled(spark, sf_dir, rules.TRAIN_ROWS))
    return _restore(rules.apply_rules(_set_aside(docs), trees).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows without an id come after all others, in the order of a hash of their texts. Of
    rows that are equal in id and text, one stays."""
    limit_batches(spark)
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    # Missing ids sort last, and texts that share an id stay apart.
    place = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), digest.alias("digest"))
    groups = fingerprints.near_duplicates(docs.select(place.alias("place"), "text"), key="place")
    first = groups.where("place <=> component_id").select("place.id", "place.digest").distinct()
    marked = docs.withColumn("-digest", digest)
    same = F.col("doc_id").eqNullSafe(F.col("-id")) & (F.col("-digest") == F.col("-first"))
    kept = marked.join(first.toDF("-id", "-first"), same, "left_semi")
    return kept.dropDuplicates(["doc_id", "-digest"]).drop("-digest")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and long hexadecimal strings in the texts; null and empty texts stay as they are."""
    limit_batches(spark)
    clean = _restore(secrets.scan_secrets(_set_aside(docs)).withColumn("text", F.col("clean_text")), docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences; a null or empty text is its end id alone."""
    limit_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    space, docs = Workspace(spark, "pipeline"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
