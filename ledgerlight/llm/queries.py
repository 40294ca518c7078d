"""The corpus operators applied to the stored tables.

Every function takes the session and the folder of the tables, reads a table
whole and returns one row per document, page, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm import (
    audit, ball_trees, fingerprints, forest, packing, pages, pieces, rules, secrets, sharding, toxicity, voting, whitening,
)
from ledgerlight.llm.samples import fold, labelled_texts
from ledgerlight.llm.storage import limit_batches


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's SentencePiece ids and of the text they decode to."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    coded = pieces.encode_pieces(documents, tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("piece_text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece with a checksum of its ids."""
    documents = read(spark, folder, "documents")
    packed = packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity fingerprint of every document and the smallest id in its group of near copies."""
    found = fingerprints.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of the three basic kinds."""
    found = secrets.scan_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")
    named = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, basic),
        F.sha2(named(F.filter("secrets", lambda x: x.kind.isin(*basic))), 256).alias("base_sha256"),
        named(F.col("secrets")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labelled = labelled_texts(documents, read(spark, folder, "labels"), "quality", rules.TRAIN_ROWS)
    judged = rules.apply_rules(documents, rules.fit_rules(labelled))
    return judged.select("doc_id", *rules.COUNTS, "base_failed", "kept", "good")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of good quality of every document; a quarter of the labels is kept out of the training."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    labelled = labelled_texts(documents, read(spark, folder, "labels"), "quality", voting.TRAIN_ROWS, ~held_out)
    scored = voting.score_quality(documents, voting.fit_voters(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic; a fifth of the labels is kept out of the training."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labelled = labelled_texts(documents, read(spark, folder, "labels"), "toxic", toxicity.TRAIN_ROWS, ~held_out)
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    stored = read(spark, folder, "pages")
    found = pages.extract_text(stored, pages.fit_weights(pages.training_pages(stored)))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    embeddings = read(spark, folder, "embeddings")
    return forest.nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together where possible."""
    dealt = sharding.balanced_shards(read(spark, folder, "documents"))
    fixed = {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    return dealt.withColumns(fixed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every embedding whose id is divisible by 100."""
    embeddings = read(spark, folder, "embeddings")
    return ball_trees.highest_products(embeddings, embeddings.where("vec_id % 100 = 0"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters keep and remove in each of their 120 orders, by source."""
    return audit.audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened principal components of all embeddings, one row per vector and component.

    ``deviation`` is null where it has more than 63 bits, which takes over 20 million distinct unit vectors."""
    white = whitening.whiten(read(spark, folder, "embeddings"))
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return white.withColumn("deviation", F.col("deviation").try_cast("long")).select(
        "vec_id", "n", "deviation", "identity_error", both
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )
