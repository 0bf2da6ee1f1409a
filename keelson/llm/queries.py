"""Ready-made jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    bpe,
    lexical_search,
    mixing,
    packing,
    quality_classifier,
    simhash,
    substring_dedup,
    vector_search,
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, base, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all documents takes from each document, by source weights."""
    return mixing.mix_shares(_table(spark, base, "documents")).drop("copies").select("doc_id", "size", "source_size", "target", "taken", "source")


def trusted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return _table(spark, base, "labels").where("quality = 1").select("doc_id")


def token_digests(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text.

    ``tokenizer`` is a byte-level BPE file; by default the one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    codec = bpe.Codec(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return digests(_table(spark, base, "documents"), codec).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def digests(docs: DataFrame, codec: bpe.Codec) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` added."""
    encoded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    """Paragraphs of all documents that repeat an earlier one, exactly or nearly."""
    return substring_dedup.repeated_paragraphs(_table(spark, base, "documents"))


def quality_posteriors(spark: SparkSession, base: str) -> DataFrame:
    """Posterior quality of every document, given its text, source and language."""
    return quality_classifier.posteriors(_table(spark, base, "documents"), _table(spark, base, "labels"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return vector_search.top_products(_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.search(_table(spark, base, "documents"), _table(spark, base, "benchmark"), k=10)


def packed_sequences(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences.

    ``tokenizer`` is a BPE file; by default ``word_bpe_49k.json`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(_table(spark, base, "documents"), file.read())
