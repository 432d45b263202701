"""Jobs over a folder of text, page and vector tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (alignment, bpe, divergence, exact_search, licenses, nearest, packing, quality, sharding, simhash,
                          speculative_bpe, toxicity, urls)
from cinerank.llm.labels import held_out

SHARDS = 24
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, from its significant toxic passages."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels"))
    return _scored(docs, model.score(F.col("text")), toxicity.FLAGGED)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is worth keeping, from statistics of its text."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    return _scored(docs, model.score(F.col("text")), quality.ACCEPT)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Training sequences of mixed lengths that hold the tokens of every document."""
    return pack_tokens(_table(spark, tables_dir, "documents"), ranks_path)


def pack_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``packing.pack_sequences`` with the token counts of a byte-level encoder; ``ranks_path`` as in ``encoded_documents``."""
    return packing.pack_sequences(docs, _byte_bpe(ranks_path).count_column(F.col("text")))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document after a reproducible global shuffle into SHARDS equal shards."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(sizes, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector, by cosine."""
    return nearest.nearest_neighbors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def _byte_bpe(ranks_path: str | None) -> bpe.ByteBPE:
    return bpe.ByteBPE(bpe.read_ranks(_tokenizer_file(ranks_path, "byte_bpe_multi_50k.tiktoken")))


def encoded_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of each document after encoding and decoding it.

    ``ranks_path`` names a rank file; it defaults to one in the folder TOKENIZER_DIR.
    """
    model = _byte_bpe(ranks_path)
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", model.digest_column(F.col("text")).alias("digest")).select("doc_id", "digest.*")


def best_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector, exactly."""
    return exact_search.top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or else by its likeness to ruled addresses."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with the licence family each one names."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def _tokenizer_file(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def speculatively_encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count and digests of each document, encoded by greedy proposals that are verified, and decoded again.

    ``tokenizer_path`` names a byte-level tokenizer file; it defaults to one in the folder TOKENIZER_DIR.
    """
    with open(_tokenizer_file(tokenizer_path, "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = speculative_bpe.SpeculativeBPE(file.read())
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", model.digest_column(F.col("text")).alias("digest")).select("doc_id", "digest.*")


def aligned_tokenizers(spark: SparkSession, tables_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, weighed by how many documents link them.

    ``a_path`` names a byte-level tokenizer file, ``b_path`` a sentencepiece model; both default to files in TOKENIZER_DIR.
    """
    with (open(_tokenizer_file(a_path, "byte_bpe_50k.json"), encoding="utf-8") as a,
          open(_tokenizer_file(b_path, "piece_bpe_32k.model"), "rb") as b):
        files = alignment.TokenizerPair(a.read(), b.read())
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"), files)


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source stray from those of its language and of every other source in it."""
    return divergence.source_divergences(_table(spark, tables_dir, "documents"))
