"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within ``max_bits`` differ in at most that many of their eight
bytes. Masking every choice of ``max_bits`` bytes therefore puts each such pair
into a common group, and a group holds only the values the masked bytes can
take, however large the corpus is. Inside a group, a table of distances to fixed
reference fingerprints discards pairs: by the triangle inequality, no coordinate
of two near fingerprints differs by more than their distance. Survivors are
verified bit by bit, and each group returns a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.components import components
from cinerank.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
REFERENCES = 12
SHINGLES_AT_ONCE = 2 ** 16
ROWS_AT_ONCE = 2 ** 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a whole text over word shingles, repeats included.

    Words are runs of bytes without ASCII white space, A-Z lower-cased. A shorter
    text is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    spans = zip((ends - lengths)[:n].tolist(), ends[k - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in spans), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[i:i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def reference_fingerprints() -> np.ndarray:
    """Fixed reference fingerprints, hashed from their numbers."""
    return np.array([xxhash.xxh64_intdigest(bytes([i]), HASH_SEED) for i in range(REFERENCES)], np.uint64)


def spanning_links(group: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Row pairs that connect all rows of equal group lying within ``max_bits`` of each other.

    Rows are sorted by group and distance to the first reference, so partners are
    at most a short walk apart; the other references discard most pairs on the way.
    """
    bits = bits.view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ reference_fingerprints()).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    group, bits, table = group[order], bits[order], table[order]
    parent = list(range(len(bits)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    left = np.arange(len(bits) - 1)
    step = 1
    while len(left):
        right = left + step
        left, right = left[right < len(bits)], right[right < len(bits)]
        near = (group[left] == group[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        a, b = left, right
        for column in range(1, REFERENCES):
            keep = np.abs(table[a, column] - table[b, column]) <= max_bits
            a, b = a[keep], b[keep]
        near = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
        for i, j in zip(a[near].tolist(), b[near].tolist(), strict=True):
            x, y = root(i), root(j)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((i, j))
        step += 1
    return order[np.array(links, np.int64).reshape(-1, 2)]


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def grouped_texts(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, bits, first) for every row with a doc_id; ``first`` is the smallest (doc_id, text_hash) of its group."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = materialize(docs.where("doc_id IS NOT NULL").select("doc_id", _text_hash(), simhash("text").alias("bits")))
    nodes = materialize(prints.groupBy("bits").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")))

    masks = [sum(0xFF << 8 * byte for byte in free) for free in combinations(range(8), max_bits)]
    signed = [~m if m < 2 ** 63 else 2 ** 64 - 1 - m for m in masks]
    keys = F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "rest")
    groups = (nodes.select("bits", keys).groupBy("mask", "rest").agg(F.collect_list("bits").alias("bits"))
              .where(F.size("bits") > 1).select("bits"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["bits"].map(len).to_numpy()
            part = np.cumsum(sizes) // ROWS_AT_ONCE
            for p in np.unique(part):
                rows = batch[part == p]
                bits = np.concatenate(rows["bits"].to_numpy())
                pairs = spanning_links(np.repeat(np.arange(len(rows)), sizes[part == p]), bits, max_bits)
                yield pd.DataFrame({"a": bits[pairs[:, 0]], "b": bits[pairs[:, 1]]})

    linked = components(groups.mapInPandas(link, "a long, b long"))
    # Fingerprints that link to others share the first text of all of them; the rest keep their own.
    members = materialize(nodes.join(linked.withColumnRenamed("node", "bits"), "bits"))
    firsts = members.groupBy("component").agg(F.min("first").alias("first_of_all"))
    shared = members.join(firsts, "component").select("bits", "first_of_all")
    named = nodes.join(shared, "bits", "left").select("bits", F.coalesce("first_of_all", "first").alias("first"))
    return prints.join(named, "bits").select("doc_id", "bits", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` that has a doc_id.

    component_id is the smallest doc_id reachable over fingerprints that differ in
    at most ``max_bits`` bits. Texts without words share fingerprint 0 and link
    like any other. Rows without doc_id take no part; repeated rows are repeated.
    Different texts under one doc_id are linked each by its own fingerprint.
    """
    return grouped_texts(docs, shingle_words, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps one text, that of its smallest doc_id.

    All columns are kept. Different texts under one doc_id stay unless they are near
    to each other or to others. Rows without doc_id can't be compared and all stay.
    """
    kept = (grouped_texts(docs, shingle_words, max_bits).select("first.*").distinct()
            .select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")))
    marked = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _text_hash())
    return (marked.join(kept, (F.col("doc_id") == F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
            .dropDuplicates(["doc_id", "text_hash"]).unionByName(marked.where("doc_id IS NULL")).select("row.*"))
