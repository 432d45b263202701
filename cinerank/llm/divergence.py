"""How the sources of a corpus differ in their words, language by language.

Each task folds whole documents into stripes: term -> per source, how many
documents hold the term and how often it occurs. Full tables of stripes are handed
on and started anew; Spark merges them by term. A merged stripe holds all that is
known of its term, so it yields the term's share of every divergence by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 10 ** 9
STRIPE_CELLS = 500_000
MATRIX_CELLS = 2 ** 20
TERMS_AT_ONCE = 10_000

# Bytes of terms: ASCII letters, lower-cased, and all bytes of other characters. The rest parts them.
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b > 0x7F or 0x61 <= b <= 0x7A else 0x20 for b in range(256))

CELLS = "lang string, term string, source string, documents long, times long"
DIVERGENCES = "lang string, source string, part string, item string, value long"


def terms(text: str) -> list[bytes]:
    """Terms of a text in UTF-8: runs of letters and characters beyond ASCII; only A-Z are lower-cased."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


def stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """CELLS of the stripes of one task. A group without any term gets one empty cell."""
    tables: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def spilled() -> Iterator[pd.DataFrame]:
        for (lang, source), (documents, times) in tables.items():
            yield pd.DataFrame({"lang": lang, "term": [t.decode() for t in documents], "source": source,
                                "documents": list(documents.values()), "times": list(map(times.__getitem__, documents))})
        tables.clear()

    held = 0
    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"], batch["source"], strict=True):
            if (lang, source) not in tables:
                tables[lang, source] = Counter({b"": 0}), Counter()
            documents, times = tables[lang, source]
            found = Counter(terms(text))
            held -= len(documents)
            documents.update(found.keys())
            times.update(found)
            held += len(documents)
            if held > STRIPE_CELLS:
                yield from spilled()
                held = 0
    yield from spilled()


def merged_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, documents, cells): ``cells`` lists the sources that use the term, with ``times``.

    The empty term of each language lists all its sources. Null values count as ''.
    """
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))
    # Tasks have combined their rows, so one exchange by term serves both sums.
    return (docs.select(text, lang, source).mapInPandas(stripes, CELLS).repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("times").alias("times"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                         F.collect_list(F.struct("source", "times")).alias("cells")))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total), exactly: long division by steps of 1000 keeps all numbers within 64 bits."""
    share, rest = np.zeros_like(count), count
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return 1 + share


def divergences(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """DIVERGENCES of some terms of one language, from all their cells and all sources with their sizes."""
    if sources.empty:
        return pd.DataFrame({c.split()[0]: [] for c in DIVERGENCES.split(", ")})
    sources = sources.sort_values("source", ignore_index=True)
    names, lang = sources["source"].to_numpy(object), sources["of_lang"].iloc[0]
    n, size, kept = len(names), sources["words"].to_numpy(), int(sources["terms"].iloc[0])
    row, term = pd.factorize(cells["term"])
    column = pd.Index(names).get_indexer(cells["source"])
    between = np.zeros((n, n), np.int64)
    chosen = []
    step = max(1, MATRIX_CELLS // n)
    order = np.argsort(row, kind="stable")
    row, column, times = row[order], column[order], cells["times"].to_numpy()[order]
    for first in range(0, len(term), step):
        here = slice(*np.searchsorted(row, (first, first + step)))
        at = row[here] - first, column[here]
        count = np.zeros((min(step, len(term) - first), n), np.int64)
        count[at] = times[here]
        share = shares(count + 1, size + kept)
        for other in range(n):
            base = share[:, other:other + 1]
            between[:, other] += ((share - base) ** 2 // base).sum(0)
        overall = shares(count.sum(1) + 1, size.sum() + kept)[at[0]]
        own = share[at]
        more = own > overall
        chosen.append(pd.DataFrame({"source": names[at[1]], "item": term.to_numpy(object)[row[here]],
                                    "value": (own - overall) ** 2 // overall})[more])
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    pairs = pd.DataFrame({"source": names[one], "part": "pair", "item": names[other], "value": between[one, other]})
    return pd.concat([pairs, *(c.assign(part="term") for c in chosen)]).assign(lang=lang)[
        [c.split()[0] for c in DIVERGENCES.split(", ")]]


def source_divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source's words stray from those of others.

    A share is 1 + floor(SCALE * (count + 1) / (all words + terms)), counted over the
    terms that at least ``min_documents`` documents of the language hold. The
    divergence of share p from q is floor((p - q) squared / q). Part ``pair`` sums
    it over all terms against each other source of the language (0 without terms).
    Part ``term`` gives it for single terms that the source uses more than its
    language does, the ``top_terms`` highest. Ranks order by value, then item.

    Null text, lang and source count as empty; repeated rows count each time; other
    columns are ignored. Without rows there is no result.
    """
    stored = materialize(merged_stripes(docs))
    kept = stored.where((F.col("term") != "") & (F.col("documents") >= min_documents))
    cells = kept.select("lang", "term", F.explode("cells").alias("cell")).select("lang", "term", "cell.*")
    sizes = cells.groupBy("lang", "source").agg(F.sum("times").alias("words"))
    counts = kept.groupBy("lang").agg(F.count("term").alias("terms"))
    sources = (stored.where("term = ''").select("lang", F.explode("cells.source").alias("source"))
               .join(sizes, ["lang", "source"], "left").join(counts, "lang", "left").fillna(0, ["words", "terms"]))

    parts = -(-kept.count() // TERMS_AT_ONCE) or 1
    dealt = cells.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
    everywhere = sources.withColumn("part", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, parts - 1)))))
    everywhere = everywhere.withColumnsRenamed({"lang": "of_lang", "part": "of_part"})
    found = materialize(dealt.groupBy("lang", "part").cogroup(everywhere.groupBy("of_lang", "of_part"))
                        .applyInPandas(divergences, DIVERGENCES))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = (found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .select("*", rank))
    single = found.where("part = 'term'").select("*", rank).where(F.col("rank") <= top_terms)
    return pairs.unionByName(single)
