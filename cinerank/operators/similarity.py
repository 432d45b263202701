"""Lexical and latent-semantic similarity between catalog movies.

Lexical: unigram + bigram TF-IDF rows of unit length; cosine is a sum of weight
products over shared terms, computed from an inverted index inside the tasks, so that
pairs of movies are not shuffled. Frequent terms that can't bring a movie into a
seed's list are only looked up for movies that other terms have found.

Latent: a truncated SVD of the lexical matrix (LSA), rows projected on the top
right singular vectors and scaled to unit length; neighbors by dot product,
computed block against block with NumPy inside ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.stopwords import ENGLISH_STOP_WORDS
from cinerank.operators.postings import best_matches
from cinerank.operators.ranking import global_position, top_k_per_group
from cinerank.operators.term_space import Gramian, SpreadRows, WholeRows
from cinerank.session import materialize

NEIGHBORS = 299
NEIGHBOR_DECIMALS = 6
ROUNDING = 2e-6  # scores this close may be equal after rounding
SEED_PARTS = 24  # tasks, at least, that seeds are spread over
FIRST_POSTINGS = 2  # postings read first for each seed, as a multiple of the neighbors wanted

# Search for the leading singular directions.
SPARE_DIRECTIONS = 32
SETTLED = 1e-10  # residual relative to the largest value
MAX_FILTERS = 100
MAX_DEGREE = 10
MAX_GROWTH = 1e9


def lexical_document(title, genres):
    """Title without a final ``(YYYY)`` (only when nothing follows it), a space, spaced genres."""
    no_year = F.regexp_replace(title, r"\(\d{4}\)\z", "")
    spaced = F.regexp_replace(F.coalesce(genres, F.lit("Unknown")), r"\|", " ")
    return F.lower(F.concat(no_year, F.lit(" "), spaced))


def lexical_terms(movies: DataFrame, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """(movie_id, term) occurrences: tokens of 2+ word characters, stop words removed,
    plus each pair of adjacent remaining tokens."""
    stops = F.array(*[F.lit(w) for w in sorted(stop_words)]) if stop_words else F.array().cast("array<string>")
    toks = movies.select(
        "movie_id",
        F.filter(F.regexp_extract_all(lexical_document(F.col("title"), F.col("genres")),
                                      F.lit(r"[\p{L}\p{N}_]{2,}"), 0),
                 lambda t: ~F.array_contains(stops, t)).alias("toks"))
    pairs = F.zip_with(F.slice("toks", 1, F.greatest(F.size("toks") - 1, F.lit(0))),
                       F.slice("toks", 2, F.greatest(F.size("toks") - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    terms = F.when(F.size("toks") > 1, F.concat("toks", pairs)).otherwise(F.col("toks"))
    return toks.select("movie_id", F.explode(terms).alias("term"))


def lexical_tfidf(movies: DataFrame, min_df: int = 2,
                  stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Unit-length TF-IDF rows: ``idf = ln((1 + N) / (1 + df)) + 1``; terms in >= min_df documents."""
    occ = lexical_terms(movies, stop_words)
    tf = occ.groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = movies.agg(F.count(F.lit(1)).alias("n"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    idf = df.crossJoin(F.broadcast(n_docs)).select(
        "term", (F.log((F.col("n") + 1.0) / (F.col("df") + 1.0)) + 1.0).alias("idf"))
    raw = tf.join(idf, "term").select("movie_id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = raw.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    return raw.join(norms, "movie_id").select("movie_id", "term", (F.col("w") / F.col("norm")).alias("weight"))


def bounded_terms(weights: DataFrame, seeds: DataFrame, n: int, salt: int = SEED_PARTS) -> DataFrame:
    """(seed_id, term, w1, movies, skipped, reach, rest): which terms of each seed need their postings read.

    A term adds at most its weight in the seed times its largest weight anywhere.
    The rarest terms of a seed, read first, give ``reach``: a score that its n-th
    neighbor has at least. Its most frequent terms are ``skipped`` as long as all of
    them together (``rest``) can't lift a movie to that score.
    """
    terms = weights.groupBy("term").agg(F.count("movie_id").alias("movies"), F.max("weight").alias("most"))
    own = (weights.join(seeds.select(F.col("seed_id").alias("movie_id")), "movie_id", "left_semi").join(terms, "term")
           .select(F.col("movie_id").alias("seed_id"), "term", F.col("weight").alias("w1"), "movies",
                   (F.col("weight") * F.col("most")).alias("bound")))
    rare_first = Window.partitionBy("seed_id").orderBy("movies", "term")
    read = F.coalesce(F.sum("movies").over(rare_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = materialize(own.withColumn("first", read < FIRST_POSTINGS * n))
    rare = own.where("first").groupBy("seed_id").agg(F.collect_list(F.struct("term", "w1")).alias("e")).select(
        "seed_id", F.col("e.term").alias("terms"), F.col("e.w1").alias("weights"),
        F.transform("e", lambda _: F.lit(False)).alias("skipped"), F.lit(None).cast("double").alias("least"))
    sure = best_matches(rare, weights, n, NEIGHBOR_DECIMALS, parts=salt)
    reach = sure.where(F.col("rank") == n).select("seed_id", F.col("score").alias("reach"))
    frequent_first = Window.partitionBy("seed_id").orderBy(F.desc("movies"), F.desc("term"))
    skipped = F.coalesce(F.sum("bound").over(frequent_first) < F.col("reach") - ROUNDING, F.lit(False))
    rest = F.coalesce(F.sum(F.when(F.col("skipped"), F.col("bound"))).over(Window.partitionBy("seed_id")), F.lit(0.0))
    return (own.join(reach, "seed_id", "left").withColumn("skipped", skipped).withColumn("rest", rest)
            .select("seed_id", "term", "w1", "movies", "skipped", "reach", "rest"))


def lexical_neighbors(weights: DataFrame, movies: DataFrame, n: int = NEIGHBORS, salt: int = SEED_PARTS,
                      seeds: DataFrame | None = None) -> DataFrame:
    """Each movie's ``n`` nearest other movies by cosine of the lexical rows.

    Scores are rounded to 6 decimals before ranking; ties and the zero-score
    fillers go to the smaller movie_id. The seed is excluded by id, so a movie
    with identical text is a neighbor with score 1. With ``seeds`` (a
    ``movie_id`` column) only those movies' lists are computed.

    Exact, though a seed meets only movies that share one of its terms that
    ``bounded_terms`` does not skip. Skipped terms are then looked up for the
    movies that they can still lift into the list. Seeds are spread over at least
    ``salt`` tasks, so the postings of a hot term are not read by one task alone.
    """
    wanted = movies if seeds is None else movies.join(seeds.select("movie_id").distinct(), "movie_id", "left_semi")
    seeds = wanted.select(F.col("movie_id").alias("seed_id"))
    numbers = global_position(weights.select("term").distinct(), [F.col("term").asc()], "number")
    weights = materialize(weights.join(numbers, "term").select("movie_id", F.col("number").cast("int").alias("term"), "weight"))
    terms = (bounded_terms(weights, seeds, n, salt).groupBy("seed_id")
             .agg(F.collect_list(F.struct("term", "w1", "skipped")).alias("e"), F.min(F.col("reach") - F.col("rest") - ROUNDING).alias("least")))
    own = lambda name, kind: F.coalesce(F.col(f"e.{name}"), F.array().cast(f"array<{kind}>"))
    asked = materialize(seeds.join(terms, "seed_id", "left").select(
        "seed_id", own("term", "int").alias("terms"), own("w1", "double").alias("weights"), own("skipped", "boolean").alias("skipped"), "least"))
    # Enough movies with score 0 for any seed's list: the n + 1 smallest ids.
    fill = [r["movie_id"] for r in movies.select("movie_id").orderBy("movie_id").limit(n + 1).collect()]
    return best_matches(asked, weights, n, NEIGHBOR_DECIMALS, fill, salt).select("seed_id", "movie_id", "score", "rank")


def latent_dimension(vocabulary: int) -> int:
    """Number of LSA components asked for: 128 for a vocabulary above 128, else max(16, V - 1)."""
    return 128 if vocabulary > 128 else max(16, vocabulary - 1)


def term_rows(weights: DataFrame) -> tuple[DataFrame, int]:
    """The lexical matrix as sparse rows (movie_id, cols, ws) with numbered terms, and its number of terms."""
    terms = global_position(weights.select("term").distinct(), [F.col("term").asc()], "col")
    # One list of (col, weight) pairs, split into fields, keeps the pairs aligned.
    rows = (weights.join(terms, "term").groupBy("movie_id")
            .agg(F.collect_list(F.struct(F.col("col").cast("int").alias("col"), "weight")).alias("p"))
            .select("movie_id", F.col("p.col").alias("cols"), F.col("p.weight").alias("ws")))
    return materialize(rows), terms.count()


def gramian_times(rows: DataFrame, block: np.ndarray) -> np.ndarray:
    """``X^T X block`` for the sparse rows of X and a block that fits in memory."""
    space = SpreadRows(rows, len(block))
    product = Gramian(rows, space, block.shape[1]).times(space.build(lambda first, end: block[first:end]))
    return np.vstack([part for _, part in sorted(product.collect(), key=lambda x: x[0])])


def leading_directions(multiply: Callable, size: int, k: int, space: WholeRows | SpreadRows | None = None):
    """The top ``k`` eigenvectors of a positive semi-definite matrix known only by its products.

    A block of all wanted directions and as many spare ones is multiplied again and
    again. Chebyshev polynomials of the matrix damp everything below the block's
    smallest value, so the wanted directions stand out after few products; those
    that have settled leave the block. A block as wide as the matrix settles at once.
    Fewer than ``k`` directions come back when the matrix has a lower rank.

    ``space`` says how blocks are kept: as arrays (by default) or spread over the cluster.
    """
    space = space or WholeRows()
    width = block_width(size, k)
    block = space.start(size, width)
    settled, values = space.apply(lambda b: b[:, :0], block), np.zeros(0)

    def unsettled(block):
        if not len(values):
            return block
        shares = space.inner(settled, block)
        return space.apply(lambda s, b: b - s @ shares, settled, block)

    for _ in range(MAX_FILTERS):
        image = multiply(block)
        found, turn = np.linalg.eigh(space.inner(block, image))
        found, turn = found[::-1], turn[:, ::-1]
        block, image = space.apply(lambda b: b @ turn, block), space.apply(lambda i: i @ turn, image)
        largest = max([found[0], *values[:1]])
        error = space.apply(lambda b, i: i - b * found, block, image)
        exact = np.sqrt(np.diag(space.inner(error, error))) <= SETTLED * largest
        good = size if width == size else int(np.argmin(np.append(exact, False)))
        settled, values = space.apply(lambda s, b: np.hstack((s, b[:, :good])), settled, block), np.append(values, found[:good])
        if len(values) >= min(k, size):
            kept = np.flatnonzero(values[:k] > largest * size * np.finfo(float).eps)
            settled = space.apply(lambda s: s[:, kept], settled)
            space.hold(settled, cut=True)
            return settled
        block, image, found = space.apply(lambda b: b[:, good:], block), space.apply(lambda i: i[:, good:], image), found[good:]

        # The filter: values up to 2 * half stay small, larger ones grow with the degree.
        half = max(found[-1], largest * 1e-15) / 2
        growth = np.arccosh(max(found[0] / half - 1, 1 + 1e-9))
        degree = int(np.clip(np.log(MAX_GROWTH) / growth, 1, MAX_DEGREE))
        before, block = block, space.apply(lambda b, i: i / half - b, block, image)
        for _ in range(degree - 1):
            space.hold(settled, before, block)
            before, block = block, unsettled(space.apply(lambda p, b, o: 2 * (p / half - b) - o, multiply(block), block, before))
        for _ in range(2):
            block = space.orthonormal(unsettled(block))
        space.hold(settled, block, cut=True)
    raise RuntimeError(f"the leading {k} directions did not settle")


def block_width(size: int, k: int) -> int:
    """Columns of the block in which ``k`` directions are searched."""
    return min(size, 2 * k + SPARE_DIRECTIONS)


def lsa_vectors(weights: DataFrame, movies: DataFrame, k: int | None = None) -> DataFrame:
    """Unit-length LSA vectors per clean movie (zeros for movies without terms).

    The top right singular vectors (no centering) come from ``leading_directions``
    with one Spark pass per product. They stay spread over the cluster, so the driver's
    memory does not grow with the vocabulary. Each movie's row is then projected on
    them and scaled to unit length.
    """
    rows, size = term_rows(weights)
    if size == 0:
        return movies.select("movie_id", F.array().cast("array<double>").alias("latent"))
    k = min(k or latent_dimension(size), size)
    space = SpreadRows(rows, size)
    gramian = Gramian(rows, space, block_width(size, k))
    basis = leading_directions(gramian.times, size, k, space)
    rank = basis.first()[1].shape[1]
    projected = rows.sparkSession.createDataFrame(gramian.project(basis), "movie_id long, latent array<double>", verifySchema=False)
    return movies.select("movie_id").join(projected, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("latent"), F.array_repeat(F.lit(0.0), rank)).alias("latent"))


# ---- blocked dense top-k --------------------------------------------------------

def _block(df: DataFrame, id_col: str, vec_col: str, rows_per_block: int, n_rows: int, name: str) -> DataFrame:
    blocks = max(1, -(-n_rows // rows_per_block))
    return (df.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))
            .withColumn(f"{name}_block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
            .groupBy(f"{name}_block")
            .agg(F.collect_list(F.struct("id", "vec")).alias("p"))
            .select(f"{name}_block", F.col("p.id").alias(f"{name}_ids"), F.col("p.vec").alias(f"{name}_vecs")))


def _top_k_pairs(k: int, exclude_self: bool, decimals: int | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for q_ids, q_vecs, i_ids, i_vecs in zip(pdf["q_ids"], pdf["q_vecs"], pdf["i_ids"], pdf["i_vecs"]):
                qi = np.asarray(q_ids, dtype=np.int64)
                ii = np.asarray(i_ids, dtype=np.int64)
                if len(qi) == 0 or len(ii) == 0:
                    continue
                qm = np.vstack([np.asarray(v, dtype=np.float64) for v in q_vecs])
                im = np.vstack([np.asarray(v, dtype=np.float64) for v in i_vecs])
                scores = qm @ im.T
                if decimals is not None:
                    scores = np.round(scores, decimals)
                out_q, out_i, out_s = [], [], []
                for r in range(len(qi)):
                    s = scores[r]
                    ids = ii
                    if exclude_self:
                        mask = ids != qi[r]
                        s, ids = s[mask], ids[mask]
                    if len(ids) == 0:
                        continue
                    take = min(k, len(ids))
                    if take < len(ids):
                        # Everything scoring at least the take-th best score is a candidate;
                        # ties at the threshold are settled by id below.
                        thr = np.partition(s, len(s) - take)[len(s) - take]
                        sel = np.nonzero(s >= thr)[0]
                    else:
                        sel = np.arange(len(ids))
                    order = np.lexsort((ids[sel], -s[sel]))[:take]
                    chosen = sel[order]
                    out_q.append(np.full(len(chosen), qi[r]))
                    out_i.append(ids[chosen])
                    out_s.append(s[chosen])
                if out_q:
                    yield pd.DataFrame({"query_id": np.concatenate(out_q), "item_id": np.concatenate(out_i),
                                        "score": np.concatenate(out_s)})
    return run


def vector_blocks(df: DataFrame, id_col: str, vec: str, rows_per_block: int = 8192,
                  n_rows: int | None = None) -> DataFrame:
    """Cut (id, vector) rows into blocks of at most about ``rows_per_block`` rows.

    One row per block: ``block, ids, vecs``. Blocks are formed by hashing ids,
    so their sizes stay balanced whatever the id distribution.
    """
    n = df.count() if n_rows is None else n_rows
    return _block(df, id_col, vec, rows_per_block, n, "i")


def top_k_against_blocks(queries: DataFrame, item_blocks: DataFrame, k: int, id_col: str, vec: str,
                         query_id: str = "query_id", item_id: str = "item_id",
                         exclude_self: bool = False, decimals: int | None = None,
                         query_blocks: int = 8) -> DataFrame:
    """Exact top-``k`` items per query by dot product against pre-blocked items.

    Queries are hashed into ``query_blocks`` blocks; each (query block, item
    block) pair is one row, scored by one NumPy matrix product inside
    ``mapInPandas`` that keeps only the k best per query. The per-pair lists are
    merged by a per-query top-k window, ties going to the smaller item id.
    """
    qb = _block(queries, id_col, vec, 1, query_blocks, "q")
    n_item_blocks = max(1, item_blocks.count())
    # Spread block pairs over tasks by count, not bytes: each pair is a dense product.
    pairs = (qb.crossJoin(item_blocks).select("q_ids", "q_vecs", "i_ids", "i_vecs")
             .repartition(query_blocks * n_item_blocks))
    scored = pairs.mapInPandas(_top_k_pairs(k, exclude_self, decimals),
                               "query_id long, item_id long, score double")
    best = top_k_per_group(scored, ["query_id"], [F.col("score").desc(), F.col("item_id").asc()], k)
    return best.select(F.col("query_id").alias(query_id), F.col("item_id").alias(item_id), "score",
                       F.col("rank").cast("int"))


def blocked_top_k(queries: DataFrame, items: DataFrame, k: int, id_col: str, vec: str,
                  query_id: str = "query_id", item_id: str = "item_id",
                  exclude_self: bool = False, decimals: int | None = None,
                  query_rows_per_block: int = 512, item_rows_per_block: int = 8192) -> DataFrame:
    """Exact top-``k`` items per query by dot product, ties to the smaller item id.

    Both sides are cut into blocks of bounded size, so no task holds more than
    one query block and one item block, and the work spreads over all pairs.
    """
    n_q = queries.count()
    blocks = vector_blocks(items, id_col, vec, item_rows_per_block)
    q_blocks = max(1, -(-n_q // query_rows_per_block))
    return top_k_against_blocks(queries, blocks, k, id_col, vec, query_id, item_id, exclude_self, decimals,
                                q_blocks)


def semantic_neighbors(latent: DataFrame, n: int = NEIGHBORS, seeds: DataFrame | None = None) -> DataFrame:
    """Each movie's ``n`` nearest other movies by dot product of LSA vectors (rounded to 6 dp).

    With ``seeds`` (a ``movie_id`` column) only those movies' lists are computed;
    a seed's list does not depend on which other seeds are asked for.
    """
    v = latent.select("movie_id", "latent")
    q = v if seeds is None else v.join(seeds.select("movie_id").distinct(), "movie_id", "left_semi")
    out = blocked_top_k(q, v, n, "movie_id", "latent", query_id="seed_id", item_id="movie_id",
                        exclude_self=True, decimals=NEIGHBOR_DECIMALS)
    return out.select(F.col("seed_id"), "movie_id", "score", "rank")
