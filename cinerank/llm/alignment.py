"""Alignment of two tokenizers' tokens over the same texts, with counts of the token pairs that meet.

Both libraries report the span of each token, which gives the cuts wherever a
token ends between two characters. Tokens that hold only part of a character
(byte-level pieces, byte fallback) are placed by their own bytes. Both tokenizers
start anew at a word that follows one space, so texts are aligned word by word and
each distinct word only once per task.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer

from cinerank.llm.byte_level import WORD_START, token_bytes
from cinerank.session import materialize

BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
SPACE = "▁"
MEMO_WORDS = 300_000
WORDS_AT_ONCE = 20_000
WORDS_IN_LINE = 100
ROWS_AT_ONCE = 500
LARGE_GROUP = 4096
BLOCK_PAIRS = 2 ** 18
FIRST = 2 ** 32  # a pair of ids (a, b) is kept as a * FIRST + b

TOTALS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = ("doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")
SCORED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer file (A) and a sentencepiece model (B) that puts a space before each text."""

    a_file: str
    b_model: bytes

    def open(self) -> Aligner:
        """Both tokenizers ready for use, opened once in each process."""
        return opened(self)


@lru_cache(maxsize=1)
def opened(files: TokenizerPair) -> Aligner:
    return Aligner(files)


class Aligner:
    """Both tokenizers, opened in one task."""

    def __init__(self, files: TokenizerPair) -> None:
        self.a = Tokenizer.from_str(files.a_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=files.b_model)
        a_bytes = token_bytes(json.loads(files.a_file)["model"]["vocab"])
        self.a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace(SPACE, " ").encode() for p in pieces]
        self.a_sizes, self.b_sizes = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        # Each id as text before a comma, then before the mark that ends its side of a group.
        self.a_written, self.b_written = (np.array([f"{i}{mark}" for mark in marks for i in range(self.ids)], object)
                                          for marks in (",|", ",;"))

    def lines(self, words: list[str], most: int) -> tuple[list[str], list[Encoding], list]:
        """Words in lines of at most ``most``, each word after a space, with the tokens of A and pieces of B."""
        lines, room = [], 0
        for word in words:
            alone = word.strip() != word or SPACE in word  # white space would run on, and B takes its own sign for a space
            if room and not alone:
                lines[-1].append(word)
                room -= 1
            else:
                lines.append([word])
                room = 0 if alone else most - 1
        texts = [" ".join(line) for line in lines]
        pieces = self.b.encode(texts, return_type="proto", num_threads=1)
        spaced = [" " + t for t in texts]
        return spaced, self.a.encode_batch(spaced, add_special_tokens=False), [p.pieces for p in pieces]

    def align(self, words: list[str], in_line: int = WORDS_IN_LINE) -> AlignedWords:
        """Align words, each with a space put before it."""
        lines, a_found, b_found = self.lines(words, in_line)
        b_read = [[v for p in b for v in (p.id, p.end)] for b in b_found]  # one pass: reading pieces is slow
        a_ids, b_ids, b_spans = [a.ids for a in a_found], [b[::2] for b in b_read], [b[1::2] for b in b_read]
        raw = [line.encode() for line in lines]
        lost = [i for i, r in enumerate(raw) if b"".join(map(self.a_bytes.__getitem__, a_ids[i])) != r
                or b"".join(map(self.b_bytes.__getitem__, b_ids[i])) != r]
        kept = np.ones(len(words), bool)
        if lost and len(lines) < len(words):
            return self.align(words, 1)
        for i in lost:  # from here on as long as no word at all
            lines[i], raw[i], a_found[i], a_ids[i], b_ids[i], b_spans[i], kept[i] = "", b"", None, [], [], [], False
        # All lines stand in a row; bytes before each character turn A's character spans into bytes.
        codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        before = np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))))
        characters, places = np.cumsum([0, *map(len, lines)]), np.cumsum([0, *map(len, raw)])
        a_spans = np.array([end for a in a_found if a for _, end in a.offsets], np.int64)
        a_flat, b_flat, b_flat_spans = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a_ids, b_ids, b_spans))
        a_ends = refined(before[a_spans + np.repeat(characters[:-1], [*map(len, a_ids)])], self.a_sizes[a_flat])
        b_ends = refined(b_flat_spans + 1 + np.repeat(places[:-1], [*map(len, b_ids)]), self.b_sizes[b_flat])
        word_ends = before[np.cumsum(kept * (1 + np.fromiter(map(len, words), np.int64, len(words))))]

        cuts = b_ends[a_ends[np.searchsorted(a_ends, b_ends)] == b_ends] if len(a_ends) else b_ends
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = (np.bincount(g, minlength=len(cuts)) for g in (a_group, b_group))
        a_start, b_start = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        word = np.searchsorted(word_ends, cuts)

        parts = np.empty(len(a_flat) + len(b_flat), object)
        parts[np.arange(len(a_flat)) + b_start[a_group]] = self.a_written[
            a_flat + self.ids * (np.diff(a_group, append=len(cuts)) > 0)]
        parts[np.arange(len(b_flat)) + (a_start + n_a)[b_group]] = self.b_written[
            b_flat + self.ids * (np.diff(b_group, append=len(cuts)) > 0)]
        ends = np.cumsum(np.bincount(word, n_a + n_b, len(words)).astype(int)).tolist()
        parts = parts.tolist()
        written = ["".join(parts[s:e]) if k else None for s, e, k in zip([0, *ends], ends, kept.tolist(), strict=False)]

        # Links: all pairs of a group, or in a large group those of its distinct ids with how often they occur.
        small = n_a * n_b <= LARGE_GROUP
        times_a = np.where(small[a_group], n_b[a_group], 0)
        one = np.repeat(np.arange(len(a_flat)), times_a)
        other = np.arange(len(one)) - np.repeat(np.cumsum(times_a) - times_a, times_a) + b_start[a_group[one]]
        links = [(word[a_group[one]], a_flat[one] * FIRST + b_flat[other], np.ones(len(one), np.int64))]
        for g in np.flatnonzero(~small).tolist():
            a, a_times = np.unique(a_flat[a_start[g]:a_start[g] + n_a[g]], return_counts=True)
            b, b_times = np.unique(b_flat[b_start[g]:b_start[g] + n_b[g]], return_counts=True)
            links.append((np.full(len(a) * len(b), word[g]), np.add.outer(a * FIRST, b).ravel(), np.outer(a_times, b_times).ravel()))
        owner, pairs, times = map(np.concatenate, zip(*links, strict=True))
        if len(links) > 1:
            order = np.argsort(owner, kind="stable")
            owner, pairs, times = owner[order], pairs[order], times[order]
        totals = np.stack([np.bincount(word, counted, len(words)) for counted in (n_a, n_b, np.ones_like(word), n_a * n_b)], axis=1)
        return AlignedWords(written, totals.astype(np.int64), pairs, times, np.bincount(owner, minlength=len(words)))


def refined(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte at which each token ends: where its span says, or counted in bytes where tokens share a character."""
    counted = np.cumsum(sizes)
    return np.where(np.diff(spans, prepend=0) == sizes, spans, counted)


@dataclass
class AlignedWords:
    """Alignments of words: groups as text (None: bytes are lost), TOTALS, and links with how often each occurs."""

    written: list[str | None]
    totals: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    links: np.ndarray  # entries of pairs and times that belong to each word

    def __add__(self, more: AlignedWords) -> AlignedWords:
        return AlignedWords(self.written + more.written, *(np.concatenate((getattr(self, c), getattr(more, c)))
                                                           for c in ("totals", "pairs", "times", "links")))


class TextAligner:
    """Aligns texts within one task: words are numbered when met, and each distinct word is aligned once."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner = aligner
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.known = self.aligner.align([])

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple]:
        """Per text: the four totals, its groups as text, and its distinct links with how often each occurs."""
        if len(self.numbers) > MEMO_WORDS:
            self.forget()
        numbered = []
        for text in texts:
            words = WORD_START.split(text) if text else []
            numbered.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        new = islice(self.numbers, len(self.known.written), None)
        while words := list(islice(new, WORDS_AT_ONCE)):
            self.known += self.aligner.align(words)
        known = self.known
        starts = np.cumsum(known.links) - known.links
        for words in numbered:
            groups = list(map(known.written.__getitem__, words.tolist()))
            if not groups or None in groups:
                yield 0, 0, 0, 0, "", starts[:0], starts[:0]
                continue
            sizes = known.links[words]
            at = np.arange(sizes.sum()) + np.repeat(starts[words] - np.cumsum(sizes) + sizes, sizes)
            order = np.argsort(pairs := known.pairs[at], kind="stable")
            first = np.flatnonzero(np.diff(pairs := pairs[order], prepend=-1))
            yield (*known.totals[words].sum(0).tolist(), "".join(groups)[:-1], pairs[first],
                   np.add.reduceat(known.times[at][order], first))


def aligned_texts(docs: DataFrame, files: TokenizerPair) -> DataFrame:
    """(ALIGNED) for every row of ``docs``: totals, a digest of the groups, and distinct links with their number.

    Rows with at most BLOCK_PAIRS distinct links together, or one longer row, form a ``block``.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = TextAligner(files.open())
        block, held = TaskContext.get().partitionId() * FIRST, 0
        for batch in (b[i:i + ROWS_AT_ONCE] for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            rows = []
            for doc_id, found in zip(batch["doc_id"], words.align(batch["text"]), strict=True):
                *totals, groups, pairs, times = found
                if held and held + len(pairs) > BLOCK_PAIRS:
                    block, held = block + 1, 0
                held += len(pairs)
                digest = sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((None if pd.isna(doc_id) else int(doc_id), block, *totals, digest, pairs, times))
            yield pd.DataFrame(rows, columns=["doc_id", "block", *TOTALS, "groups_sha256", "pairs", "times"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(align, ALIGNED)


def link_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(block, pair) of the links in each block, and (pair, documents, best) over all texts.

    ``documents`` counts the rows that hold the pair linked; ``best`` tells whether no
    other partner of its A token is linked in more.
    """
    in_block = materialize(aligned.select("block", F.explode("pairs").alias("pair"))
                           .groupBy("block", "pair").agg(F.count("pair").alias("documents")))
    totals = materialize(in_block.groupBy("pair").agg(F.sum("documents").alias("documents"))
                         .withColumn("a", F.shiftright("pair", 32)))
    most = totals.groupBy("a").agg(F.max("documents").alias("most"))
    # One row per token of A: never more than its vocabulary.
    known = totals.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    return in_block.select("block", "pair"), known


def align_tokenizers(docs: DataFrame, files: TokenizerPair) -> DataFrame:
    """(SCORED) for every row of ``docs``: how the tokens of A and B over ' ' + text correspond.

    Common ends of A and B tokens cut a text into groups; every A token of a group
    is linked to every B token of it. ``n_best`` counts links to the partner that
    most documents link to that A token, ties included; ``count_sum`` adds up the
    number of documents over all links. Null and empty texts, and texts whose bytes
    one of the tokenizers changes, have no tokens: zeros and an empty digest.
    Repeated rows count as documents of their own; other columns are ignored.
    """
    aligned = materialize(aligned_texts(docs, files))
    in_block, known = link_counts(aligned)
    lookup = in_block.join(known, "pair").withColumnRenamed("block", "of_block")

    def score(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("pair")
        pair, documents, best = (counts[c].to_numpy() for c in ("pair", "documents", "best"))
        n_best, count_sum = [], []
        for pairs, times in zip(rows["pairs"], rows["times"], strict=True):
            at = np.searchsorted(pair, pairs)
            n_best.append(int(times[best[at]].sum()) if len(at) else 0)
            count_sum.append(int((times * documents[at]).sum()) if len(at) else 0)
        return rows.assign(n_best=n_best, count_sum=count_sum)[[c.split()[0] for c in SCORED.split(", ")]]

    return aligned.groupBy("block").cogroup(lookup.groupBy("of_block")).applyInPandas(score, SCORED)
