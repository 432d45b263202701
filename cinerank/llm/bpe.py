"""Byte-level BPE by replaying merges over a whole vocabulary of words at once.

The distinct words of a batch of documents form one small corpus. An index from
the rank of each mergeable pair to the positions where it stands is worked off in
rank order; a merge only touches the pairs beside it. Documents then look up
their words. The result equals merging each word on its own, lowest rank first.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How text is cut into words before merging; merges never cross words.
SPLIT = regex.compile(
    r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
WORDS_AT_ONCE = 200_000
NO_PAIR = 2 ** 31 - 1
MEMO_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank (which is also the id) from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def leftmost_apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs, as in a run of one repeated token, those that merging from the left takes."""
    taken, blocked = [], -1
    for at, then in zip(places.tolist(), after[places].tolist(), strict=True):
        if at != blocked:
            taken.append(at)
            blocked = then
    return np.array(taken, np.int32)


class ByteBPE:
    """Encoder and decoder for one table of ranks, usable on text columns of any size.

    The ranks must come from BPE training: every token longer than a byte joins two
    tokens of lower rank, so a merge never makes a pair of lower rank possible.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.size = max(self.tokens, default=0) + 2  # ids, and one more for the gaps between words
        pairs = {ranks[t[:k]] * self.size + ranks[t[k:]]: i
                 for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pair = np.array(sorted(pairs) or [-1], np.int64)
        self.merged = np.array([pairs.get(p, NO_PAIR) for p in self.pair.tolist()], np.int32)
        self.byte_ids = np.array([ranks.get(bytes([b]), self.size - 1) for b in range(256)], np.int32)

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining each two neighbouring tokens, NO_PAIR where they can't be joined."""
        wanted = left * np.int64(self.size) + right
        at = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
        return np.where(self.pair[at] == wanted, self.merged[at], np.int32(NO_PAIR))

    def replay_merges(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as the bytes of 32-bit integers."""
        gap = self.size - 1
        starts = np.cumsum([1, *(len(w) + 1 for w in words)])
        ids = np.full(starts[-1] + 1, gap, np.int32)
        inside = np.ones(len(ids), bool)
        inside[starts - 1] = inside[-1] = False
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        rank = np.append(self._merge_ranks(ids[:-1], ids[1:]), np.int32(NO_PAIR))  # of the pair that starts here
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(places: np.ndarray) -> None:
            """Enter the pairs that start at these places into the index."""
            places = places[rank[places] != NO_PAIR]
            if not len(places):
                return
            places = places[np.argsort(rank[places], kind="stable")]
            found = rank[places]
            cuts = np.flatnonzero(np.diff(found, prepend=-1)).tolist()
            for lo, hi, key in zip(cuts, [*cuts[1:], len(found)], found[cuts].tolist(), strict=True):
                if key not in index:
                    index[key] = []
                    heapq.heappush(waiting, key)
                index[key].append(places[lo:hi])

        add(np.arange(len(ids), dtype=np.int32))
        while waiting:
            now = heapq.heappop(waiting)
            places = np.concatenate(index.pop(now))
            places = places[rank[places] == now]  # a neighbour may have been merged before
            if len(places) > 1:
                places = np.unique(places)
                if (after[places[:-1]] == places[1:]).any():
                    places = leftmost_apart(places, after)
            middle = after[places]
            right = after[middle]
            ids[places], ids[middle], rank[middle] = now, -1, NO_PAIR
            after[places], before[right] = right, places
            left = before[places]
            rank[places] = self._merge_ranks(ids[places], ids[right])
            rank[left] = self._merge_ranks(ids[left], ids[places])
            add(np.concatenate((left, places)))
        kept = np.concatenate(([0], np.cumsum(ids != -1)))
        flat = ids[ids != -1].tobytes()
        return [flat[4 * a:4 * b] for a, b in zip(kept[starts[:-1]].tolist(), (kept[starts[1:] - 1]).tolist(), strict=True)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def encode_column(self, text: Column) -> Column:
        """Token ids of a text column as ``array<int>``; null and empty texts have none."""
        model = self

        @F.pandas_udf("array<int>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            memo = WordMemo(model)
            for texts in batches:
                yield pd.Series(list(memo.encode(texts)), dtype=object)

        return encode(text)

    def decode_column(self, ids: Column) -> Column:
        """Bytes of a column of token ids; a null list gives null."""
        tokens = self.tokens

        @F.pandas_udf("binary")
        def decode(lists: pd.Series) -> pd.Series:
            return lists.map(lambda ids: None if ids is None else b"".join(map(tokens.__getitem__, ids.tolist())))

        return decode(ids)

    def count_column(self, text: Column) -> Column:
        """Number of tokens of a text column; null and empty texts have none."""
        model = self

        @F.pandas_udf("long")
        def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            memo = WordMemo(model)
            for texts in batches:
                yield pd.Series(list(memo.count(texts)), dtype="int64")

        return tokens(text)

    def digest_column(self, text: Column) -> Column:
        """Struct of token count, SHA-256 of the ids joined by commas, and SHA-256 of the decoded bytes.

        The ids stay in the task that makes them, one text at a time.
        """
        model = self
        digest = "n_tokens long, ids_sha256 string, decoded_sha256 string"

        @F.pandas_udf(digest)
        def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            memo = WordMemo(model)
            names = {i: str(i) for i in model.tokens}
            for texts in batches:
                yield pd.DataFrame(
                    [(len(ids), sha256(",".join(map(names.__getitem__, ids.tolist())).encode()).hexdigest(),
                      sha256(model.decode(ids)).hexdigest()) for ids in memo.encode(texts)],
                    columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return digests(text)


class WordMemo:
    """Words met so far, numbered, with their token ids; texts are kept as word numbers, not as strings."""

    def __init__(self, model: ByteBPE) -> None:
        self.model = model
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids: list[bytes] = []

    def learn(self) -> None:
        """Find the ids of words numbered since the last call; a word that is a token itself is that token."""
        new = [w.encode("utf-8", "replace") for w in islice(self.numbers, len(self.ids), None)]
        ranks = self.model.ranks
        rest = [w for w in new if w not in ranks]
        merged = chain.from_iterable(self.model.replay_merges(rest[i:i + WORDS_AT_ONCE])
                                     for i in range(0, len(rest), WORDS_AT_ONCE))
        self.ids += [np.int32(ranks[w]).tobytes() if w in ranks else next(merged) for w in new]

    def read(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Each text as word numbers, after learning all its words."""
        if len(self.ids) > MEMO_WORDS:
            self.numbers, self.ids = defaultdict(count().__next__), []
        numbered = []
        for text in texts:
            words = SPLIT.findall(text or "")
            numbered.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.learn()
        return numbered

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, in turn."""
        for words in self.read(texts):
            yield np.frombuffer(b"".join(map(self.ids.__getitem__, words.tolist())), np.int32)

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Number of tokens of each text, in turn."""
        numbered = self.read(texts)
        sizes = np.fromiter(map(len, self.ids), np.int64, len(self.ids)) // 4
        for words in numbered:
            yield int(sizes[words].sum())
