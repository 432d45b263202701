"""Byte-level BPE by speculation: propose tokens greedily, verify all pairs at once, merge only what fails.

A word is cut by longest match from the left. That is the result of merging if no
merge would ever have joined two neighbouring tokens while both were being built.
Whether one would is a property of the two tokens alone, so it is checked for all
distinct pairs of a batch in one pass over arrays. Only words with a failing pair
are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import count, islice

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm.byte_level import slices, token_bytes

# The split of byte-level tokenizers: merges never cross these words. Alternatives stand with the commonest first.
SPLIT = regex.compile(
    r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NEVER = 2 ** 31 - 1
GAP = "Ā"  # stands between words; bytes are the characters below it
SHORT = 64
SLICE = 2 ** 20
WORDS_AT_ONCE = 100_000
MEMO_WORDS = 500_000


class SpeculativeBPE:
    """Encoder and decoder for the text of one byte-level BPE tokenizer file, without special tokens around a text.

    The file's merges must come from training: each makes a new token from two
    earlier ones. Added tokens that stand in a text become their own ids, as the
    tokenizers library has it.
    """

    def __init__(self, file_text: str) -> None:
        self.file_text = file_text
        spec = json.loads(file_text)
        vocabulary = spec["model"]["vocab"]
        self.tokens = token_bytes(vocabulary)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.size = max(self.tokens) + 1
        self.byte_ids = {b[0]: i for i, b in self.tokens.items() if len(b) == 1}
        self.names = self.tokens | {i: content.encode() for content, i in self.added.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        left, right = (np.array([vocabulary[p[side]] for p in pairs], np.int64) for side in (0, 1))
        if len(np.unique(made)) != len(made):
            raise ValueError("each merge must make a token of its own")
        # By token: when it is made (-1: a byte) and from what.
        self.rank, self.left, self.right = np.full(self.size, -1), np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.made = made.tolist()
        self.merges = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        # Tokens that merging makes from their own bytes; a few may be overtaken by other merges.
        whole = self.first_crossing(left, right) == np.arange(len(made))
        reached = np.ones(self.size, bool)
        for token, a, b, direct in zip(self.made, left.tolist(), right.tolist(), whole.tolist(), strict=True):
            reached[token] = direct and reached[a] and reached[b]
        self.proposable = [i for i in self.tokens if reached[i] and (self.rank[i] >= 0 or len(self.tokens[i]) == 1)]

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two tokens, NEVER without one."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NEVER)

    def first_crossing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the first merge across the border of each two tokens while both are built, NEVER without one.

        Goes back in time: the later made of the two tokens beside the border is
        taken apart again, until both are bytes. Equal merges go from left to right.
        """
        found = np.full(len(left), NEVER)
        rows = np.arange(len(left))
        left_until = right_until = np.full(len(left), NEVER)
        while len(rows):
            crossing = self.merge_ranks(left, right)
            now = (crossing < left_until) & (crossing <= right_until) & (crossing != NEVER)
            found[rows[now]] = crossing[now]
            left_made, right_made = self.rank[left], self.rank[right]
            undo_left = left_made > right_made
            left_until = np.where(undo_left, left_made, left_until)
            right_until = np.where(undo_left, right_until, right_made)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            more = (left_made >= 0) | (right_made >= 0)
            rows, left, right, left_until, right_until = (x[more] for x in (rows, left, right, left_until, right_until))
        return found

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word by merging step by step: the lowest rank first, then the leftmost."""
        ids = list(map(self.byte_ids.__getitem__, word))
        return self.merge_short(ids) if len(ids) <= SHORT else self.merge_long(ids)

    def merge_short(self, ids: list[int]) -> list[int]:
        """Looks through all pairs for each merge."""
        size, rank_of = self.size, self.merges.get
        ranks = [rank_of(a * size + b, NEVER) for a, b in zip(ids, ids[1:], strict=False)]
        while ranks and (rank := min(ranks)) != NEVER:
            i = ranks.index(rank)
            ids[i] = self.made[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(ids[i - 1] * size + ids[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank_of(ids[i] * size + ids[i + 1], NEVER)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """Keeps the pairs in a heap, so that the time grows little faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        size, rank_of = self.size, self.merges.get
        waiting = [(r, i) for i in range(len(ids) - 1) if (r := rank_of(ids[i] * size + ids[i + 1])) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if ids[i] < 0 or j == len(ids) or rank_of(ids[i] * size + ids[j]) != rank:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = self.made[rank], -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
                if (r := rank_of(ids[i] * size + ids[after[j]])) is not None:
                    heapq.heappush(waiting, (r, i))
            if before[i] >= 0 and (r := rank_of(ids[before[i]] * size + ids[i])) is not None:
                heapq.heappush(waiting, (r, before[i]))
        return [i for i in ids if i >= 0]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.names.__getitem__, ids)).decode("utf-8", "replace")

    def encode_column(self, text: Column) -> Column:
        """Token ids of a text column as ``array<int>``; null and empty texts have none."""
        model = self

        @F.pandas_udf("array<int>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = TextEncoder(model)
            for texts in batches:
                yield pd.Series(list(encoder.encode(texts)), dtype=object)

        return encode(text)

    def decode_column(self, ids: Column) -> Column:
        """Text of a column of token ids; a null list gives null."""
        model = self

        @F.pandas_udf("string")
        def decode(lists: pd.Series) -> pd.Series:
            return lists.map(lambda ids: None if ids is None else model.decode(ids.tolist()))

        return decode(ids)

    def digest_column(self, text: Column) -> Column:
        """Struct of token count, SHA-256 of the ids joined by commas, and SHA-256 of the decoded text.

        The ids stay in the task that makes them, one text at a time.
        """
        model = self

        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoder = TextEncoder(model)
            names = {i: str(i) for i in model.names}
            for texts in batches:
                rows = []
                for ids in encoder.encode(texts):
                    ids = ids.tolist()
                    rows.append((len(ids), sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                                 sha256(model.decode(ids).encode()).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return digests(text)


class TextEncoder:
    """Encodes texts within one task: words are numbered when met, and each distinct word is encoded once."""

    def __init__(self, model: SpeculativeBPE) -> None:
        self.model = model
        self.matcher = ahocorasick.Automaton()
        for i in model.proposable:
            self.matcher.add_word(model.tokens[i].decode("latin-1"), i)
        self.matcher.make_automaton()
        self.splitter: Tokenizer | None = None
        self.assigned: set[str] = set()  # characters met so far that Python's Unicode tables know
        self.merged = 0  # words that had to be merged step by step
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids = [np.int32(i).tobytes() for content, i in self.model.added.items() if self.numbers[content] >= 0]

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text in their order, in lists of bounded size where the text can be cut."""
        if not self.assigned.issuperset(text):
            self.assigned.update(c for c in set(text) if unicodedata.category(c) != "Cn")
        if not self.assigned.issuperset(text):  # too new to be a letter everywhere: ask the library's own splitter
            self.splitter = self.splitter or Tokenizer.from_str(self.model.file_text)
            yield [text[a:b] for _, (a, b) in self.splitter.pre_tokenizer.pre_tokenize_str(text)]
        else:
            yield from map(SPLIT.findall, slices(text, SLICE))

    def number(self, text: str) -> np.ndarray:
        """The numbers of a text's words and added tokens."""
        parts: list[np.ndarray] = []
        start = 0
        found = self.model.special.finditer(text) if self.model.special else ()
        for special in [*((m.start(), m.end()) for m in found), (len(text), len(text))]:
            for words in self.words(text[start:special[0]]):
                parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            if special[0] < special[1]:
                parts.append(np.array([self.numbers[text[special[0]:special[1]]]], np.int32))
            start = special[1]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by longest match from the left, and the number of tokens in each word."""
        joined = GAP.join(w.decode("latin-1") for w in words)
        found = np.array(list(self.matcher.iter_long(joined)), np.int64).reshape(-1, 2)
        ends = np.cumsum([len(w) + 1 for w in words])
        owner = np.searchsorted(ends, found[:, 0], side="right")
        return found[:, 1], np.bincount(owner, minlength=len(words))

    def learn(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word, as the bytes of 32-bit integers."""
        tokens, lengths = self.propose(words)
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = owner[1:] == owner[:-1]
        pairs, at = np.unique(tokens[:-1][inside] * self.model.size + tokens[1:][inside], return_inverse=True)
        joined = self.model.first_crossing(pairs // self.model.size, pairs % self.model.size) != NEVER
        failing = np.zeros(len(words), bool)
        failing[owner[1:][inside][joined[at]]] = True
        self.merged += int(failing.sum())
        flat, cuts = tokens.astype(np.int32).tobytes(), np.concatenate(([0], np.cumsum(lengths))).tolist()
        for n, fails in enumerate(failing.tolist()):
            yield np.array(self.model.merge(words[n]), np.int32).tobytes() if fails else flat[4 * cuts[n]:4 * cuts[n + 1]]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, in turn."""
        if len(self.ids) > MEMO_WORDS:
            self.forget()
        numbered = [self.number(text or "") for text in texts]
        new = islice(self.numbers, len(self.ids), None)
        while words := [w.encode("utf-8", "replace") for w in islice(new, WORDS_AT_ONCE)]:
            self.ids += self.learn(words)
        for words in numbered:
            yield np.frombuffer(b"".join(map(self.ids.__getitem__, words.tolist())), np.int32)
