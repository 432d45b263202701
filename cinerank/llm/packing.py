"""Packing documents into training sequences of several permitted lengths.

Documents are dealt into groups of bounded size; each group is packed on its own
by best fit in falling order of length. When no open sequence has room, every
permitted length is tried against what is left to place, and the one with the
least cost per token placed is opened. At the end each sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
SEQUENCE_COST = 32
# Sequence length at which attention costs as much as the rest of the model.
ATTENTION_LENGTH = 24_576
GROUP_ROWS = 10_000


def word_count(text: str = "text") -> Column:
    """Words of a text column, separated by white space; null and blank texts have none."""
    trimmed = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"^\s+|\s+$", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+"))).cast("long")


class RemainingPieces:
    """Counts of the pieces still to place, by length, with a bit set of the lengths present."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.count = dict(zip(*(v.tolist() for v in np.unique(lengths, return_counts=True)), strict=True))
        self.present = sum(1 << n for n in self.count)

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.present ^= 1 << length

    def filled(self, room: int) -> int:
        """Tokens that greedy filling, longest first, would put into ``room``."""
        placed, below = 0, room
        while below > 0 and (fits := self.present & ((1 << below + 1) - 1)):
            length = fits.bit_length() - 1
            times = min(self.count[length], (room - placed) // length)
            placed += times * length
            below = min(length - 1, room - placed)
        return placed


def training_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, one part per token and attention."""
    return SEQUENCE_COST + length * (1 + length / ATTENTION_LENGTH)


def best_fit(lengths: np.ndarray, permitted: Sequence[int],
             cost_of: Callable[[int], float] = training_cost) -> tuple[np.ndarray, ...]:
    """Sequence number, offset and final sequence length of each piece; pieces come longest first."""
    permitted = sorted(permitted)
    left = RemainingPieces(lengths)
    opened: dict[int, list[int]] = {}  # sequences by the room they have left
    rooms = 0  # bit set of the keys of opened
    size: list[int] = []
    room: list[int] = []
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        left.take(length)
        if enough := rooms >> length:
            space = length + (enough & -enough).bit_length() - 1
            chosen = opened[space].pop()
            if not opened[space]:
                rooms ^= 1 << space
        else:
            cost = {c: cost_of(c) / (length + left.filled(c - length)) for c in permitted if c >= length}
            space, chosen = min(cost, key=cost.get), len(size)
            size.append(space)
            room.append(space)
        number[i], offset[i] = chosen, size[chosen] - space
        room[chosen] = space - length
        if room[chosen]:
            opened.setdefault(room[chosen], []).append(chosen)
            rooms |= 1 << room[chosen]
    used = np.array(size, np.int64) - np.array(room, np.int64)
    final = np.array(permitted)[np.searchsorted(permitted, used)]
    return number, offset, final[number]


def pack_sequences(docs: DataFrame, length: Column | None = None, permitted: Sequence[int] = SEQUENCE_LENGTHS,
                   cost_of: Callable[[int], float] = training_cost, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every document into a training sequence.

    One row per piece: doc_id, piece, start and end (the tokens of the document it
    holds), sequence_id, offset (where it starts there), tokens and sequence_length.
    ``length`` counts a document's tokens (default: its words). Each document is
    followed by one end marker, which counts as a token, so empty and null texts
    take one place. ``cost_of`` gives the cost of a sequence of some length. Documents
    longer than the longest permitted length continue in further pieces. Repeated
    rows are placed each on their own.

    Documents are dealt into groups by their position in the table, so groups stay
    even when many rows share one doc_id or have none.
    """
    longest = max(permitted)
    tokens = F.coalesce(length if length is not None else word_count(), F.lit(0)).cast("long")
    counted = materialize(docs.select("doc_id", tokens.alias("total"), F.monotonically_increasing_id().alias("row")))
    further = F.sequence(F.lit(0), F.floor(F.col("total") / longest))
    pieces = counted.select("doc_id", "total", "row", F.explode(further).alias("piece"))
    start = F.col("piece") * longest
    pieces = pieces.select("doc_id", "row", "piece", start.alias("start"),
                           F.least(start + longest, F.col("total")).alias("end"),
                           F.least(F.lit(longest), F.col("total") + 1 - start).alias("tokens"))
    rows = counted.agg(F.sum(F.floor(F.col("total") / longest) + 1)).first()[0] or 0
    groups = -(-rows // group_rows) or 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tokens", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        number, offset, final = best_fit(group["tokens"].to_numpy(), permitted, cost_of)
        return group.assign(sequence_id=group["part"] * 2 ** 32 + number, offset=offset, sequence_length=final)[
            ["doc_id", "piece", "start", "end", "sequence_id", "offset", "tokens", "sequence_length"]]

    return dealt.groupBy("part").applyInPandas(pack, "doc_id long, piece long, start long, end long, sequence_id long, "
                                                     "offset long, tokens long, sequence_length long")
