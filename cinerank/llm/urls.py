"""URL filter: host and path rules first, then a character language-model ratio for the rest.

Addresses that a rule allows or blocks train two Markov models of the characters
in host and path. Each model mixes contexts of every length up to ORDER: counts
of a longer context are smoothed toward the next shorter one. An address is
judged by the mean log-likelihood difference of its characters against a bound
set between the two groups of ruled addresses. All steps are DataFrame
expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize

ORDER = 4
SMOOTHING = 2.0
ALPHABET = 256
START, END = "\x02", "\x03"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    text = F.coalesce(url, F.lit(""))
    rest = F.when(F.instr(text, "://") > 0, F.regexp_replace(text, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule, null without one.

    A rule ``host/path`` fits its host and all subdomains when the path starts with its path.
    """
    rule = verdict = None
    for action, text in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, action) if verdict is None else verdict.when(fits, action)
    return (rule, verdict) if rules else (F.lit(None).cast("string"), F.lit(None).cast("string"))


def _grams(addresses: DataFrame) -> DataFrame:
    """One row per character of each numbered address: the character with the ORDER characters before it."""
    padded = F.split(F.concat(F.lit(START * ORDER), "host", "path", F.lit(END)), "")
    windows = F.transform(F.sequence(F.lit(1), F.size("chars") - ORDER),
                          lambda i: F.array_join(F.slice("chars", i, ORDER + 1), ""))
    return (addresses.withColumn("chars", padded)
            .select("address", "ruled", F.explode(windows).alias("gram")))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log of how much likelier the last character is among allowed than blocked addresses."""
    counts = materialize(grams.groupBy("gram").agg(F.count_if(F.col("ruled") == "allow").alias("allow"),
                                                   F.count_if(F.col("ruled") == "block").alias("block")))
    shorter = None
    for k in range(ORDER + 1):  # characters of context
        level = (counts.groupBy(F.substring("gram", ORDER + 1 - k, k + 1).alias("gram"))
                 .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
                 .withColumn("context", F.substring("gram", 1, k)))
        totals = level.groupBy("context").agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        level = level.join(totals, "context")
        if shorter is None:
            level = level.withColumns({"p_allow": F.lit(1 / ALPHABET), "p_block": F.lit(1 / ALPHABET)})
        else:
            level = level.withColumn("suffix", F.substring("gram", 2, k)).join(shorter, "suffix")
        mixed = {f"q_{side}": (F.col(side) + SMOOTHING * F.col(f"p_{side}")) / (F.col(f"all_{side}") + SMOOTHING)
                 for side in ("allow", "block")}
        shorter = level.withColumns(mixed).select(
            F.col("gram").alias("suffix"), F.col("q_allow").alias("p_allow"), F.col("q_block").alias("p_block"))
    return shorter.select(F.col("suffix").alias("gram"), F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` are (``allow`` or ``block``, ``host/path``). Each distinct address
    trains and is scored once, however many pages share it; its characters carry its
    number only, so the work grows with its length. The bound lies between
    the mean scores of allowed and blocked addresses, nearer to the group that
    scatters less. When the rules leave one group empty, the rest is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    addresses = materialize(parts.select("host", "path").distinct()
                            .withColumns({"ruled": ruled, "address": F.monotonically_increasing_id()}))
    grams = _grams(addresses)
    scores = materialize(grams.join(materialize(_log_ratios(grams)), "gram").groupBy("address")
                         .agg(F.avg("ratio").alias("score"), F.first("ruled").alias("ruled")))

    groups = {r["ruled"]: r for r in scores.where("ruled IS NOT NULL").groupBy("ruled")
              .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    bound = float("-inf")
    if len(groups) == 2:
        a, b = groups["allow"], groups["block"]
        spread = a["spread"] + b["spread"]
        share = b["spread"] / spread if spread else 0.5
        bound = b["mean"] + share * (a["mean"] - b["mean"])
    likelier = F.when(F.col("score") >= bound, "allow").otherwise("block").alias("likelier")
    judged = addresses.select("address", "host", "path").join(scores.select("address", likelier), "address").drop("address")
    return (parts.join(judged, ["host", "path"])
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, "likelier").alias("verdict")))
