"""Classifiers, near-duplicates, packing, shards, encoding, licences and URLs on small made-up rows and stored tables."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cinerank.functions.stopwords import ENGLISH_STOP_WORDS
from cinerank.llm import bpe, jobs, licenses, packing, quality, sharding, simhash, toxicity, urls
from cinerank.llm.components import components
from cinerank.llm.labels import held_out

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts for the tests: null, empty, blank, repeated, one very long line, no word characters.
ODD_TEXTS = [None, "", "  \n ", "same words here again", "same words here again", "word " * 50_000, "!!! ???", "é 日本 \x00"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None, "s", None) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", None, 1), (3, ODD_TEXTS[3], None, "s", None)]
    clashing = {c: F.lit(1) for c in ("score", "label", "bits", "node", "part", "tokens", "passage", "component")}
    return spark.createDataFrame(rows, DOCS).withColumns(clashing)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def held_out_scores(spark, tables, target, model):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = (docs.where(held_out(F.col("doc_id"))).select("doc_id", model.score(F.col("text")).alias("score"))
            .join(labels, "doc_id").select("score", target).toPandas())
    return rows["score"].to_numpy(), rows[target].to_numpy() == 1


@pytest.mark.parametrize(("fit", "target", "bound"), [
    (quality.fit_quality, "quality", quality.ACCEPT), (toxicity.fit_toxicity, "toxic", toxicity.FLAGGED)])
def test_classifier_on_held_out_documents(spark, data_root_dir, fit, target, bound):
    tables = os.path.join(data_root_dir, "sf0.1")
    model = fit(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    score, truth = held_out_scores(spark, tables, target, model)
    assert ((score >= 0) & (score <= 1)).all()
    assert (score[truth] >= bound).mean() > 0.9
    assert (score[~truth] < bound).mean() > 0.95


@pytest.mark.parametrize("fit", [quality.fit_quality, toxicity.fit_toxicity])
def test_classifier_with_odd_texts_and_labels(spark, odd_docs, no_docs, fit):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(8)] + [(1, None, 0), (None, 1, 1), (4, 7, 7)],
                                   "doc_id long, quality int, toxic int")
    for model in (fit(odd_docs, labels), fit(no_docs, labels), fit(odd_docs, labels.limit(0))):
        scores = [r[0] for r in odd_docs.select(model.score(F.col("text"))).collect()]
        assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)


def test_maximal_segments_match_brute_force():
    rng = np.random.default_rng(3)

    def split_at_best(scores, start=0):
        """The definition: take the best segment (the shortest, then the first), then both sides of it."""
        spans = [(sum(scores[a:b]), a - b, -a) for a, b in combinations(range(len(scores) + 1), 2)]
        if not spans or max(spans)[0] <= 0:
            return []
        total, length, first = max(spans)
        a, b = -first, -first - length
        return [*split_at_best(scores[:a], start), (start + a, start + b, total), *split_at_best(scores[b:], start + b)]

    for _ in range(300):
        scores = rng.integers(-5, 6, rng.integers(0, 14)) + rng.choice([0.25, 0.125])
        assert toxicity.maximal_segments(scores) == split_at_best(scores.tolist())


def test_toxic_passages_that_share_their_words():
    # Made-up words: three that occur only in toxic texts; all others are unknown.
    toxic = np.zeros(toxicity.SLOTS, np.float32)
    for word in ("zorgish", "blatful", "quimpy"):
        toxic[toxicity.word_slots(word)] = 50
    model = toxicity.ToxicPassages(toxic, toxic, base=0.1, density=0.1)
    dense, plain = "zorgish blatful quimpy ", "plain " * 40
    assert [p[:2] for p in model.passages(dense + plain + dense)] == [(0, 3), (43, 46)]
    singly = "zorgish " + plain + "blatful " + plain + "quimpy " + plain
    assert [p[:2] for p in model.passages(singly + dense)] == [(123, 126)]
    assert model.passages("zorgish " * 100) == []


def test_fingerprint_by_definition():
    def plain(text):
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").split(" ") if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    for text in ("One two THREE four", "a b", "É\u00a0x Y\nz a b a b a b", "one", " "):
        assert simhash.fingerprint(text) % 2 ** 64 == plain(text)
    assert simhash.fingerprint(None) == 0


def test_links_of_near_fingerprints_match_brute_force():
    rng = random.Random(5)
    bits = [rng.getrandbits(64) for _ in range(20)]
    bits = list({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for b in bits for _ in range(30)})
    links = simhash.spanning_links(np.zeros(len(bits), int), np.array(bits, np.uint64), 2)
    groups = [{i} for i in range(len(bits))]

    def merge(found, pairs):
        at = list(range(len(bits)))
        for a, b in pairs:
            at = [at[a] if x == at[b] else x for x in at]
        return sorted(sorted(i for i in range(len(bits)) if at[i] == g) for g in set(at))

    near = [(a, b) for a, b in combinations(range(len(bits)), 2) if (bits[a] ^ bits[b]).bit_count() <= 2]
    assert merge(groups, links.tolist()) == merge(groups, near)
    assert len(links) == len(bits) - len(merge(groups, near))


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert set(rows) == set(range(8))
    assert rows[0]["fingerprint"] == "0" * 16 and {rows[i]["component_id"] for i in (0, 1, 2)} == {0}
    assert rows[4]["component_id"] == 3
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 3, 5, 6, 7]
    assert kept.where("doc_id IS NULL").count() == 1
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)] + [(3, 39)]
    ring = [(500, 501), (501, 502), (502, 500), (500, 500), (None, 501)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 161)} == {100} and {found[i] for i in range(7, 40)} == {3}
    assert {found[i] for i in (500, 501, 502)} == {500} and len(found) == 61 + 34 + 3


def test_packing_places_every_token_once(odd_docs, no_docs):
    rows = packing.pack_sequences(odd_docs, permitted=(16, 64, 1024), group_rows=20).toPandas()
    assert len(rows) == rows.drop_duplicates(["sequence_id", "offset"]).shape[0]
    by_sequence = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, sequence in by_sequence:
        ends = (sequence["offset"] + sequence["tokens"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]]
        assert ends[-1] <= sequence["sequence_length"].iloc[0]
        assert all(size >= sequence["sequence_length"].iloc[0] for size in (16, 64, 1024) if size >= ends[-1])
    long = rows[rows["doc_id"] == 5].sort_values("piece")
    assert long["start"].tolist()[1:] == long["end"].tolist()[:-1] and long["end"].max() == 50_000
    assert long["tokens"].sum() == 50_001
    assert packing.pack_sequences(no_docs).count() == 0


def test_encoded_documents_fit_their_sequences(spark, odd_docs):
    model = jobs._byte_bpe(None)
    docs = odd_docs.withColumn("doc_id", F.monotonically_increasing_id())
    sizes = {r["doc_id"]: len(r["ids"]) for r in docs.select("doc_id", model.encode_column(F.col("text")).alias("ids")).collect()}
    rows = jobs.pack_tokens(docs).toPandas()
    assert (rows.groupby("doc_id")["end"].max() == pd.Series(sizes)).all()
    assert (rows["tokens"].groupby(rows["sequence_id"]).sum() <= rows.groupby("sequence_id")["sequence_length"].first()).all()


def test_packing_splits_rows_without_an_id(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b c").alias("text"))
    rows = packing.pack_sequences(docs, permitted=(16, 64), group_rows=300).toPandas()
    groups = (rows["sequence_id"] // 2 ** 32).value_counts()
    assert len(rows) == 3000 and len(groups) == 10 and groups.max() < 450


def test_permutation_and_its_inverse():
    for count in (1, 2, 3, 10, 1000, 4097):
        moved = sharding.permute(np.arange(count), count)
        assert sorted(moved.tolist()) == list(range(count))
        assert sharding.permute(moved, count, inverse=True).tolist() == list(range(count))
    assert sharding.permute(np.arange(50), 50, seed=1).tolist() != sharding.permute(np.arange(50), 50, seed=2).tolist()


def test_shards_are_even_gapless_and_computable(spark):
    ids = spark.range(1000).select((F.col("id") * 7 - 50).alias("doc_id"), F.lit("x").alias("slot"))
    rows = sharding.assign_shards(ids.drop("slot"), [F.col("doc_id")], 24).toPandas()
    again = sharding.assign_shards(ids.drop("slot").repartition(5), [F.col("doc_id")], 24).toPandas()
    key = ["doc_id", "shard", "slot"]
    assert sorted(rows[key].values.tolist()) == sorted(again[key].values.tolist())
    for shard, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part))) and len(part) in (41, 42)
        first = part[part["slot"] == 0]["doc_id"].iloc[0]
        assert first == sharding.row_at(shard, 0, 24, 1000) * 7 - 50
    assert sharding.assign_shards(spark.range(0), [F.col("id")], 3).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_reference_library(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    alphabets = ("ab \n\t'sre", "aaaaa  ", "\x1c\x85 \u00a0a1.\u200b", "日本語テキスト漢字é😀👍🏽 ", "theingandtion ", "".join(map(chr, range(32, 127))))
    texts = ["", *("".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60))) for _ in range(5000))]
    model = bpe.ByteBPE(ranks)
    for text, ids in zip(texts, bpe.WordMemo(model).encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert model.decode(ids) == text.encode()


def test_encoding_columns_round_trip(odd_docs, ranks):
    model = bpe.ByteBPE(ranks)
    encoded = odd_docs.select("text", model.encode_column(F.col("text")).alias("ids"))
    rows = encoded.select("text", model.decode_column(F.col("ids")).alias("back")).collect()
    digests = odd_docs.select("text", model.digest_column(F.col("text")).alias("d"), F.size(model.encode_column(F.col("text"))).alias("n"))
    for r in digests.collect():
        assert r["d"]["n_tokens"] == r["n"] and r["d"]["decoded_sha256"] == sha256((r["text"] or "").encode()).hexdigest()
    assert len(rows) == 10 and all(bytes(r["back"]) == (r["text"] or "").encode() for r in rows)


def test_license_families(spark, odd_docs):
    # Made-up documents: one notice each, one ordinary use of the word, one notice inside a long line.
    texts = ["Good text.\nReleased under the MIT License.\nMore text.", "Licensed under the Apache License, Version 2.0.",
             "Distributed under CC BY-NC 4.0.", "He lost his driving licence yesterday.", "word " * 20_000 + ". All rights reserved."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["passage"], r["family"]) for r in licenses.license_notices(docs).collect()}
    assert found == {0: (1, "MIT"), 1: (0, "Apache"), 2: (0, "CC-BY-NC"), 3: (0, licenses.UNKNOWN), 4: (1, "all rights reserved")}
    assert licenses.license_notices(odd_docs).count() == 0


def test_terms_of_a_passage_are_made_once_for_all_templates(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    plan = licenses.passages(docs, [["mit", "license"], ["gpl"]])._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect(lambda" in plan
    assert not re.search(r"array_intersect\(lambda [^,]*, array_distinct", plan)


def test_neighbouring_license_families(spark):
    # Made-up notices: names that hold other names, broken over lines as in source files, and a licence without a family.
    texts = {"This library is distributed under the GNU Lesser\nGeneral Public License, version 3.": "LGPL",
             "# Licensed under the GNU Affero\n# General Public License, version 3.": "AGPL",
             "This work is licensed under the GNU General\nPublic License, version 3.": "GPL",
             "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0.": "CC-BY-NC-SA",
             "Licensed under CC BY-SA 4.0.": "CC-BY-SA", "Released under the Eclipse Public License 2.0.": "EPL",
             "Released under the Mozilla Public License 2.0.": "MPL", "Released under the Sunny Public License 2.0.": licenses.UNKNOWN}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in licenses.license_notices(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_license_names_without_the_word_license(spark):
    # Made-up notices that name a licence by its short name only, one warranty paragraph, and ordinary text.
    names = {"GNU GPL": "GPL", "GPL v2": "GPL", "GPLv3": "GPL", "GPL": "GPL", "GNU LGPL": "LGPL", "LGPL v2": "LGPL", "LGPL": "LGPL",
             "GNU AGPL": "AGPL", "AGPL": "AGPL", "CC BY 4.0": "CC-BY", "CC BY-SA 4.0": "CC-BY-SA", "CC0 1.0 Universal": "CC0",
             "MPL 2.0": "MPL", "Apache 2.0": "Apache", "BSD 3-Clause": "BSD"}
    texts = [f"{opening} the {name}." for name in names for opening in ("Released under", "Distributed under the terms of")]
    texts += ["The software is provided as is, without warranty of any kind.", "The general went home with the public.", "Prices rose by 4.5 percent."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r["doc_id"]]: r["family"] for r in licenses.license_notices(docs).collect()}
    expected = [family for family in names.values() for _ in range(2)] + [licenses.UNKNOWN]
    assert found == dict(zip(texts, expected, strict=False))


def test_no_passage_that_repeats_a_template_is_left_out(spark):
    texts = [t for family in licenses.FAMILIES.values() for t in family]
    rng = random.Random(4)
    for text in list(texts):  # parts of templates, with other numbers
        words = text.replace("0", "7").split(" ")
        texts += [" ".join(w for w in words if rng.random() < 0.8) for _ in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", licenses.terms(F.col("text")).alias("terms")).orderBy("doc_id").collect()
    templates = [r["terms"] for r in rows[:sum(map(len, licenses.FAMILIES.values()))]]
    alike = {r["doc_id"] for r in rows for t in templates for same in [set(t) & set(r["terms"])]
             if len(same) >= licenses.CONFIRMED * len(t) and same - ENGLISH_STOP_WORDS - {"0", "0 0", "by 0"}}
    assert alike <= {r["doc_id"] for r in licenses.passages(docs, templates).collect()}


def test_one_odd_passage_does_not_hide_license_notices(spark):
    # Made-up passages: ordinary uses of a word of licensing, one that only opens like a notice, and one faint notice.
    texts = [f"The {a} had permission from the {b} to {c}." for a in ("driver", "clerk", "pilot", "judge", "nurse", "baker")
             for b in ("mayor", "court", "king", "bank", "school") for c in ("leave", "land", "build", "wait", "sing", "vote")]
    faint = "the driver had permission from the mayor to leave, the clerk had permission from the court to land, all rights reserved"
    docs = spark.createDataFrame(list(enumerate([faint, "This work is licensed under the", *texts])), "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in licenses.license_notices(docs).collect()}
    assert found[0] == "all rights reserved" and {f for i, f in found.items() if i} == {licenses.UNKNOWN}


def test_url_rules_and_likeness(spark):
    cases = [  # url, host, path, rule
        ("https://WWW.Example.ORG/es/1?x=/y", "www.example.org", "/es/1", "example.org/es/"),
        ("https://example.org/en/15#a", "example.org", "/en/15", "example.org/en/1"), ("http://a.org", "a.org", "", None),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"), ("x://b.com/fr/?q://c.org/", "b.com", "/fr/", "com/fr/"),
        ("http://com.net/de/", "com.net", "/de/", None), (None, "", "", None), ("no scheme", "", "", None), ("", "", "", None)]
    rows = [(i, c[0], "html") for i, c in enumerate(cases)]
    rows += [(100 + i, f"http://good{i}.com/fr/story-{i}", "") for i in range(30)] + [(200 + i, f"http://bad{i}.com/de/win-{i}", "") for i in range(30)]
    rows += [(300, "http://site.net/fr/story-5", ""), (301, "http://site.net/de/win-5", ""), (301, "http://site.net/de/win-5", ""), (None, "http://z.org/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = urls.judge_urls(pages, jobs.URL_RULES).collect()
    by_id = {r["page_id"]: r for r in found}
    assert len(found) == len(rows)
    for i, (_, host, path, rule) in enumerate(cases):
        assert (by_id[i]["host"], by_id[i]["path"], by_id[i]["rule"]) == (host, path, rule)
    assert by_id[300]["verdict"] == "allow" and by_id[301]["verdict"] == "block"
    assert all(r["verdict"] in ("allow", "block") for r in found)
    assert urls.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_long_urls_take_space_by_their_length(spark):
    pages = spark.createDataFrame([(i, f"http://good{i}.com/fr/story-{i}") for i in range(20)]
                                  + [(20 + i, f"http://bad{i}.com/de/win-{i}") for i in range(20)]
                                  + [(40, "http://long.net/fr/" + "story-" * 5_000)], "page_id long, url string")
    addresses = pages.select(*(c.alias(n) for c, n in zip(urls.url_parts(F.col("url")), ("host", "path"), strict=True)),
                             F.lit(None).alias("ruled"), F.col("page_id").alias("address"))
    assert not {"host", "path"} & set(urls._grams(addresses).columns)
    found = {r["page_id"]: r for r in urls.judge_urls(pages, jobs.URL_RULES).collect()}
    assert len(found[40]["path"]) == 30_004 and found[40]["verdict"] == "allow" and len(found) == 41


def test_toxicity_without_words_in_clean_texts(spark):
    # Made-up labels: every clean text is without words, so there is no chance law to fit.
    docs = spark.createDataFrame([(i, "awful words" if i % 2 else "!!!") for i in range(80)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = [r[0] for r in docs.select(toxicity.fit_toxicity(docs, labels).score(F.col("text"))).collect()]
    assert all(s is not None and 0 <= s <= 1 for s in scores)


def test_near_duplicates_with_shared_ids(spark):
    # Made-up texts: two different ones under one id, each with a copy elsewhere, and one repeated row.
    one, two = "the first text has its own words " * 3, "another story tells of quite different things " * 3
    docs = spark.createDataFrame([(5, one, "a"), (5, two, "b"), (7, one, "c"), (8, two, "d"), (5, two, "b"), (9, "alone here now", "e")],
                                 "doc_id long, text string, text_hash string")
    assert sorted((r["doc_id"], r["text"]) for r in simhash.one_per_group(docs).collect()) == [(5, two), (5, one), (9, "alone here now")]
    assert {r["component_id"] for r in simhash.near_duplicates(docs).collect()} == {5, 9}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(60):  # made-up texts and copies with a few words changed
        base = rng.choices(words, k=300)
        texts += [" ".join(rng.choice(words) if rng.random() < p else w for w in base) for p in (0, 0.002, 0.004, 0.01)]
    bits = [simhash.fingerprint(t) % 2 ** 64 for t in texts]
    reach = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (bits[a] ^ bits[b]).bit_count() <= 2 and reach[a] != reach[b]:
            low, high = sorted((reach[a], reach[b]))
            reach = [low if r == high else r for r in reach]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()} == dict(enumerate(reach))
    assert any((bits[a] ^ bits[b]).bit_count() in (1, 2) for a, b in combinations(range(len(texts)), 2))


def test_pipeline_keeps_clean_documents(spark, data_root_dir):
    tables = os.path.join(data_root_dir, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * docs.count() < kept < 0.95 * docs.count()


def test_pipeline_stages_keep_columns_of_odd_documents(spark, odd_docs, data_root_dir):
    tables = os.path.join(data_root_dir, "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_docs, tables).columns == odd_docs.columns
        assert stage(spark, odd_docs.limit(0), tables).count() == 0
