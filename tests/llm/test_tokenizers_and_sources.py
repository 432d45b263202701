"""Speculative encoding, tokenizer alignment and source divergences against plain versions and the libraries."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import alignment, byte_level, divergence, expected_sql, jobs, speculative_bpe
from tests.compare import assert_same

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up alphabets: plain text, long runs, white space of all kinds, characters of several bytes and very new ones, markers.
ALPHABETS = ("ab \n\t'sre", "aaaaa  ", "        a", "\x1c\x85  a1.​", "日本語テキスト漢字é😀👍🏽鱻 ", "theingandtion ",
             "".join(map(chr, range(32, 127))), "՘꟎\U0003fc3b a1", "▁a b", "\r\n a.")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(1, 60))) for _ in range(4000)]
    return [None, "", " ", *made, "a<|endoftext|> b </s> <s> <0x0A><|endoftext|>", "a" * 3000, "x" + "ab" * 2000, " " * 777]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with (open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a,
          open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b):
        return alignment.TokenizerPair(a.read(), b.read())


def test_slices_join_to_the_text():
    text = "one two  three\n four " * 50
    parts = list(byte_level.slices(text, 30))
    assert "".join(parts) == text and len(parts) > 10 and all(p[0] == " " and p[1] != " " for p in parts[1:])
    assert list(byte_level.slices("", 5)) == [""]


def test_speculation_equals_the_library(texts, files, monkeypatch):
    monkeypatch.setattr(speculative_bpe, "SLICE", 20)
    model, library = speculative_bpe.SpeculativeBPE(files.a_file), Tokenizer.from_str(files.a_file)
    encoder = speculative_bpe.TextEncoder(model)
    expected = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for text, ids, e in zip(texts, encoder.encode(texts), expected, strict=True):
        assert ids.tolist() == e.ids
        assert model.decode(ids.tolist()) == library.decode(e.ids, skip_special_tokens=False) == (text or "")
    assert 0 < encoder.merged < len(encoder.numbers)


def test_border_check_agrees_with_merging(files):
    model = speculative_bpe.SpeculativeBPE(files.a_file)
    rng = np.random.default_rng(2)
    ids = np.array(model.proposable)
    common = ids[ids < 2000]
    left, right = (np.concatenate((rng.choice(ids, 4000), rng.choice(common, 4000))) for _ in range(2))
    apart = model.first_crossing(left, right) == speculative_bpe.NEVER
    merged = [model.merge(model.tokens[a] + model.tokens[b]) == [a, b] for a, b in zip(left.tolist(), right.tolist(), strict=True)]
    assert apart.tolist() == merged and 0 < apart.sum() < len(apart)


def test_both_ways_of_merging_agree(files):
    model = speculative_bpe.SpeculativeBPE(files.a_file)
    rng = random.Random(8)
    for alphabet in (b"ab", b"the ing", bytes(range(256))):
        for _ in range(300):
            ids = [model.byte_ids[b] for b in rng.choices(alphabet, k=rng.randint(1, 80))]
            assert model.merge_short(list(ids)) == model.merge_long(list(ids))


def test_encoded_columns(spark, files, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts[:300])] + [(None, "no id", ""), (3, texts[3], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    model = speculative_bpe.SpeculativeBPE(files.a_file)
    ids = model.encode_column(F.col("text"))
    found = docs.select("text", ids.alias("ids"), model.decode_column(ids).alias("back"), model.digest_column(F.col("text")).alias("d"))
    for r in found.collect():
        assert r["back"] == (r["text"] or "") and r["d"]["n_tokens"] == len(r["ids"])
        assert r["d"]["ids_sha256"] == sha256(",".join(map(str, r["ids"])).encode()).hexdigest()
        assert r["d"]["decoded_sha256"] == sha256(r["back"].encode()).hexdigest()


def plain_groups(opened, text):
    """Groups of ids of A and B between common byte ends, by definition; None without tokens."""
    a = opened.a.encode(" " + (text or ""), add_special_tokens=False).ids
    b = opened.b.encode(text or "")
    ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in ((a, opened.a_bytes), (b, opened.b_bytes))]
    if not text or any(b"".join(map(table.__getitem__, ids)) != (" " + text).encode()
                       for ids, table in ((a, opened.a_bytes), (b, opened.b_bytes))):
        return None
    groups, low = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids, at, strict=True) if low < e <= cut] for ids, at in zip((a, b), ends, strict=True)))
        low = cut
    return groups


def test_alignment_by_definition(spark, files, texts):
    texts = texts[:700] + texts[-5:] + [texts[10]] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(5)
    found = {r["doc_id"]: r for r in alignment.align_tokenizers(docs, files).collect()}
    opened = files.open()
    links, groups = {}, {}
    for i, text in enumerate(texts):
        groups[i] = plain_groups(opened, text) or []
        links[i] = Counter((a, b) for x, y in groups[i] for a in x for b in y)
    documents = Counter(pair for found_in in links.values() for pair in found_in)
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    assert set(found) == set(range(len(texts)))
    for i, r in found.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i])
        assert r["groups_sha256"] == (sha256(written.encode()).hexdigest() if written else "")
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(groups[i]))
        assert r["n_links"] == links[i].total()
        assert r["n_best"] == sum(n for (a, b), n in links[i].items() if documents[a, b] == most[a])
        assert r["count_sum"] == sum(n * documents[pair] for pair, n in links[i].items())


def test_alignment_in_small_blocks(spark, files, monkeypatch):
    docs = spark.createDataFrame([(i, f"some words of text {i}", None) for i in range(60)] + [(None, None, None)],
                                 "doc_id long, text string, source string")
    key = lambda r: (r["doc_id"] is None, r["doc_id"])
    whole = sorted(alignment.align_tokenizers(docs, files).collect(), key=key)
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 12)
    assert sorted(alignment.align_tokenizers(docs, files).collect(), key=key) == whole and len(whole) == 61
    assert alignment.align_tokenizers(docs.limit(0), files).count() == 0


def duck(tables_dir):
    con = duckdb.connect()
    path = os.path.join(tables_dir, "documents.parquet")
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}{'/*.parquet' if os.path.isdir(path) else ''}')")
    return con


def test_source_divergences_match_sql(spark, data_root_dir):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root_dir, folder)
        assert_same(jobs.source_divergences(spark, tables), duck(tables), expected_sql.SOURCE_DIVERGENCES)


def test_source_divergences_of_odd_rows(spark, monkeypatch, tmp_path):
    # Made-up documents: nulls, no terms, one source alone in its language, a clashing column, tied terms.
    rows = [(i, t, lang, source) for i, (t, lang, source) in enumerate(
        [("Red CAT, red É", "en", "a"), ("cat dog", "en", "b"), ("cat red", "en", "b"), ("red dog dog", "en", None), ("dog É É", "en", "a"),
         ("É", "en", "c"), (None, "en", "d"), ("123 !", "xx", "a"), ("", "xx", "b"), ("alone", None, "a"), ("one two", "de", "a"), ("one two", "de", "b"),
         ("one two", "de", "b")])]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, source string, value int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(divergence, "STRIPE_CELLS", 2)
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", 2)
    monkeypatch.setattr(divergence, "MATRIX_CELLS", 1)
    assert_same(divergence.source_divergences(docs), duck(str(tmp_path)), expected_sql.SOURCE_DIVERGENCES)
    assert divergence.source_divergences(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    rng = random.Random(1)
    for _ in range(1000):
        total = rng.randrange(1, 9 * 10 ** 15)
        count = rng.randrange(total + 1)
        assert divergence.shares(np.array([count]), np.array([total]))[0] == 1 + 10 ** 9 * count // total
