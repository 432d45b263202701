"""Structured Streaming jobs on event files built in the test (made-up events)."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

import pytest
from cinerank.sources.tables import FEEDBACK, RATING_EVENTS
from cinerank.streaming import events as ev
from cinerank.streaming import feedback as fb

T0 = dt.datetime(2026, 9, 1)


def land(spark, folder, name, payloads, line0, order):
    """Write one event file (as a single Parquet file) and stamp its arrival order."""
    rows = [(line0 + i, name, i + 1, T0, p) for i, p in enumerate(payloads)]
    tmp = os.path.join(folder, "_tmp", name)
    spark.createDataFrame(rows, RATING_EVENTS).coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "*.parquet"))[0]
    target = os.path.join(folder, "in", f"{order:04d}.parquet")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.link(part, target)
    stamp = time.time() - 1000 + order
    os.utime(target, (stamp, stamp))


def ev_json(user, movie=1, rating=4.0):
    return json.dumps({"user_id": user, "movie_id": movie, "rating": rating, "timestamp": 1})


def test_parse_drops_bad_lines(spark, tmp_path):
    folder = str(tmp_path)
    land(spark, folder, "f1", [ev_json(1), "", '{"user_id": 2, "movie_id": 3', '{"movie_id": 4}',
                               '{"user_id": 5, "movie_id": 6, "rating": "4.0", "timestamp": 7, "x": 1}'], 0, 1)
    out = ev.stream_parsed(spark, os.path.join(folder, "in"), os.path.join(folder, "out"),
                           os.path.join(folder, "ck"))
    got = sorted((r["line_id"], r["user_id"], r["rating"]) for r in out.collect())
    assert got == [(0, 1, 4.0), (4, 5, None)]


def test_active_users_once_and_per_batch(spark, tmp_path):
    folder = str(tmp_path)
    land(spark, folder, "f1", [ev_json(1), ev_json(2)], 0, 1)
    first = ev.stream_active_users(spark, os.path.join(folder, "in"), os.path.join(folder, "out"),
                                   os.path.join(folder, "ck"))
    assert sorted((r["user_id"], r["first_file"]) for r in first.collect()) == [(1, "f1"), (2, "f1")]
    # restart from the checkpoint after a second file lands: user 2 is not emitted again
    land(spark, folder, "f2", [ev_json(2), ev_json(3)], 10, 2)
    second = ev.stream_active_users(spark, os.path.join(folder, "in"), os.path.join(folder, "out"),
                                    os.path.join(folder, "ck"))
    assert sorted((r["user_id"], r["first_file"]) for r in second.collect()) == [(1, "f1"), (2, "f1"), (3, "f2")]
    per = ev.stream_active_users_per_batch(spark, os.path.join(folder, "in"), os.path.join(folder, "out2"),
                                           os.path.join(folder, "ck2"))
    assert sorted((r["file_name"], r["user_id"]) for r in per.collect()) == [("f1", 1), ("f1", 2), ("f2", 2),
                                                                            ("f2", 3)]


def test_state_is_checkpointed_as_changes(spark, tmp_path):
    folder = str(tmp_path)
    for i, users in enumerate([[1, 2], [2, 3], [3]]):
        land(spark, folder, f"f{i}", [ev_json(u) for u in users], 10 * i, i)
        out = ev.stream_active_users(spark, f"{folder}/in", f"{folder}/out", f"{folder}/ck")  # goes on from the checkpoint
    assert sorted(r["user_id"] for r in out.collect()) == [1, 2, 3]
    assert glob.glob(f"{folder}/ck/state/0/*/*.changelog")


def test_replayed_batch_replaces_its_output(spark, tmp_path):
    sink = ev.batch_writer(str(tmp_path / "out"))
    batch = spark.createDataFrame([(1, "f1")], "user_id long, first_file string")
    sink(batch, 0)
    sink(batch, 0)
    assert ev.read_batches(spark, str(tmp_path / "out"), "user_id long, first_file string").count() == 1
    sink(batch.limit(0), 1)
    assert not os.path.exists(tmp_path / "out" / "batch_id=1")


def test_feedback_state_survives_a_broken_write(spark, tmp_path):
    state = str(tmp_path / "state")
    slices = [spark.createDataFrame([(s, 1, m, a, T0)], FEEDBACK) for s, m, a in [(1, 10, "like"), (2, 11, "dislike"), (3, 12, "like")]]
    update = fb.state_updater(spark, state)
    for i, part in enumerate(slices):
        update(part, i)
    # As after a crash in the middle of batch 2: files, but no marker of a finished write.
    os.remove(os.path.join(state, "version=2", "_SUCCESS"))
    assert sorted(r["movie_id"] for r in fb.read_state(spark, state).collect()) == [10, 11]
    fb.state_updater(spark, state)(slices[2], 2)
    assert sorted(r["movie_id"] for r in fb.read_state(spark, state).collect()) == [10, 11, 12]
    with pytest.raises(RuntimeError, match="no complete feedback state"):
        fb.state_updater(spark, str(tmp_path / "lost"))(slices[2], 2)


def test_only_one_complete_json_object_gives_a_row(spark):
    # Made-up lines: one good event, then broken or foreign ones.
    good = '{"user_id": 1, "movie_id": 2, "rating": 4.0, "timestamp": 5}'
    lines = [good, good + " garbage", good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]", "", "null", "7",
             '{"user_id": 3, "rating": "NaN"}', '{"movie_id": 2}', good + "]", good + "] junk", good + "],[", good + ",{}]",
             good + ',{"user_id": 1}]']
    events = spark.createDataFrame([(i, "f", i, T0, line) for i, line in enumerate(lines)], RATING_EVENTS)
    rows = {r["line_id"]: r for r in ev.parse_events(events).collect()}
    assert set(rows) == {0, 9}
    assert (rows[0]["movie_id"], rows[0]["rating"], rows[0]["ts"]) == (2, 4.0, 5) and rows[9]["rating"] is None


def test_active_users_with_several_files_per_batch(spark, tmp_path):
    folder = str(tmp_path)
    land(spark, folder, "f1", [ev_json(1), ev_json(2)], 0, 1)
    land(spark, folder, "f2", [ev_json(2), ev_json(3)], 10, 2)
    land(spark, folder, "f3", [ev_json(3), ev_json(4)], 20, 3)
    out = ev.stream_active_users(spark, os.path.join(folder, "in"), os.path.join(folder, "out"),
                                 os.path.join(folder, "ck"), files_per_batch=2)
    assert sorted((r["user_id"], r["first_file"]) for r in out.collect()) == [(1, "f1"), (2, "f1"), (3, "f2"),
                                                                             (4, "f3")]
