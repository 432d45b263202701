"""Jobs around the factor model: lists without seen movies, evaluation on later ratings, tuning."""

from __future__ import annotations

import numpy as np
import pytest
from cinerank.plans import model_jobs


def test_models_are_judged_on_the_same_later_ratings(spark, sf001):
    rows = {r["model"]: r for r in model_jobs.evaluate_on_future(spark, sf001).collect()}
    assert set(rows) == {"popular", "factors", "hybrid"} and len({r["users"] for r in rows.values()}) == 1
    assert rows["popular"]["users"] > 0
    assert all(0 <= r[m] <= 1 for r in rows.values() for m in ("precision", "recall", "ndcg"))
