"""ALS invariants on planted low-rank ratings (made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

BIG = 5_000_000_000  # ids beyond the 32-bit range


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    users, items = 40, 30
    u = rng.uniform(0.2, 1.0, size=(users, 2))
    v = rng.uniform(0.2, 1.0, size=(items, 2))
    full = 1.0 + 2.0 * (u @ v.T)
    rows = []
    for i in range(users):
        for j in range(items):
            if rng.random() < 0.6:
                rows.append((BIG + i, BIG + 100 + j, float(full[i, j]), int(rng.integers(0, 1000))))
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    train, test = df.where(F.col("ts") < 800), df.where(F.col("ts") >= 800)
    return train, test


def test_trained_model_beats_train_mean_on_test_tables(spark, sf01):
    from cinerank.plans.model_jobs import fit_and_save

    fm, train, test, _ = fit_and_save(spark, sf01)
    mean = train.agg(F.avg("rating")).first()[0]
    row = fm.predict(test).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("als"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("mean")).first()
    assert row["als"] < row["mean"]
