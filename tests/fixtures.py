"""Small hand-built tables used across tests (made up for the tests)."""

from __future__ import annotations

from cinerank.sources.tables import FEEDBACK, MOVIES, RATINGS

RATING_ROWS = [(1, 1, 5.0, 100), (1, 2, 4.0, 200), (1, 3, 2.0, 300), (2, 1, 4.0, 110), (2, 3, 5.0, 210),
               (3, 1, 3.0, 120), (3, 2, 5.0, 220), (3, 4, 1.0, 220)]
MOVIE_ROWS = [(1, "Red Harbor (1995)", "Action|Drama"), (2, "Red Harbor II (1998)", "Action"),
              (3, "Quiet Garden, The (2001)", "Drama|Romance"), (4, "Café Lights", None),
              (5, "Blue Garden (1980)", "Comedy")]


def ratings(spark, rows=RATING_ROWS):
    return spark.createDataFrame(rows, RATINGS)


def movies(spark, rows=MOVIE_ROWS):
    return spark.createDataFrame(rows, MOVIES)


def feedback(spark, rows):
    """rows of (seq, user_id, movie_id, action); the timestamp follows seq."""
    import datetime as dt

    base = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(s, u, m, a, base + dt.timedelta(minutes=s)) for s, u, m, a in rows], FEEDBACK)
