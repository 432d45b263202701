"""cinerank: recommendation analytics on Spark.

A library of DataFrame -> DataFrame operators for movie-rating data: cleaning raw
ratings, catalogs and tags; a Bayesian-scored catalog with browsing filters and
ranking strategies; like/dislike feedback state and personal boosts; TF-IDF and
latent-semantic content features with nearest-neighbour search; ALS training and
hybrid re-ranking; offline ranking metrics; and Structured Streaming jobs that
score active users.

Subpackages:
  sources    reading and writing tables, legacy text dumps
  functions  column expressions (title parsing, metrics, stop words)
  operators  DataFrame operators grouped by domain
  plans      end-to-end jobs that take a SparkSession and a folder of tables
  streaming  Structured Streaming jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so pandas UDFs and
# mapInPandas steps work on executors where the package is not installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
