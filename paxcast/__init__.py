"""paxcast: passenger-load forecasting for airport flight movements on Apache Spark.

The library reads flight-movement feeds (Parquet tables or raw CSV exports), cleans
them, derives calendar, flag, delay and category-cross features, samples and splits
them repeatably, tunes random-forest and gradient-boosted regressors by k-fold
cross-validation, and returns predictions, accuracy metrics, grid scores and feature
importances as DataFrames.  Everything runs as Spark DataFrame / MLlib jobs.

Layout:

* ``paxcast.functions``  -- column expressions (time parsing, flags, buckets, crosses, keyed hashes)
* ``paxcast.sources``    -- readers and writers (movement tables, CSV exports, prediction sink)
* ``paxcast.operators``  -- DataFrame operators (cleaning, features, sampling, encoding, metrics, models)
* ``paxcast.plans``      -- end-to-end jobs over a data folder, the forecast workflow, run options
* ``paxcast.streaming``  -- Structured Streaming versions of cleaning, featurizing and scoring
"""

__version__ = "0.1.0"
