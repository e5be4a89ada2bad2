"""homestat: monthly housing-market analytics on Spark.

The package turns a raw monthly market feed into a curated fact table with
market KPIs, builds lag and rolling features, produces baseline, trend,
boosted-tree and ensemble price forecasts with uncertainty bands, evaluates
them, and publishes dashboard measures. Every transformation is a Spark
DataFrame plan; the only driver-side work is reading small, bounded results
(quantile sketches, bucket boundaries, model fitting statistics).

Layout:

* ``functions``  -- Column builders (missing tokens, trimming, safe ratios).
* ``sources``    -- Readers with declared schemas for the feed, dimensions
  and published forecasts.
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning,
  versioning, ranking, KPIs, features, forecasts, evaluation, measures).
* ``plans``      -- Jobs that read the tables from a data folder and compose
  the operators into reports, published tables and forecasts.
* ``streaming``  -- Structured Streaming ingestion of the feed.
"""

__version__ = "0.1.0"
