"""agora: marketplace feed analytics on Spark.

The package validates and moderates product feeds, computes category, brand and
price statistics, keeps the low-stock, premium-brand, category and
recommendation views current, answers catalog searches and lookups in bulk,
turns API requests into a user-action log, and evaluates roll-ups and alerts on
broker metrics.  Every job is a DataFrame plan; streams use Structured
Streaming over the same functions.

Layout:
  sources/    reading topic envelopes and tables, writing topics
  functions/  column-level helpers (typed JSON access, text, time grids)
  operators/  DataFrame -> DataFrame building blocks
  streaming/  stream drivers, keyed views persisted through foreachBatch
  plans/      whole jobs: (spark, data_dir) -> DataFrame
"""

__all__ = ["session"]
