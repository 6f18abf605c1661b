"""rollcall: turn messy school-report exports into typed, analysis-ready tables on Spark.

The library is a set of DataFrame -> DataFrame building blocks (``functions``,
``operators``), readers for flat and printed-report exports (``sources``),
catalog-table loads with append, refill, replace and date-range reload semantics
(``sinks``), ready-made report pipelines (``plans``) and a consume-once drop-folder
stream (``streaming``).
"""

__version__ = "0.1.0"
