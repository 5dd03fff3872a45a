"""cardlake: batch, mart, quality and streaming jobs for a card-payments service on Spark.

The library turns the operational ``users`` and ``transactions`` tables and the
``transactions`` message topic into dated raw snapshots, a cleaned and enriched
layer, daily and per-user marts, operational reports, data-quality reports and
streaming statistics. Every operator is a function from DataFrames to a
DataFrame, so Catalyst sees the whole plan and the work scales with the cluster.
"""

__version__ = "0.1.0"
