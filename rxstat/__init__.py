"""rxstat: Spark-native analytics for monthly prescribing volume and cost.

The package turns monthly landing files of prescribing records (items and net
ingredient cost by month, region and substance) into a clean staged table, a
star schema that is safe to reload, trend, ranking, share and regional
reports, exploratory summaries, dashboard measures, and many-series
forecasts with rolling backtests.

Layout:

* ``functions``  Column expressions (missing tokens, white space, title case,
  exact decimal ratios and rounding).
* ``sources``    Table reads, header-aware combine of landing files, HTML
  link extraction.
* ``operators``  DataFrame -> DataFrame transforms: staging, star schema,
  measures, exploration, dashboard measures, catalog, forecasting.
* ``plans``      One job per question, taking ``(spark, root)``: it reads the
  tables under ``root`` and composes operators.
* ``streaming``  Structured Streaming staging of landing files and the
  restartable daily ingest.
"""

__all__ = ["session"]
