"""Jobs, one per question.  Each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` is a folder of Parquet tables (``pca_rows``, ``landing_files``,
``formulary``, the stored star schema, ``forecast_store``, ``web_pages``,
``download_log``).  Where SQL can state a job's result, the module defines
it as an ``*_SQL`` constant over views of the same names; the tests run it
in DuckDB and compare.
"""
