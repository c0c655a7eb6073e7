"""Quillon: DataFrame-native analytics for sensor series and entity tables on Spark.

The package turns a profiling, feature-building, forecasting and classification
workflow into Spark jobs.  Everything is expressed with the DataFrame API and
MLlib so that the same code runs on one machine or on a cluster:

* ``sources``   -- typed loading of raw exports, CSV and Parquet snapshots
* ``functions`` -- column expressions (day-first parsing, calendar fields, hashing)
* ``operators`` -- reusable DataFrame operators (series positions and lags,
  interval joins, binning, correlation funnels, profiling, scaling, least
  squares, tree-model helpers, nearest neighbours)
* ``plans``     -- end-to-end jobs, one function per named query, each taking
  ``(spark, tables_dir)`` and returning a DataFrame
* ``streaming`` -- Structured Streaming jobs over reading uploads
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
