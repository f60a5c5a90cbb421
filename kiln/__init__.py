"""kiln: Spark-native ETL and analytics jobs.

The library turns document collections, sensor logs, message topics and
CSV exports into relational tables and marts.  Every job is written with the
DataFrame API so that Catalyst plans it and the cluster runs it; Python only
drives small control steps (validation gates, commit markers).

Layout:

* ``kiln.sources``   readers for CSV, JSON/XML documents, collections, topics
* ``kiln.sinks``     CSV/Parquet writers and a versioned table store
* ``kiln.functions`` column expressions (date parsing, durations, rendering)
* ``kiln.operators`` reusable DataFrame -> DataFrame steps
* ``kiln.plans``     the jobs themselves, one function per report or load
* ``kiln.streaming`` Structured Streaming versions of the loads
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
