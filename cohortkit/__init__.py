"""cohortkit: Spark jobs for cleaning, loading and summarising person-level patient records.

The library works on wide tables with one row per delivered record: a patient key, age, sex and
any number of 0/1 diagnosis flags whose column names start with ``dx_``. Every operator takes and
returns Spark DataFrames (or Columns) and is built from Spark's own expressions, so Catalyst and
adaptive execution plan the work on a cluster of any size.

Packages:

* ``cohortkit.functions`` - column expressions: age bands, intervals, labels, JSON documents.
* ``cohortkit.operators`` - cleaning, aggregation, statistics, reshaping, keyed loads, models.
* ``cohortkit.sources`` - CSV and Parquet files, raw CSV extracts, the document store.
* ``cohortkit.streaming`` - Structured Streaming versions of the feed jobs.
* ``cohortkit.plans`` - the named reports and jobs, each a function of (spark, table folder).
"""

__version__ = "0.1.0"
