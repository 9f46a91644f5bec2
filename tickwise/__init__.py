"""tickwise: daily equity data and signal research as Spark DataFrame jobs.

The package lands vendor pulls in an append-only Parquet zone where the latest
pull wins, rebuilds point-in-time index membership from a change log, plans
incremental loads, reports coverage and data quality, and tests trading signals
(decile spreads, Newey-West statistics, placebo shuffles, a locked holdout).

Layout:

* ``tickwise.schemas``     declared Spark schemas of every stored table
* ``tickwise.sources``     readers and writers: tables, landing zone, HTML pages
* ``tickwise.functions``   column expressions (ticker cleaning, date parsing, NaN)
* ``tickwise.operators``   DataFrame -> DataFrame building blocks
* ``tickwise.plans``       end-to-end jobs that read a table folder and write results
* ``tickwise.streaming``   Structured Streaming forms of the batch operators
* ``tickwise.jobs``        one ``(spark, root)`` function per named job
"""

__all__ = ["schemas"]
