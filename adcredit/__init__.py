"""adcredit: paid-traffic attribution and campaign analytics on Apache Spark.

The package credits sales leads and revenue to the visits that brought them
(last paid click and several alternatives), sets that against advertising
spend from the ad platforms, and reports traffic, funnel conversion, profit and
return on spend.  Every report is a lazy DataFrame plan built from built-in
Spark SQL operators, so Catalyst prunes columns, pushes filters into the
Parquet scan and chooses join strategies.

Layout:

* ``sources``   - table schemas, checked readers, writers and CSV export
* ``functions`` - column expressions: business rules, calendar, exact ratios
* ``operators`` - DataFrame -> DataFrame building blocks (attribution, spend,
  funnel, traffic, multi-touch credit, profiling)
* ``plans``     - the runnable jobs: ``job(spark, tables_dir) -> DataFrame``
* ``streaming`` - Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
