"""tillroll: retail invoice analytics on Apache Spark.

The package turns raw point-of-sale export lines into a cleaned star schema
(calendar, product and customer dimensions, a sales fact table), scores
customers by recency, frequency and monetary value, and computes the
reporting views and dashboard measures on top: revenue trends, product
rankings, cohort retention, lifetime value and period-over-period figures.

Layout:

* ``tillroll.functions``  column expressions shared by every operator
  (parsing, business rules, exact ratios, seeded draws, distributed ranks).
* ``tillroll.sources``    table readers, CSV exports and table writers.
* ``tillroll.operators``  ``DataFrame -> DataFrame`` building blocks.
* ``tillroll.plans``      whole jobs over a folder of tables, one function per
  report or load, each taking ``(spark, tables_dir)``.
* ``tillroll.streaming``  Structured Streaming versions of the load and of
  the incremental reports.
"""

__version__ = "0.1.0"
