"""shelfrank: daily advertising product recommendations on Spark.

From product page views and ad impressions/clicks, shelfrank ranks each active
advertiser's products by views and by click-through rate over a trailing window,
publishes the rankings to an append-only or idempotent history store, answers
recommendation, statistics and history lookups over that store, audits the store
and the raw logs, and keeps the same results current from streams.

Layout:

* ``sources``   readers with declared schemas (Parquet, CSV, JDBC) and generators
* ``functions`` column expressions shared by the jobs (dates, event types, nesting)
* ``operators`` DataFrame -> DataFrame building blocks (active filter, scoring, top-k,
  current history)
* ``plans``     end-to-end jobs and queries, each a function of ``(spark, data_dir)``
* ``sinks``     partitioned Parquet publishing and JDBC export
* ``streaming`` Structured Streaming versions of ingest, counts and rankings
* ``models``    learned alternatives: CTR priors, click model, views forecast
"""

__version__ = "0.1.0"
