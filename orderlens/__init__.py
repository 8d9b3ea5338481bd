"""orderlens: Spark jobs for marketplace order analytics.

The package turns the raw marketplace export (orders, order lines, buyers,
sellers, products, category names, postcode points, reviews, payments and
seller logins) into analysis tables: a denormalised order-line table, customer
recency/frequency/monetary scores and segments, customer clusters and the
per-seller views built on them, a category landscape, monthly sales series with
forecasts, seller reports, data-quality checks and incremental (streaming)
maintenance of the main tables.

Layout:

* ``sources``    - declared schemas, table loading, CSV ingest, typed orders
* ``functions``  - reusable Column expressions (null tokens, dates, buckets, ...)
* ``operators``  - DataFrame -> DataFrame building blocks (joins, ranking, ...)
* ``plans``      - the named jobs: each takes ``(spark, data_dir)`` and returns
                   a DataFrame
* ``streaming``  - Structured Streaming and merge-based incremental jobs
"""

__version__ = "0.1.0"
