"""vitrina: a Spark-native catalog engine for one online shop's crawl data.

It turns stored shop pages into a relational catalog (categories, product
links, products, sizes), keeps that catalog current with keyed merges and
cascading deletes, reports crawl progress per category, and exports repriced
shop-import feeds.  Every job is a DataFrame plan over Parquet tables; HTML is
parsed once per document inside Arrow-batched Python workers.

Layout:

* ``vitrina.sources``    typed table scans and the versioned catalog store
* ``vitrina.functions``  Column expressions (prices, text rules) and the HTML helper
* ``vitrina.operators``  table operators: extraction, merges, reports, feed
* ``vitrina.plans``      multi-stage jobs: crawl passes and feed exports
* ``vitrina.streaming``  Structured Streaming versions of the crawl loops
* ``vitrina.jobs``       one callable per named job, taking ``(spark, root)``
"""

__version__ = "0.1.0"
