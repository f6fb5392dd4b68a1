"""Spark analytics for second-hand fashion marketplace data.

The package starts from data a collector has already landed (catalog, search and
product-sheet response pages, product-page HTML, price lists and lookup tables)
and turns it into typed listing tables, condition grades, incremental collection
state and price reports, all as DataFrame plans that Spark distributes.

Layout:
    sources    reading landed tables, CSV round trips, snapshots and archives
    functions  column expressions (JSON access, numeric coercion, grades, URLs, stamps)
    operators  DataFrame-to-DataFrame transforms for each feed
    plans      end-to-end jobs taking ``(spark, base_dir)``
    streaming  Structured Streaming versions of the incremental jobs
"""
