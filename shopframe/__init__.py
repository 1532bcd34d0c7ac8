"""shopframe: set-at-a-time analytics for an online clothing shop on Spark.

The package turns the shop's tables (catalogue, customers, carts, orders and
their audit trail) and its raw request log into reports, cleaned snapshots
and replayed state, using only DataFrame and Structured Streaming operators.

Layout:

* ``sources``   typed table reads, request-log parsing and validation
* ``functions`` shared column expressions, ranking, paging and nesting helpers
* ``operators`` DataFrame-to-DataFrame operators by business area
* ``streaming`` Structured Streaming jobs (order state, expiry, notifications)
* ``plans``     ready-to-run jobs taking ``(spark, root)`` that read a folder of
                shop tables and return the result DataFrame
"""

__all__ = ["session"]
