"""Retail point-of-sale analytics on Spark.

The library turns raw order, line and catalogue extracts of a grocery store
into a checked snowflake warehouse and reports on it. Every step is a
DataFrame function, so Catalyst plans the whole chain from the Parquet scans
to the final aggregate.

Subpackages:

* ``sources``   - declared schemas, extract readers and table writers
* ``functions`` - scalar column helpers (calendar, money, ratios)
* ``operators`` - table-level operators (row edits, integrity checks,
  windows, ranking, sketches, market baskets)
* ``plans``     - the warehouse build steps, reports and batch jobs
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

from larder.plans.rules import StoreRules

__all__ = ["StoreRules"]
