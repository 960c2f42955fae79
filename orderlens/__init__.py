"""orderlens: order, return and fulfilment analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - typed readers for the stored tables, the order feed, the
  catalogue sheet, hand-edit requests and carrier replies.
* ``functions`` - column expressions shared by many jobs (order time,
  labels, thickness keys, IST days, wildcard patterns, rates).
* ``operators`` - DataFrame-to-DataFrame building blocks (rollups,
  breakdowns, rankings, merges, checks).
* ``plans``     - the runnable jobs: each takes ``(spark, folder)`` and
  returns the result DataFrame of one report, list, export or table update.
* ``streaming`` - the continuous order sync and the confirmation outbox.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
