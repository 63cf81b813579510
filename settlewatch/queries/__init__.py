"""Named queries: every job and report as a function of ``(spark, data_dir)``.

``data_dir`` points to a recording, which contains the tables listed in ``settlewatch.sources.recording``.
Reports also accept a warehouse path, in which case they read its stored tables. Queries that write tables
use a new scratch warehouse, so they can safely run alongside a live deployment. Queries that can be
expressed in SQL have a ``.sql`` file of the same name next to them.
"""
