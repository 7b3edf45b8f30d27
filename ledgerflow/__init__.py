"""ledgerflow: bank-statement analytics on Apache Spark.

Statement workbooks of many accounts are ingested (header check, typing,
in-file deduplication, cleaning, a per-file raw-table contract), appended to
a raw transaction table, standardised and classified as income, expense or
savings transfer, and published as a star schema with monthly reports,
gated by data-quality checks.  Batch and streaming share the same
DataFrame transforms.

Layout:

* ``functions``  -- Column-level helpers (parsing, trimming, keys, calendar).
* ``operators``  -- DataFrame -> DataFrame transforms, no I/O.
* ``sources``    -- reading and writing tables, snapshots, the raw table.
* ``plans``      -- ready-to-run jobs and reports over a table directory.
* ``streaming``  -- the statement inbox as a Structured Streaming job.
"""

from ledgerflow.profile import StatementProfile, DEFAULT_PROFILE

__all__ = ["StatementProfile", "DEFAULT_PROFILE"]
