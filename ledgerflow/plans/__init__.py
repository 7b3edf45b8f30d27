"""Ready-to-run jobs and reports.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` is a
table directory holding ``export_files``, ``export_rows``, ``ledger_raw``
and ``ledger_raw_v1``, and returns a DataFrame.  Functions that write
(snapshots, the raw table, marts, streams) work in a new folder under the
session's shared checkpoint directory and return what they read back.
"""
