"""The transaction keys of all loads so far, to check a new load without rereading them.

One row for each load and key says how often the load had it.  The table is bucketed
by key: looking up a new load's keys shuffles these alone, never the stored ones.  It is
partitioned by load, so a load that is repeated replaces its own keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import sql_string
from ledgerflow.sources.catalog import RAW_NAMESPACE, ensure_namespace, table_location

KEY_TABLE = f"{RAW_NAMESPACE}.transaction_keys"


@dataclass(frozen=True)
class KeyTable:
    """``buckets`` is fixed when the table is first written; a bucket of keys should fit a task."""

    spark: SparkSession
    folder: str
    catalog_root: str
    buckets: int = 64

    def _register(self) -> None:
        ensure_namespace(self.spark, RAW_NAMESPACE, f"{self.catalog_root}/{RAW_NAMESPACE}.db")
        known = table_location(self.spark, KEY_TABLE)
        if known and known.removeprefix("file:") == self.folder.removeprefix("file:"):
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {KEY_TABLE}")  # names another folder, whose files stay
        self.spark.sql(
            f"CREATE TABLE {KEY_TABLE} (key BINARY, rows BIGINT, load STRING) USING parquet PARTITIONED BY (load) "
            f"CLUSTERED BY (key) INTO {self.buckets} BUCKETS LOCATION '{self.folder}'")
        self.spark.range(0).write.mode("ignore").parquet(self.folder)  # the folder must exist to be searched
        self.spark.sql(f"MSCK REPAIR TABLE {KEY_TABLE}")  # finds the loads stored by earlier sessions

    def remember(self, staged: DataFrame, load: str) -> None:
        """Store the keys of ``staged`` rows as those of ``load``."""
        self._register()
        counted = staged.groupBy(F.unhex("transaction_id").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {KEY_TABLE} PARTITION (load = {sql_string(load)}) SELECT key, rows FROM {{counted}}",
            counted=counted.repartition(self.buckets, "key"))

    def repeated(self, staged: DataFrame) -> DataFrame:
        """The keys of the new rows ``staged`` that occur more than once in them and all stored
        loads together: ``transaction_id``, ``new_rows`` and ``stored_rows``."""
        self._register()
        new = staged.groupBy(F.unhex("transaction_id").alias("key")).agg(F.count(F.lit(1)).alias("new_rows"))
        stored = self.spark.table(KEY_TABLE).select("key", "rows")
        met = new.join(stored, "key", "left").groupBy("key", "new_rows").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("stored_rows"))
        return met.where("new_rows + stored_rows > 1").select(F.lower(F.hex("key")).alias("transaction_id"), "new_rows", "stored_rows")
