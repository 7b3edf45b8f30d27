"""Relational databases over JDBC.

Writes append in parallel (one connection per task, batched inserts);
reads split a numeric or date column's range into partitions so every
executor reads its own slice.  The range bounds come from a single
aggregate query pushed down to the database.  The driver class of the
target database must be on the Spark classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """Connection settings: host, port, database, user and password."""

    host: str
    port: int
    database: str
    user: str
    password: str
    subprotocol: str = "postgresql"
    driver: str | None = None

    @property
    def url(self) -> str:
        return f"jdbc:{self.subprotocol}://{self.host}:{self.port}/{self.database}"

    def properties(self) -> dict[str, str]:
        props = {"user": self.user, "password": self.password}
        if self.driver:
            props["driver"] = self.driver
        return props


def append_table(df: DataFrame, db: Database, table: str, partitions: int = 8, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` by column name with ``partitions``
    parallel writers."""
    (
        df.repartition(partitions)
        .write.format("jdbc")
        .option("url", db.url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**db.properties())
        .mode("append")
        .save()
    )


def read_table_in_ranges(
    spark: SparkSession, db: Database, table: str, column: str, partitions: int = 8
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column``.

    Spark's range partitioning keeps rows outside the bounds in the first
    and last partitions, so the bounds only balance the work; no row is
    lost."""
    bounds = (
        spark.read.format("jdbc")
        .option("url", db.url)
        .option("query", f"SELECT min({column}) AS lo, max({column}) AS hi FROM {table}")
        .options(**db.properties())
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").option("url", db.url).option("dbtable", table).options(**db.properties())
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", partitions)
        .load()
    )
