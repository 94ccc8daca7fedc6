"""Helpers shared by the corpus operators: written tables, content keys and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import scratch_dir

BROADCAST_ROWS = 200_000
"""A side of a join is broadcast only when a count shows at most this many short rows."""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later jobs then start from files that survive a lost executor instead of
    computing the rows again.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_key(text: Column) -> Column:
    """A 128-bit digest: rows with equal texts share it, whatever their ids."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def packed(df: DataFrame, *apart: str) -> Column:
    """All columns but ``apart`` as one struct, so that working columns cannot clash with them."""
    return F.struct(F.lit(None).cast("int").alias("_"),
                    *(F.col(f"`{c}`") for c in df.columns if c not in apart)).alias("row")


def unpacked(df: DataFrame, *apart: str) -> list[Column]:
    """The columns that ``packed`` put away, in their order."""
    return [F.col("row").getField(c).alias(c) for c in df.columns if c not in apart]


def sized_join(large: DataFrame, written: DataFrame, on: str, how: str) -> DataFrame:
    """Join with a written table, broadcast if it is small, else shuffled on the key."""
    small = written.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return large.join(F.broadcast(written) if small else written.hint("merge"), on, how)
