"""Keyed upserts: merge records into a table, one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(table: DataFrame | None, records: DataFrame, key: str, order: Column) -> DataFrame:
    """``table`` with ``records`` merged: of the rows that share ``key``, the one with the largest ``order``.

    Of rows equal in ``order`` a record replaces the table's row.  Merging the
    same records again leaves the table as it is, so a run that stopped can
    simply be repeated.  A NULL key is a key like any other.
    """
    rows = records.withColumn("_new", F.lit(1))
    if table is not None:
        rows = table.withColumn("_new", F.lit(0)).unionByName(rows)
    others = [c for c in records.columns if c != key]
    return (rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(order, "_new")).alias("_last"))
            .select(*[F.col(key) if c == key else F.col(f"_last.{c}").alias(c) for c in records.columns]))
