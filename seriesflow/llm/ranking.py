"""Ranks within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, keys: list[str], order: list[str], name: str = "rank", parts: int = 256) -> DataFrame:
    """Add a rank from 0, without gaps, among the rows equal in ``keys`` (which hold no nulls).

    A group is cut into ``parts`` by a hash of the ``order`` columns; ranks are counted within
    each part and shifted by the sizes of the parts before it. ``order`` must identify a row.
    ``df`` is read twice, so it should be a stored table.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    upto = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        df.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
        .select(*keys, "_part", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) - 1
    return (
        df.withColumn("_within", within).join(before, [*keys, "_part"])
        .withColumn(name, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")
    )
