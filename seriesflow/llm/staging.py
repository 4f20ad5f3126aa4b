"""Tables that a job writes once and reads several times, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seriesflow.session import new_workspace


class Stage:
    """A folder of this run's own under ``spark.checkpoint.dir``.

    Staged tables cut the lineage: a lost executor costs a re-read, not a recomputation,
    and every reader sees the same rows.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, new_workspace(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
