"""Versions of a saved model in one folder, and which of them is published.

Every model gets a folder of its own, so no version is ever overwritten. The
published one is the latest row of a small append-only table: it changes when
that row's file is committed, in one step, and a run that fails before leaves
the published version as it was.
"""

from __future__ import annotations

import uuid

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "sequence long, model_path string, published_at timestamp"


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def save(self, model: MLWritable) -> str:
        """Save a model as a new version, published or not; returns its path."""
        path = f"{self.path}/versions/{uuid.uuid4().hex}"
        model.write().save(path)
        return path

    def history(self) -> DataFrame:
        """All publications, oldest first by ``sequence``."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/published")
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], _PUBLISHED)
        return self.spark.read.schema(_PUBLISHED).parquet(f"{self.path}/published")

    def published(self) -> str | None:
        """Path of the published model, None before the first publication."""
        return self.history().agg(F.max_by("model_path", "sequence")).first()[0]

    def publish(self, model_path: str) -> None:
        """Make a saved model, here or elsewhere, the published one."""
        following = self.history().agg((F.coalesce(F.max("sequence"), F.lit(0)) + 1).alias("sequence"))
        row = following.select("sequence", F.lit(model_path).alias("model_path"), F.current_timestamp().alias("published_at"))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/published")
