"""Intermediate tables in the shared working folder.

Multi-step operators write what they reuse as Parquet where every executor can read it, so a
lost executor costs one task, not the whole chain of steps, and plans stay short.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedload.session import work_dir


class Staging:
    """Writes tables below a folder of its own and removes those that are no longer needed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{work_dir(spark)}/llm-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written once and read back."""
        path = f"{self.root}/{len(self._made)}-{uuid.uuid4().hex[:8]}"
        self._made.add(path)
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        kept._staged_at = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` of this object returned and nothing reads any more."""
        for table in tables:
            path = getattr(table, "_staged_at", None)
            if path in self._made:
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
