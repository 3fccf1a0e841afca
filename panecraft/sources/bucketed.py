"""A keyed table in buckets: a merge rewrites only the buckets that its rows fall in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join_path

BUCKETS = 64


class BucketedTable:
    """Rows grouped by ``key``, merged batch by batch by ``combine``.

    ``combine`` takes rows with a ``bucket`` column and returns the same columns
    with fewer rows: one for each group, whatever the order and however often a
    row was merged before. So a batch that is repeated after a failure changes
    nothing. Every merge writes the buckets it touches to a folder of its own,
    then an index of which folder holds each bucket's latest state. Readers use
    the latest complete index; files of earlier merges are left in place.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str,
                 combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.folder, self.key, self.combine, self.buckets = spark, folder, key, combine, buckets
        self.schema = schema

    def _last(self, before: int | None = None) -> int | None:
        """The last batch with a complete index, or the last one before ``before``."""
        paths = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        root = paths.Path(join_path(self.folder, "index"))
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []
        batches = sorted((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), reverse=True)
        return next((b for b in batches if (before is None or b < before)
                     and files.exists(paths.Path(join_path(self.folder, "index", f"batch={b}", "_SUCCESS")))), None)

    def _index(self, batch_id: int | None) -> dict[int, int]:
        """The batch that last wrote each bucket, as of ``batch_id``: at most one entry a bucket."""
        if batch_id is None:
            return {}
        path = join_path(self.folder, "index", f"batch={batch_id}")
        return {r.bucket: r.written for r in self.spark.read.schema("bucket int, written long").parquet(path).collect()}

    def _read(self, index: dict[int, int]) -> DataFrame:
        """The rows of the given buckets, with their ``bucket``."""
        if not index:
            return self.spark.createDataFrame([], f"{self.schema}, bucket int")
        paths = [join_path(self.folder, "data", f"batch={written}", f"bucket={bucket}")
                 for bucket, written in sorted(index.items())]
        return self.spark.read.schema(self.schema).parquet(*paths).withColumn("bucket", self._bucket())

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of one batch; later batches have higher numbers."""
        new = self.combine(rows.withColumn("bucket", self._bucket())).persist()
        try:
            touched = {r.bucket for r in new.select("bucket").distinct().collect()}
            before = self._index(self._last(batch_id))
            old = self._read({b: w for b, w in before.items() if b in touched})
            if touched:
                (self.combine(new.unionByName(old).repartition("bucket"))
                 .write.mode("overwrite").partitionBy("bucket").parquet(join_path(self.folder, "data", f"batch={batch_id}")))
        finally:
            new.unpersist()
        index = sorted((before | dict.fromkeys(touched, batch_id)).items())
        (self.spark.createDataFrame(index, "bucket int, written long").coalesce(1)
         .write.mode("overwrite").parquet(join_path(self.folder, "index", f"batch={batch_id}")))

    def read(self) -> DataFrame:
        """The table after the last complete merge."""
        return self._read(self._index(self._last())).drop("bucket")
