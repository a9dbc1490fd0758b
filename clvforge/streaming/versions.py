"""Tables of current rows that a stream replaces group by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import sinks

COMPACT_EVERY = 20  # batches


class VersionedTable:
    """Rows in groups named by ``key``; a batch writes all rows of the groups it changes.

    A group's latest version counts, so its former rows are replaced at once, and
    a batch that is run again after a failure writes the same version anew.  Every
    ``COMPACT_EVERY`` batches the whole table is written, and readers need nothing
    older.
    """

    def __init__(self, path: str, key: str, schema: str | T.StructType):
        self.path, self.key = path, key
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def rows(self, spark: SparkSession, before: int = 1 << 62) -> DataFrame:
        """The current rows, as of the batches below ``before``."""
        stored = T.StructType([*self.schema, T.StructField(sinks.BATCH_COL, T.LongType())])
        versions = sinks.committed_before(spark, self.path, before, stored)
        last = versions.agg(F.max(sinks.BATCH_COL)).first()[0] if versions is not None else None
        if last is None:
            return spark.createDataFrame([], self.schema)
        versions = versions.filter(F.col(sinks.BATCH_COL) >= last - last % COMPACT_EVERY)
        latest = versions.groupBy(F.col(self.key).alias("_key")).agg(F.max(sinks.BATCH_COL).alias("_latest"))
        current = versions.join(latest, (F.col(self.key) == F.col("_key")) & (F.col(sinks.BATCH_COL) == F.col("_latest")), "left_semi")
        return current.select(self.schema.names)

    def replace(self, changed: DataFrame, known: DataFrame, batch_id: int) -> None:
        """Write ``changed``, all rows of the changed groups, in place of those in ``known``."""
        if batch_id % COMPACT_EVERY == 0:
            changed = changed.unionByName(known.join(changed.select(self.key).distinct(), self.key, "left_anti"))
        sinks.write_batch(changed.select(self.schema.names), self.path, batch_id)
