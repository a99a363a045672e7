"""Stores that only grow, and their compaction.

Appends add files and never remove any.  Where a later version of a key supersedes the
earlier ones, readers take the newest.  Compaction writes what readers see, in files of a
good size, as a new *generation* of the store, and then names it the current one:

- readers at work keep reading the files of the generation they began with;
- a stop before the new generation is named leaves the old one current, and the next
  compaction writes the new one again from the start;
- files of past generations go with the next :func:`retire`, when no reader needs them.

Newest versions stay, so one that arrives late and is older still loses.  Run one writer, be
it an append or a compaction, per store at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.operators.joins import SizedSide
from fxledger.plans import storage
from fxledger.schema import struct_of

_GENERATIONS = struct_of([("generation", T.LongType()), ("retired", T.BooleanType())])


@dataclass(frozen=True)
class GrowingStore:
    """A Parquet store at ``root``.

    All rows with the highest ``version`` of their ``key`` are current; nulls are lowest.
    Without a key, all rows are.
    """

    root: str
    schema: T.StructType
    key: str | None = None
    version: str | None = None

    def append(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        rows.select(*self.schema.fieldNames()).write.mode("append").parquet(self._folder(self.generation(spark)))

    def stored(self, spark: SparkSession) -> DataFrame:
        """All rows that the current generation holds, superseded ones included."""
        folder = self._folder(self.generation(spark))
        storage.ensure_store(spark, folder, self.schema)
        return spark.read.schema(self.schema).parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        rows = self.stored(spark)
        if self.key is None:
            return rows
        newest = rows.groupBy(self.key).agg(F.max(self.version).alias("newest")).withColumnRenamed(self.key, "its_key")
        same = F.col(self.key).eqNullSafe(F.col("its_key")) & F.col(self.version).eqNullSafe(F.col("newest"))
        # A version that was appended twice has the same rows twice.
        found = rows.join(SizedSide.of(newest).side(), same).select(*self.schema.fieldNames())
        return found.distinct()

    def compact(self, spark: SparkSession) -> None:
        """Write the current rows as a new generation and make it the current one."""
        old = self.generation(spark)
        self.read(spark).hint("rebalance").write.mode("overwrite").parquet(self._folder(old + 1))
        self._note(spark, old + 1, False)

    def retire(self, spark: SparkSession) -> None:
        """Empty the generations before the current one; no reader may be at work on them."""
        notes = self._notes(spark).collect()
        current = max((note["generation"] for note in notes), default=0)
        for old in sorted(set(range(current)) - {note["generation"] for note in notes if note["retired"]}):
            spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self._folder(old))
            self._note(spark, old, True)

    def generation(self, spark: SparkSession) -> int:
        return self._notes(spark).agg(F.max("generation")).first()[0] or 0

    def _folder(self, generation: int) -> str:
        return f"{self.root}/generation-{generation}"

    def _notes(self, spark: SparkSession) -> DataFrame:
        storage.ensure_store(spark, f"{self.root}/generations", _GENERATIONS)
        return spark.read.schema(_GENERATIONS).parquet(f"{self.root}/generations")

    def _note(self, spark: SparkSession, generation: int, retired: bool) -> None:
        note = spark.createDataFrame([(generation, retired)], _GENERATIONS)
        note.coalesce(1).write.mode("append").parquet(f"{self.root}/generations")
