"""Keyed tables maintained by streaming micro-batches or repeated batch merges.

``ChangelogTable`` is the sink of a ``foreachBatch`` query: every micro-batch writes the rows it
changed into its own folder ``batch_id=N``, replacing that folder if the batch is replayed after a
restart. The current table is the newest row per key, so the result is exactly-once even though
the sink itself only appends. Now and then a batch also stores the whole table, and readers start
from there, so a read does not slow down with the number of batches.

``VersionedTable`` serves idempotent merges: each merge writes only what it adds as a new numbered
version and then records it in a small commit log. Readers only see committed versions, so a merge
that dies half-way leaves no trace and can simply be rerun. Every so often a version also takes in
the versions before it, so readers open few folders however many merges there were.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class ChangelogTable:
    """An upserted table keyed by ``keys``, written as one folder per micro-batch.

    Every ``compact_every``-th batch also stores the whole table as it is after that batch.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 50):
        self.path = path.rstrip("/")
        self.whole_path = f"{self.path}_whole"
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            whole = self.read(batch.sparkSession)
            whole.write.mode("overwrite").parquet(f"{self.whole_path}/batch_id={batch_id}")

    def _since_whole(self, spark: SparkSession, changes: DataFrame) -> DataFrame:
        """The newest whole table that is surely complete, and all changes after it.

        A batch starts only when the one before it is done. So a whole table is complete once
        changes of a later batch exist.
        """
        try:
            wholes = spark.read.parquet(self.whole_path)
        except AnalysisException:
            return changes
        latest = changes.agg(F.max("batch_id")).first()[0]
        base = wholes.where(F.col("batch_id") < F.lit(latest)).agg(F.max("batch_id")).first()[0]
        if base is None:
            return changes
        return wholes.where(F.col("batch_id") == base).unionByName(changes.where(F.col("batch_id") > base))

    def read(
        self, spark: SparkSession, empty_schema: str | None = None, before: int | None = None
    ) -> DataFrame | None:
        """The newest row per key; before the first batch, an empty frame of ``empty_schema``
        (or ``None`` when no schema is given). With ``before``, only batches of lower number count."""
        try:
            log = spark.read.parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], empty_schema) if empty_schema else None
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        current = self._since_whole(spark, log) if before is None else log.where(F.col("batch_id") < before)
        latest = current.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("row")
        )
        return latest.select(*self.keys, *[F.col(f"row.{c}").alias(c) for c in values])


class VersionedTable:
    """A set of named parts grown by numbered versions, committed through a small commit log.

    A merge writes every part of version ``N`` into ``<path>/<part>/version=N`` and only then
    appends ``N`` to the commit log, so readers never see a half-written merge.

    Version ``N`` holds what merge ``N`` added. If ``N`` is a multiple of ``fanout``, it also holds
    the ``fanout`` versions up to it, and so on for the powers of ``fanout``. A row is thus written
    once per power, and a reader opens fewer than ``fanout`` folders per power. ``superseded`` lists
    the folders that readers no longer open. ``fanout`` must not change in the life of a table.
    """

    def __init__(self, path: str, fanout: int = 16):
        self.path = path.rstrip("/")
        self.fanout = fanout

    def committed(self, spark: SparkSession) -> list[tuple[int, str]]:
        """``(version, label)`` of every committed version (one small row per merge)."""
        try:
            log = spark.read.parquet(f"{self.path}/_commits")
        except AnalysisException:
            return []
        return sorted((r["version"], r["label"]) for r in log.collect())

    def _latest(self, spark: SparkSession) -> int:
        return max((v for v, _ in self.committed(spark)), default=0)

    def _span(self, version: int) -> int:
        """How many merges a version holds: the largest power of ``fanout`` that divides it."""
        span = 1
        while version % (span * self.fanout) == 0:
            span *= self.fanout
        return span

    def _cover(self, upto: int, after: int = 0) -> list[int]:
        """The fewest versions that hold the merges from ``after + 1`` to ``upto``."""
        found = []
        while upto > after:
            found.append(upto)
            upto -= self._span(upto)
        return found

    def superseded(self, spark: SparkSession) -> list[int]:
        """Versions that later ones have taken in. Their folders may go once no reader is left in them."""
        latest = self._latest(spark)
        return sorted(set(range(1, latest + 1)) - set(self._cover(latest)))

    def _rows(self, spark: SparkSession, part: str, schema: str | StructType, versions: Sequence[int]) -> DataFrame:
        empty = spark.createDataFrame([], schema)
        if not versions:
            return empty
        # Read from the part's root so the version (and any layout column) folders are seen as
        # partitions of one table, then keep the declared columns.
        paths = [f"{self.path}/{part}/version={v}" for v in versions]
        rows = spark.read.option("basePath", f"{self.path}/{part}").schema(empty.schema).parquet(*paths)
        return rows.select(*empty.columns)

    def read(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        """Rows that all committed merges added to ``part``, some of them combined already."""
        return self._rows(spark, part, schema, self._cover(self._latest(spark)))

    def commit(
        self,
        spark: SparkSession,
        parts: Mapping[str, DataFrame],
        label: str,
        partition_by: Mapping[str, Sequence[str]] | None = None,
        combine: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ) -> int:
        """Write every part as the next version, then record it; returns the version number.

        ``partition_by`` names, per part, columns to lay the version out by, so that readers
        filtering on them only open the matching folders. ``combine`` says, per part, how the rows of
        several merges become fewer; without it all of them are kept.
        """
        version = self._latest(spark) + 1
        earlier = self._cover(version - 1, after=version - self._span(version))
        for name, rows in parts.items():
            layout = (partition_by or {}).get(name)
            if earlier:
                rows = rows.unionByName(self._rows(spark, name, rows.schema, earlier))
                rows = combine[name](rows) if combine and name in combine else rows.hint("rebalance", *(layout or ()))
            writer = rows.write.mode("overwrite")
            if layout:
                writer = writer.partitionBy(*layout)
            writer.parquet(f"{self.path}/{name}/version={version}")
        entry = spark.createDataFrame([(version, label)], "version int, label string")
        entry.write.mode("append").parquet(f"{self.path}/_commits")
        return version
