"""A store of token ids: documents in key order, coded in independent, checksummed blocks.

The store is a folder of Parquet files. A row holds a run of whole documents: its place in the
order of all runs, their keys and lengths, the frequency table of their ids, and the coded blocks, each with its own checksum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import broadcast_if_small
from quarry.llm import range_coder
from quarry.llm.bpe import SharedCodec

#: A run ends with the document that fills it up to this many ids.
RUN_IDS = 8_000_000
LARGEST_ID = 65_535
SCHEMA = (
    "run long, n_ids long, keys array<long>, lengths array<long>,"
    " frequencies binary, blocks array<binary>, checksums array<long>"
)


def _run(number: int, keys: list[int], parts: list[np.ndarray]) -> pd.DataFrame:
    ids = np.concatenate(parts)
    frequencies, blocks, checksums = range_coder.encode_ids(ids)
    lengths = [len(p) for p in parts]
    row = [number, len(ids), keys, lengths, frequencies, blocks, checksums]
    return pd.DataFrame([row], columns=["run", "n_ids", "keys", "lengths", "frequencies", "blocks", "checksums"])


def write_token_store(
    docs: DataFrame, codec: SharedCodec, path: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, end each document with ``end_id`` and write all in ascending key order.

    A null text counts as empty, so it has the end id only. Keys are long integers; rows without
    one are left out. An empty table gives an empty store. An id above 65,535 fails the write.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys: list[int] = []
        parts: list[np.ndarray] = []
        size = 0
        number = TaskContext.get().partitionId() << 32  # partitions follow each other in key order
        for batch in batches:
            for k, ids in zip(batch["key"].tolist(), codec.get().encode(batch["text"].tolist())):
                ended = np.append(ids, end_id)
                if ended.max() > LARGEST_ID or ended.min() < 0:
                    raise ValueError(f"document {k} has token ids outside 0 to {LARGEST_ID}")
                keys.append(k)
                parts.append(ended.astype(np.uint16))
                size += len(parts[-1])
                if size >= RUN_IDS:
                    yield _run(number, keys, parts)
                    keys, parts, size = [], [], 0
                    number += 1
        if keys:
            yield _run(number, keys, parts)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInPandas(write, SCHEMA).write.mode("overwrite").parquet(path)


def read_token_store(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per stored document: the key, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` are packed as little-endian
    32-bit numbers, the end id included. A damaged block fails the read.
    """
    runs = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)  # one row per run
    offsets = runs.select("run", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("run_start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                ids = range_coder.decode_ids(run.frequencies, list(run.blocks), list(run.checksums), run.n_ids)
                lengths = np.asarray(run.lengths)
                ends = np.cumsum(lengths)
                packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - lengths, ends)]
                yield pd.DataFrame({"key": run.keys, "start": run.run_start + ends - lengths, "n_tokens": lengths, "ids": packed})

    placed = runs.join(broadcast_if_small(offsets), "run")
    stored = placed.mapInPandas(read, "key long, start long, n_tokens long, ids binary")
    return stored.withColumnRenamed("key", key)
