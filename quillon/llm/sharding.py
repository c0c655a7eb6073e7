"""Split a corpus into shards of nearly equal size."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillon.session import stage_table
from quillon.sources.tables import read_table

SHARDS = 24
RANGES_PER_SHARD = 256
DRAWS_PER_RANGE = 16
ROW_BYTES = 8


def _splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys that cut ``rows`` into about ``ranges`` ranges of equal bytes.

    Each row is drawn once for every ``total / (ranges * DRAWS_PER_RANGE)`` of its
    bytes, the rest by chance, so the sample has a fixed expected size.  Chance comes
    from a hash, which makes the draw repeatable.
    """
    share = F.col("size") * (ranges * DRAWS_PER_RANGE / max(total, 1))
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.select("key", F.floor(share + chance).alias("draws")).filter("draws > 0")
    sample = drawn.groupBy("key").agg(F.sum("draws").alias("draws")).orderBy("key").toPandas()
    reached = sample.draws.astype("int64").cumsum().to_numpy()
    at = np.searchsorted(reached, np.arange(1, ranges) * reached[-1] / ranges, side="right") if len(reached) else []
    return np.unique(sample.key.to_numpy(np.int64)[at])


def _deal(cells: list, shards: int, share: float) -> list[tuple[int, int, int, int]]:
    """``(range, part, shard, first slot)`` of every cell; a range is dealt whole if a shard has room for it."""
    ranges = defaultdict(list)
    for cell in sorted(cells, key=lambda c: (c.range, c.part)):
        ranges[cell.range].append(cell)
    queue = [(-sum(c.bytes for c in parts), number, 0, parts) for number, parts in ranges.items()]
    heapq.heapify(queue)
    lightest, slots, dealt = [(0, s) for s in range(shards)], [0] * shards, []
    while queue:
        size, number, _, parts = heapq.heappop(queue)
        filled, shard = lightest[0]
        if len(parts) > 1 and filled - size > share:
            for c in parts:
                heapq.heappush(queue, (-c.bytes, number, c.part, [c]))
            continue
        heapq.heapreplace(lightest, (filled - size, shard))
        for c in parts:
            dealt.append((number, c.part, shard, slots[shard]))
            slots[shard] += c.rows
    return dealt


def assign_shards(docs: DataFrame, shards: int = SHARDS, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """Rows ``(doc_id, size, text_crc32, shard, slot)``: one for each row of ``docs``.

    Shards have nearly equal bytes.  ``size`` is the bytes of the text (none if null)
    and 8 for the row.  ``slot`` counts the rows of a shard from 0.

    Equal texts share a shard, unless their bytes no longer fit into the emptiest one.
    The key is a hash of the text.  A size-weighted sample of keys gives boundaries of
    ranges with about equal bytes.  A text whose copies hold more than a range's share
    is a range of its own, in parts by ``doc_id``.  The largest ranges are dealt first,
    each to the shard with the fewest bytes; one that would fill a shard beyond its
    share is dealt in parts.  Only the sample, the keys of such texts and the ranges'
    totals come to the driver; their number is set by ``shards * ranges_per_shard``, not
    by the data.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    rows = stage_table(rows, "document-sizes")
    total, ranges = rows.agg(F.sum("size")).first()[0] or 0, shards * ranges_per_shard
    splitters = rows.sparkSession.sparkContext.broadcast(_splitters(rows, total, ranges))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters.value, keys.to_numpy(), side="right").astype(np.int32))

    target = max(1, total // ranges)
    large = rows.groupBy("key").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > target).collect()
    own = [(r.key, ranges + n, -(-r.bytes // target)) for n, r in enumerate(sorted(large))]
    # Fewer texts than ranges can be that large, so the joined tables are small.
    owned = rows.join(F.broadcast(rows.sparkSession.createDataFrame(own, "key long, own int, parts int")), "key", "left")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)).cast("int")
    cells = owned.withColumns({"range": F.coalesce("own", range_of("key")), "part": part}).drop("own", "parts")
    sizes = cells.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    dealt = _deal(sizes, shards, total / shards)
    places = rows.sparkSession.createDataFrame(dealt, "range int, part int, shard int, first_slot long")
    order = Window.partitionBy("range", "part").orderBy("doc_id", "key")
    return cells.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(places), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a slot for every document: 24 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
