"""Exact inner-product search with a bit-sliced index."""

from __future__ import annotations

import heapq
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillon.llm.batches import prepare
from quillon.session import stage_table
from quillon.sources.tables import read_table

SCALE = 256
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 4096
# Of vectors with components up to this, and up to 32,768 of them, every score fits a long.
LARGEST = 2**24 - 1
_NAMES = ["ids", "dims", "low", "bits", "slices"]


def _all_components(test) -> Column:
    """Whether a vector has an id and components, and all of them pass ``test``; a null doesn't."""
    passes = lambda x: F.coalesce(test(x.cast("double")), F.lit(False))
    return F.col("vec_id").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False)) & F.coalesce(F.forall("embedding", passes), F.lit(False))


def _indexable() -> Column:
    return _all_components(lambda x: ~F.isnan(x) & (F.abs(SCALE * x) <= LARGEST))


def quantise(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the components as ``floor(256 * x)``, of the vectors that the index takes.

    Vectors that are null, empty or hold a null or non-finite component are left out,
    and so are those with a very large component, which ``nearest`` compares without the index.
    """
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    return vectors.filter(_indexable()).select("vec_id", scaled.alias("v"))


def _slice_block(table: pa.Table) -> pa.Table:
    """Turn the rows of one block into bitmaps: for each component and binary digit, the rows that have it set."""
    rows = []
    sizes = table.column("v").combine_chunks().value_lengths().to_numpy()
    for dims in np.unique(sizes):
        part = table.filter(pa.array(sizes == dims))
        values = part.column("v").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        low = int(values.min())
        above = (values - low).astype(np.uint64).T
        bits = int(above.max()).bit_length()
        digits = (above[:, None, :] >> np.arange(bits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
        padding = -digits.shape[2] % 64
        packed = np.packbits(np.pad(digits.astype(np.uint8), ((0, 0), (0, 0), (0, padding))), axis=2, bitorder="little")
        rows.append((part.column("vec_id").to_numpy().tobytes(), int(dims), low, bits, packed.tobytes()))
    types = [pa.binary(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], _NAMES)


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Bit-sliced index over all ``(vec_id, v)`` rows, one row for each block of about ``block_rows`` vectors."""
    prepare(vectors.sparkSession)
    blocks = -(-vectors.count() // block_rows) or 1
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    sliced = dealt.groupBy("block").applyInArrow(_slice_block, "ids binary, dims int, low long, bits int, slices binary")
    return stage_table(sliced, "bit-sliced-vectors")


def _add_up(levels: list[np.ndarray]) -> np.ndarray:
    """Sum bitmaps by place value: ``levels[w]`` holds bitmaps that count ``2 ** w`` for their rows.

    Three bitmaps at a time become a sum bitmap here and a carry one level up.
    """
    slices, carries = [], []
    w = 0
    while w < len(levels) or carries:
        stack = np.concatenate([*levels[w : w + 1], *carries])
        carries = []
        while len(stack) > 1:
            third = max(1, len(stack) // 3)
            a, b = stack[:third], stack[third : 2 * third]
            odd = a ^ b
            if len(stack) == 2:
                carries.append(a & b)
                stack = odd
            else:
                c = stack[2 * third : 3 * third]
                carries.append((a & b) | (c & odd))
                stack = np.concatenate((odd ^ c, stack[3 * third :]))
        slices.append(stack[0] if len(stack) else np.zeros(stack.shape[1], np.uint64))
        w += 1
    return np.array(slices)


class _Block:
    """One block of the index, ready to score queries."""

    def __init__(self, ids: bytes, dims: int, low: int, bits: int, slices: bytes):
        self.ids, self.dims, self.low, self.bits = np.frombuffer(ids, np.int64), dims, low, bits
        self.words = -(-len(self.ids) // 64)
        self.slices = np.frombuffer(slices, np.uint64).reshape(dims, bits, self.words)
        self.rows = self._bitmap(np.ones(len(self.ids), bool))

    def _bitmap(self, flags: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(flags, (0, 64 * self.words - len(flags))), bitorder="little").view(np.uint64)

    def _members(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def top(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(vec_id, score)`` of the block, ties to the smaller id."""
        # A negative weight times a value is its size times the value's complement,
        # but for a constant, so that all that is added up is positive.
        top_value = (1 << self.bits) - 1
        constant = int(query.sum()) * self.low + int(query[query < 0].sum()) * top_value
        signed = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        size = np.abs(query)
        digits = int(size.max()).bit_length()
        levels = [np.zeros((0, self.words), np.uint64) for _ in range(max(1, digits + self.bits - 1))]
        for w in range(len(levels)):
            parts = [signed[(size >> j) & 1 == 1, w - j] for j in range(max(0, w - self.bits + 1), min(digits, w + 1))]
            levels[w] = np.concatenate([levels[w], *parts])
        slices = _add_up(levels)
        open_rows = self.rows & ~self._bitmap(self.ids == query_id)
        sure = np.zeros_like(open_rows)
        need = k
        for digit in slices[::-1]:
            ahead = open_rows & digit
            n = int(np.bitwise_count(ahead).sum())
            if n > need:
                open_rows = ahead
            else:
                sure |= ahead
                open_rows &= ~digit
                need -= n
        # The rows still open all have the same score.
        ties = self._members(open_rows)
        rows = np.concatenate((self._members(sure), ties[np.argsort(self.ids[ties])][:need]))
        set_bits = (slices[:, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)
        return [(int(self.ids[r]), constant + sum(int(b) << w for w, b in enumerate(s))) for r, s in zip(rows, set_bits.T)]


def search(index: DataFrame, queries: DataFrame, k: int = 5, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the highest inner product.

    A vector isn't compared with its own ``vec_id`` or with vectors of another length.
    Ties go to the smaller ``vec_id``.  A query with nothing to compare has no rows.

    In every block, bitmaps are added to give the binary digits of all rows' scores,
    and the best rows are chosen from the most significant digit down.  Queries go to
    the blocks in groups of about ``queries_at_once``, so their number has no limit.
    """
    prepare(index.sparkSession)
    context = index.sparkSession.sparkContext
    groups = -(-queries.count() // queries_at_once) or 1
    found = []
    for group in range(groups):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).collect()
        shared = context.broadcast([(r.vec_id, np.array(r.v, np.int64)) for r in rows])
        found.append(index.mapInArrow(_search(shared, k), "query_id long, vec_id long, score long"))
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def _search(queries, k: int):
    def find(batches):
        for b in batches:
            for row in b.select(_NAMES).to_pylist():
                block = _Block(**row)
                found = [(q, *hit) for q, v in queries.value if len(v) == block.dims for hit in block.top(q, v, k)]
                columns = list(zip(*found)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return find


def _exact(vector: list[float]) -> list[int]:
    """``floor(256 * x)`` of components of any size."""
    return [SCALE * a // b for a, b in map(float.as_integer_ratio, vector)]


def _compare(queries, k: int):
    """The ``k`` best of every batch for each query, by products of whole numbers without a size limit.

    A score that no long can hold is null.  ``beyond`` has its sign, and ``size`` its
    value as bytes that sort like the number.
    """

    def find(batches):
        for b in batches:
            known = [(i, _exact(v)) for i, v in zip(b.column("vec_id").to_pylist(), b.column("x").to_pylist())]
            rows = []
            for query_id, query in queries.value:
                scores = ((-sum(map(mul, query, v)), i) for i, v in known if i != query_id and len(v) == len(query))
                for negative, i in heapq.nsmallest(k, scores):
                    fits = -(2**63) <= -negative < 2**63
                    beyond = 0 if fits else 1 if negative < 0 else -1
                    rows.append((query_id, i, -negative if fits else None, beyond, None if fits else ((1 << 2111) - negative).to_bytes(264, "big")))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score", "beyond", "size"])

    return find


def nearest(vectors: DataFrame, asked: Column, k: int = 5, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)`` as of ``search``, for the vectors that ``asked`` selects.

    All vectors with finite components take part.  The few with very large components
    are multiplied out, as queries and as matches, and merged into what the index finds.
    A match whose score is too large for a long has its right rank and a null score.
    """
    known = quantise(vectors)
    found = search(build_index(known), known.filter(asked), k, queries_at_once)
    finite = vectors.filter(_all_components(lambda x: F.abs(x) < float("inf")))
    finite = finite.select("vec_id", F.col("embedding").cast("array<double>").alias("x"), (~_indexable()).alias("large"))
    if finite.filter("large").isEmpty():
        return found

    merged = found.select("query_id", "vec_id", "score", F.lit(0).alias("beyond"), F.lit(None).cast("binary").alias("size"))
    context = vectors.sparkSession.sparkContext
    for queries, others in ((finite.filter(asked), "large"), (finite.filter(asked).filter("large"), "not large")):
        groups = -(-queries.count() // queries_at_once)
        for group in range(groups):
            rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).collect()
            shared = context.broadcast([(r.vec_id, _exact(r.x)) for r in rows])
            merged = merged.union(finite.filter(others).select("vec_id", "x").mapInArrow(_compare(shared, k), merged.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("beyond"), F.desc("score"), F.desc("size"), "vec_id")
    return merged.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for each one whose id is divisible by 50."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
