"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm.batches import prepare, text_bytes
from quillon.session import stage_table
from quillon.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
OPEN_BINS = 8192
PIECES_PER_TASK = 250_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Ids beside the ranks, for strings that a text may hold.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# The vocabulary's rule for splitting a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        "byte-bpe", pat_str=_SPLIT, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens=SPECIAL_TOKENS
    )


def token_pieces(docs: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows ``(doc_id, piece, start, length, ids_crc32)`` with every document's token ids cut to fit.

    A document is the ids of its whole text and the end-of-document id.  Only
    documents longer than ``sequence_tokens`` are cut; all of their pieces are full
    but the first, which takes the remainder.  Null and empty texts have the end id
    alone.  The strings of special tokens in a text get those tokens' ids.  ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    The vocabulary is read on the driver and broadcast (it has a fixed size).
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def cut(batches):
        encode = _encoding(ranks.value).encode_to_numpy
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                ids = np.append(encode((text or b"").decode(), allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                first = len(ids) % sequence_tokens or sequence_tokens
                for piece, end in enumerate(range(first, len(ids) + 1, sequence_tokens)):
                    start = max(0, end - sequence_tokens)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return text_bytes(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class BestFit:
    """Online best fit with a bounded number of open bins.

    Bit ``f`` of ``free`` is set while some open bin has ``f`` tokens free, so the
    tightest bin for an item is the lowest set bit at or above its length.  When too
    many bins are open the fullest one closes.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.limit = capacity, open_bins
        self.free, self.bins, self.n_open, self.n_bins = 0, [[] for _ in range(capacity + 1)], 0, 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin for an item and its offset there."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.n_bins
            self.n_bins += 1
            if self.n_open >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        if space > length:
            self.bins[space - length].append(number)
            self.free |= 1 << (space - length)
            self.n_open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        self.n_open -= 1
        if not self.bins[space]:
            self.free &= ~(1 << space)
        return number


def pack(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS, pieces_per_task: int = PIECES_PER_TASK
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each piece goes to and its place there.

    Only the pieces' sizes are moved, never their ids.  They are dealt out by hash
    to one packing task for each ``pieces_per_task`` of them, and arrive in hash
    order, so that a task that runs again gives the same sequences.  Each batch is
    placed longest piece first, which leaves the short ones to fill the gaps.  Every
    task leaves its last bins partly empty, so few large tasks waste less than many
    small ones.
    """

    def fill(batches):
        from pyspark import TaskContext

        bins, base = BestFit(sequence_tokens, open_bins), TaskContext.get().partitionId() << 40
        for b in batches:
            b = b.take(pa.array(np.argsort(-b.column("length").to_numpy(), kind="stable")))
            placed = [bins.place(n) for n in b.column("length").to_pylist()]
            numbers, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([base + n for n in numbers], pa.int64()), pa.array(offsets, pa.int64())],
                [*b.schema.names, "sequence_id", "offset"],
            )

    tasks = -(-pieces.count() // pieces_per_task) or 1
    mixed = pieces.withColumn("mix", F.xxhash64("doc_id", "piece"))
    dealt = mixed.repartition(tasks, "mix").sortWithinPartitions("mix", "doc_id", "piece").drop("mix")
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(fill, f"{names}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack all ``docs``; the vocabulary defaults to the one in ``$TOKENIZER_DIR``."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(stage_table(token_pieces(docs, ranks_file, sequence_tokens), "token-pieces"), sequence_tokens)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
