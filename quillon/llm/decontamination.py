"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm.batches import prepare, terms
from quillon.session import stage_table
from quillon.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class PassageIndex:
    """Hash set of the word windows of some benchmark items.

    Words are numbered, a window is the byte string of its numbers.  Rolling
    hashes find places that may hold a window; the byte string then verifies them.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window_words: int):
        self.vocabulary: dict[bytes, int] = {}
        self.owners: dict[bytes, set[int]] = defaultdict(set)
        hashes = defaultdict(set)
        for item_id, text in items:
            words = terms(text.encode() if text else None)
            length = min(window_words, len(words))
            numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint64)
            if length:
                hashes[length].update(self._rolling(numbers, length).tolist())
            for p in range(len(words) - length + 1 if length else 0):
                self.owners[numbers[p : p + length].tobytes()].update([] if item_id is None else [item_id])
        self.owners = dict(self.owners)
        self.seen = {n: self._table(np.fromiter(found, np.uint64, len(found))) for n, found in hashes.items()}

    @staticmethod
    def _table(hashes: np.ndarray) -> tuple[np.uint64, np.ndarray]:
        """Bit shift and flags: a window's hash, shifted, finds a set flag; few others do."""
        bits = int(64 * len(hashes)).bit_length()
        flags, shift = np.zeros(1 << bits, bool), np.uint64(64 - bits)
        flags[hashes >> shift] = True
        return shift, flags

    @staticmethod
    def _rolling(numbers: np.ndarray, length: int) -> np.ndarray:
        n = len(numbers) - length + 1
        total = numbers[:n].copy()
        for j in range(1, length):
            total *= _BASE
            total += numbers[j : j + n]
        return total

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in a benchmark window, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        for length, (shift, flags) in self.seen.items():
            if len(words) < length:
                continue
            for p in np.flatnonzero(flags[self._rolling(numbers, length) >> shift]).tolist():
                owners = self.owners.get(numbers[p : p + length].tobytes())
                if owners is not None:
                    hit[p : p + length] = True
                    items |= owners
        return hit, items


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The items in blocks of about ``block_bytes`` of text at most; one block at least."""
    items = benchmark.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    return [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) for k in range(blocks)]


def _index(block: DataFrame, window_words: int):
    """Broadcast index of one block of items."""
    index = PassageIndex([(r.item_id, r.text) for r in block.collect()], window_words)
    return block.sparkSession.sparkContext.broadcast(index)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Rows ``(doc_id, n_words, hits, items)``: one for each row of ``docs``.

    ``hits`` lists the positions of words inside an occurrence of a benchmark
    window, ``items`` the benchmark items (``item_id, text``) whose windows occur.
    A window is ``window_words`` consecutive words; a shorter item is one window.
    Null and empty texts have no words.  Items with a null ``item_id`` count for
    hits but cannot be listed.

    The index is broadcast in blocks of bounded size.  Texts are scanned once for
    each block, each scan adding to what the earlier ones found.
    """
    prepare(docs.sparkSession)
    found = docs.select(
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        F.lit(0).alias("n_words"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<long>").alias("items"),
    )
    schema, blocks = found.schema, _blocks(benchmark, block_bytes)
    for block in blocks[:-1]:
        found = stage_table(found.mapInArrow(_scan(_index(block, window_words), keep_text=True), schema), "benchmark-passages")
    return found.mapInArrow(_scan(_index(blocks[-1], window_words), keep_text=False), schema).drop("text")


def _scan(index, keep_text: bool):
    def scan(batches):
        for b in batches:
            rows = []
            for text, hits, items in zip(*(b.column(c).to_pylist() for c in ("text", "hits", "items"))):
                words = terms(text)
                hit, more = index.value.find(words)
                rows.append((len(words), sorted({*hits, *np.flatnonzero(hit).tolist()}), sorted({*items, *more})))
            counts, hits, items = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("doc_id"),
                    b.column("text") if keep_text else pa.nulls(b.num_rows, pa.binary()),
                    pa.array(counts, pa.int32()),
                    pa.array(hits, pa.list_(pa.int32())),
                    pa.array(items, pa.list_(pa.int64())),
                ],
                b.schema.names,
            )

    return scan


def _cut_out(text: bytes, hit: np.ndarray) -> bytes:
    """``text`` without the words that ``hit`` marks and what stands between neighbours among them."""
    spans, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    for first, end in edges.reshape(-1, 2).tolist():
        kept.append(text[at : spans[first][0]])
        at = spans[end - 1][1]
    return b"".join([*kept, text[at:]])


def _without_passages(text: bytes | None, index: PassageIndex) -> bytes | None:
    """``text`` without words in benchmark windows; repeated, as a cut may join words into a new window."""
    while text:
        hit, _ = index.find(terms(text))
        if not hit.any():
            break
        text = _cut_out(text, hit)
    return text


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; all rows and other columns stay as they are.

    The index is broadcast in blocks of bounded size.  With several blocks, the words
    that any of them finds are marked on the same text before they are cut, so the
    result doesn't depend on the blocks.  Texts that were cut are looked at again by
    every block, as a cut may join words into a new window.
    """
    prepare(docs.sparkSession)
    indexes = [_index(block, window_words) for block in _blocks(benchmark, block_bytes)]
    if len(indexes) == 1:
        return docs.mapInArrow(_cut(indexes[0]), docs.schema)

    hits = max(docs.columns, key=len) + "_hits"  # longer than any other name, so it is free
    unmarked = F.array().cast("array<int>")
    left, clean = docs.withColumn(hits, unmarked), []
    while True:
        for index in indexes:
            left = stage_table(left.mapInArrow(_mark(index), left.schema), "benchmark-removal")
        clean.append(left.filter(F.size(hits) == 0).drop(hits))
        left = left.filter(F.size(hits) > 0)
        if left.isEmpty():
            return reduce(DataFrame.union, clean)
        left = left.mapInArrow(_cut_marked, left.schema).withColumn(hits, unmarked)


def _texts(b: pa.RecordBatch) -> list[bytes | None]:
    return b.column("text").cast(pa.binary()).to_pylist()


def _with_texts(b: pa.RecordBatch, texts: list[bytes | None]) -> pa.RecordBatch:
    at = b.schema.get_field_index("text")
    return b.set_column(at, b.schema.field(at), pa.array(texts, pa.binary()).cast(b.schema.field(at).type))


def _cut(index):
    def cut(batches):
        for b in batches:
            yield _with_texts(b, [_without_passages(t, index.value) for t in _texts(b)])

    return cut


def _mark(index):
    """Add the words in windows of ``index`` to the hits in the last column."""

    def mark(batches):
        for b in batches:
            at = b.num_columns - 1
            found = [np.flatnonzero(index.value.find(terms(t))[0]).tolist() for t in _texts(b)]
            hits = [sorted({*old, *new}) for old, new in zip(b.column(at).to_pylist(), found)]
            yield b.set_column(at, b.schema.field(at), pa.array(hits, b.schema.field(at).type))

    return mark


def _cut_marked(batches):
    """Cut the words that the last column lists."""
    for b in batches:
        texts = []
        for text, hits in zip(_texts(b), b.column(b.num_columns - 1).to_pylist()):
            hit = np.zeros(len(terms(text)), bool)
            hit[hits] = True
            texts.append(_cut_out(text, hit))
        yield _with_texts(b, texts)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: how many words they cover and which items they come from."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
