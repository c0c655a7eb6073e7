"""Remove passages that occurred before, anywhere in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm.batches import prepare, text_bytes
from quillon.sources.tables import read_table

WINDOW_WORDS = 20
MAX_CELLS = 1 << 27
SEGMENT_CELLS = 1 << 19
CHUNK_BYTES = 1 << 18

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_BASE, _WORD_BASE, _SALT = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, np.uint64(0xA0761D6478BD642F)


class _Powers:
    """Powers of an odd 64-bit base and of its inverse, extended as longer texts come."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)))) for x in (self.base, self.inverse)
            )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums of ``values[i] * base ** i``."""
        self.reach(len(values) + 1)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * self.up[: len(values)])))

    def between(self, sums: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the values from ``first`` up to ``end``, whatever their place."""
        return (sums[end] - sums[first]) * self.down[first]


_bytes, _words = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = best(values[: len(values) - step], values[step:]), done + step
    return values


class Windows:
    """Words and word windows of several texts, as arrays.

    ``starts, ends`` are the words' places in ``text``; ``doc`` is the index of each
    word's text.  ``at`` lists the first word of every window that lies in one text.
    """

    def __init__(self, texts: list[bytes | None], width: int):
        self.text = b"\n".join([b"", *(t or b"" for t in texts), b""])
        raw = np.frombuffer(self.text, np.uint8)
        space = _SPACE[raw]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends, self.width = edges[::2], edges[1::2], width
        offsets = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, offsets)  # of each text, and the end of the last
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        n = len(self.starts) - width + 1
        self.at = np.flatnonzero(self.doc[:n] == self.doc[width - 1 :]) if n > 0 else np.zeros(0, np.int64)
        words = _mix(_bytes.between(_bytes.sums(raw.astype(np.uint64)), self.starts, self.ends) + (self.ends - self.starts).astype(np.uint64))
        self._codes, self._sums = words, _words.sums(words)

    def keys(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128-bit fingerprints of the windows that start at ``at``."""
        salted = _words.sums(_mix(self._codes ^ _SALT))
        return tuple(_words.between(s, at, at + self.width).view(np.int64) for s in (self._sums, salted))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The least gram hash of each window in ``at``, and of all places the hashes that are least somewhere.

        A gram is half a window.  Equal windows have equal least grams, so a window
        that repeats has an anchor that is counted at two places at least, while
        only about one gram in six has to be counted.
        """
        gram = self.width // 2
        if not len(self.at):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        n = len(self.starts) - gram + 1
        grams = _mix(_words.between(self._sums, np.arange(n), np.arange(n) + gram))
        span = self.width - gram + 1
        least = _slide(grams, span, np.minimum)
        inside = np.zeros(len(least), np.uint64)
        inside[self.at] = least[self.at]
        edge = np.zeros(span - 1, np.uint64)
        chosen = _slide(np.concatenate((edge, inside, edge)), span, np.maximum) == grams
        return least[self.at], grams[chosen]


def _chunks(batches, width: int):
    """Arrow batches in pieces of bounded text size: the piece and its windows."""
    for b in batches:
        texts, first, size = b.column("text").to_pylist(), 0, 0
        for k, t in enumerate(texts):
            size += len(t or b"")
            if size >= CHUNK_BYTES or k == len(texts) - 1:
                yield b.slice(first, k + 1 - first), Windows(texts[first : k + 1], width)
                first, size = k + 1, 0


def _cells(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash's cell in each of the two rows of the sketch."""
    half = np.uint64(cells // 2 - 1)
    return (hashes & half).astype(np.int64), ((hashes >> np.uint64(32)) & half).astype(np.int64) + cells // 2


def repeated_cells(docs: DataFrame, width: int, cells: int) -> np.ndarray:
    """Bitmap of the count-min cells that were counted twice or more in the whole corpus.

    Every task counts anchors in a sketch of its own (counts stop at two).  The
    sketches are cut into segments and added up on the executors in two steps, so
    no task gathers more than a share of them; only the merged bitmap, whose size
    is ``cells / 8`` bytes, comes to the driver.
    """

    def count(batches):
        from pyspark import TaskContext

        counts = np.zeros(cells, np.uint8)
        for _, windows in _chunks(batches, width):
            for at in _cells(windows.anchors()[1], cells):
                at.sort()
                counts[at] = np.minimum(counts[at] + 1, 2)
                counts[at[1:][at[1:] == at[:-1]]] = 2
        part = TaskContext.get().partitionId() % 64
        for k in range(0, cells, SEGMENT_CELLS):
            segment = counts[k : k + SEGMENT_CELLS]
            if segment.any():
                yield _segment(part, k, segment > 0, segment > 1)

    def add(table: pa.Table) -> pa.Table:
        once, more = np.zeros(SEGMENT_CELLS // 8, np.uint8), np.zeros(SEGMENT_CELLS // 8, np.uint8)
        for o, m in zip(table.column("once").to_pylist(), table.column("more").to_pylist()):
            o, m = np.frombuffer(o, np.uint8), np.frombuffer(m, np.uint8)
            more |= m | (once & o)
            once |= o
        first = table.slice(0, 1)
        return pa.table([first.column("part"), first.column("segment"), pa.array([once.tobytes()]), pa.array([more.tobytes()])], table.column_names)

    schema = "part int, segment long, once binary, more binary"
    parts = text_bytes(docs).select("text").mapInArrow(count, schema)
    merged = parts.groupBy("part", "segment").applyInArrow(add, schema).groupBy("segment").applyInArrow(add, schema)
    bitmap = np.zeros(cells // 8, np.uint8)
    for row in merged.select("segment", "more").collect():
        at = row.segment // 8
        bitmap[at : at + SEGMENT_CELLS // 8] = np.frombuffer(row.more, np.uint8)[: len(bitmap) - at]
    return bitmap


def _segment(part: int, start: int, once: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    packed = [pa.array([np.packbits(x, bitorder="little").tobytes()]) for x in (once, more)]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([start], pa.int64()), *packed], ["part", "segment", "once", "more"])


def _suspects(windows: Windows, bitmap: np.ndarray, cells: int) -> np.ndarray:
    """First words of the windows that the sketch estimates to be repeated."""
    anchors = windows.anchors()[0]
    keep = np.ones(len(anchors), bool)
    for at in _cells(anchors, cells):
        keep &= (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return windows.at[keep]


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, max_cells: int = MAX_CELLS) -> DataFrame:
    """Rows ``(doc_id, text, n_words, n_removed)``: one for each row of ``docs``.

    A word goes if it lies in a window of ``window_words`` consecutive words that
    also starts earlier: in a document with a smaller ``doc_id``, or earlier in the
    same one.  ``text`` has the other words, joined by single spaces.  Words are
    split at ASCII white space and compared as they are.  Null and empty texts have
    no words and give an empty text.  Rows repeated with one ``doc_id`` are one
    document, and all get its result; a null ``doc_id`` comes after all others.

    A count-min sketch of the whole corpus first sets aside windows that occur
    once.  It only ever overestimates, so every repeated window reaches the second
    pass, which groups them by a 128-bit fingerprint and names the document that
    has each one first.  The sketch has about six cells for each counted place up
    to ``max_cells``; beyond that it sets aside fewer windows and the second pass
    groups more of them, with the same result.
    """
    spark = docs.sparkSession
    prepare(spark)
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Texts have about one counted place for 36 bytes.
    cells = min(max_cells, max(2 * SEGMENT_CELLS, 1 << int(letters // 6).bit_length()))
    bitmap = spark.sparkContext.broadcast(repeated_cells(docs, window_words, cells))

    def suspects(batches):
        for b, windows in _chunks(batches, window_words):
            at = _suspects(windows, bitmap.value, cells)
            high, low = windows.keys(at)
            ids = b.column("doc_id").take(pa.array(windows.doc[at]))
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), ids], ["high", "low", "doc_id"])

    first = (
        text_bytes(docs).mapInArrow(suspects, "high long, low long, doc_id long").groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"))
    )
    owned = first.groupBy("doc_id").agg(F.collect_list("high").alias("own"))
    joined = text_bytes(docs).alias("d").join(owned.alias("o"), F.expr("d.doc_id <=> o.doc_id"), "left")

    def rewrite(batches):
        for b, windows in _chunks(batches, window_words):
            yield _rewritten(b, windows, _suspects(windows, bitmap.value, cells))

    return joined.select("d.doc_id", "d.text", "o.own").mapInArrow(rewrite, "doc_id long, text string, n_words long, n_removed long")


def _rewritten(b: pa.RecordBatch, windows: Windows, at: np.ndarray) -> pa.RecordBatch:
    """Drop the words of suspect windows, but for the first place of those that a document has first."""
    high = windows.keys(at)[0]
    own = b.column("own")
    keep = np.zeros(len(at), bool)
    bounds = np.searchsorted(windows.doc[at], np.arange(b.num_rows + 1))
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        mine = slice(bounds[k], bounds[k + 1])
        keys, places = np.unique(high[mine], return_index=True)
        if own[k].is_valid:
            keep[bounds[k] + places[np.isin(keys, own[k].values.to_numpy())]] = True
    change = np.zeros(len(windows.starts) + 1, np.int64)
    np.add.at(change, at[~keep], 1)
    np.add.at(change, at[~keep] + windows.width, -1)
    removed = np.cumsum(change[:-1]) > 0
    texts, counts = [], []
    for k in range(b.num_rows):
        mine = slice(windows.first[k], windows.first[k + 1])
        kept = ~removed[mine]
        texts.append(b" ".join([windows.text[i:j] for i, j in zip(windows.starts[mine][kept].tolist(), windows.ends[mine][kept].tolist())]))
        counts.append((len(kept), len(kept) - int(kept.sum())))
    words, gone = zip(*counts)
    return pa.RecordBatch.from_arrays(
        [b.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(gone, pa.int64())],
        ["doc_id", "text", "n_words", "n_removed"],
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated passages of 20 words are gone."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
