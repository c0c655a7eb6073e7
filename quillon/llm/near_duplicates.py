"""Near-duplicate documents by SimHash fingerprints and pigeonring pruning."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quillon.llm.batches import prepare, text_bytes
from quillon.llm.components import components
from quillon.session import stage_table
from quillon.sources.tables import read_table

SEGMENTS = 16
# Up to this many fingerprints with one key are compared with each other.
CROWD = 32
HASHES_AT_ONCE = 1 << 16


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[: last + 1].tolist(), (ends[-(last + 1):] - 1).tolist())
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in spans]
    for k in range(0, len(hashes), HASHES_AT_ONCE):
        block = np.array(hashes[k : k + HASHES_AT_ONCE], dtype=">u8")
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its 64-bit SimHash ``fp`` (a long) over word shingles of the whole text.

    Words are split at ASCII white space and A-Z lower-cased; repeated shingles
    count each time.  A text with fewer words is one shingle; a null text or one
    without words has fingerprint 0.
    """
    prepare(docs.sparkSession)
    texts = text_bytes(docs)

    def digest(batches):
        for b in batches:
            fps = [_fingerprint(t, shingle_words) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return texts.mapInArrow(digest, StructType([texts.schema["doc_id"], StructField("fp", LongType())]))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: int) -> list[int]:
    """All 64-bit masks with exactly ``bits`` bits set, as signed longs."""
    return [_signed(sum(1 << b for b in chosen)) for chosen in combinations(range(64), bits)]


def _arc(start: int, length: int, segments: int) -> int:
    """The bits of ``length`` segments of the ring from ``start`` on, as a signed long."""
    width = 64 // segments
    places = [(start + k) % segments for k in range(length)]
    return _signed(sum(((1 << width) - 1) << (64 - width * (p + 1)) for p in places))


def _chains(max_bits: int, segments: int) -> list[tuple[int, list[int]]]:
    """For every start on the ring: masks of bits to agree on, each with the chains to check.

    Lay the 64 bits out as a ring of ``segments``.  If two fingerprints differ in at
    most ``max_bits`` bits, then from some start every chain of ``l`` segments has at
    most ``l * max_bits / segments`` differences.  The longest chain with a budget
    below one bit is equal in both.  The longest with a budget below two has one
    difference at most, so of its other segments the first or the second half is
    equal too, which makes the key longer.  The returned chains are the longest for each
    budget from one bit on: entry ``b`` may hold ``b + 1`` differences.
    """
    longest = [min(segments, -(-(b + 1) * segments // max_bits) - 1) for b in range(max_bits)] + [segments]
    equal, one = longest[:2]
    half = (one - equal) // 2
    found = []
    for s in range(segments):
        checks = [_arc(s, n, segments) for n in longest[1:]]
        key = _arc(s, equal, segments)
        if not half:
            found.append((key, checks))
            continue
        found.append((key | _arc(s + equal, half, segments), checks))
        found.append((key | _arc(s + equal + half, one - equal - half, segments), checks))
    return found


def _pairs_on_the_ring(shared: DataFrame, chains: list[tuple[int, list[int]]]) -> DataFrame:
    """Pairs ``(u, v)`` of one key whose differences keep to the budget of every chain."""
    groups = shared.groupBy("chain", "bits").agg(F.collect_list("fp").alias("members"))
    pairs = groups.select("chain", "members", F.explode("members").alias("u"))
    pairs = pairs.select("chain", "u", F.explode("members").alias("v")).filter("u > v")
    differing = F.col("u").bitwiseXOR(F.col("v"))
    # The last chain is the whole ring, which makes its check the full Hamming distance.
    for b, masks in enumerate(zip(*(checks for _, checks in chains))):
        mask = F.get(F.array(*[F.lit(m).cast("long") for m in masks]), F.col("chain"))
        pairs = pairs.filter(F.bit_count(differing.bitwiseAND(mask)) <= b + 1)
    return pairs.select("u", "v").distinct()


def _links_in_crowds(fps: DataFrame, max_bits: int) -> DataFrame:
    """Edges that connect all ``fps`` within ``max_bits`` bits, without listing every pair.

    Each fingerprint is offered at every value up to half of ``max_bits`` away.
    Those that meet at a value are within ``max_bits`` of each other, so all of them
    link to the least one there: a crowd of any size gives as many edges as members,
    and two close fingerprints always meet.  With an odd ``max_bits`` members one
    bit further away link to the least of the nearer ones.
    """
    radius, odd = divmod(max_bits, 2)
    masks = [m for r in range(radius + 1) for m in _flips(r)]
    flips = F.array(*[F.lit(m).cast("long") for m in masks + (_flips(radius + 1) if odd else [])])
    met = fps.select("fp", F.posexplode(flips).alias("k", "flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), (F.col("k") >= len(masks)).alias("far")
    )
    met = stage_table(met, "fingerprint-variants")
    least = met.filter("not far").groupBy("value").agg(F.min("fp").alias("v"), F.max("fp").alias("w"))
    if not odd:
        least = least.filter("v < w")
    pairs = met.join(least.select("value", "v"), "value").select(F.col("fp").alias("u"), "v").filter("u != v").distinct()
    return pairs.filter(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)


def links(fps: DataFrame, max_bits: int = 2, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Edges ``(u, v)`` that connect all distinct ``fp`` values within ``max_bits`` bits.

    The ring of segments finds the pairs: fingerprints that agree on the key of a
    chain are compared, first chain by chain, then in full.  Where more than ``crowd``
    of them share one key, comparing all with all would grow with the square of the
    crowd; its members are linked through common neighbouring values instead.
    """
    if not max_bits:
        return fps.select(F.col("fp").alias("u"), F.col("fp").alias("v")).filter("u != v")
    chains = _chains(max_bits, segments)
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(mask).cast("long")) for mask, _ in chains])
    keyed = fps.select("fp", F.posexplode(keys).alias("chain", "bits"))
    sized = keyed.withColumn("n", F.count("*").over(Window.partitionBy("chain", "bits")))
    shared = stage_table(sized.filter("n > 1"), "fingerprint-chains")
    crowded = shared.filter(F.col("n") > crowd).select("fp").distinct()
    return _pairs_on_the_ring(shared.filter(F.col("n") <= crowd), chains).union(_links_in_crowds(crowded, max_bits))


def _group_names(fps: DataFrame, max_bits: int) -> DataFrame:
    """Rows ``(fp, component_id)``: the least ``doc_id`` in the group of every fingerprint."""
    nodes = fps.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = components(links(nodes.select("fp"), max_bits))
    named = nodes.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    named = stage_table(named, "fingerprint-groups")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return named.join(names, "component").select("fp", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows ``(doc_id, fp, component_id)``: one for each row of ``docs``.

    ``component_id`` is the least ``doc_id`` that can be reached over links of at
    most ``max_bits`` differing bits.  Equal fingerprints collapse into one node
    before linking, so thousands of exact copies cost one node.  Repeated rows
    give repeated results; a row with a null ``doc_id`` takes part, but never
    names a group that has another document.
    """
    fps = stage_table(fingerprints(docs, shingle_words), "fingerprints")
    return fps.join(_group_names(fps, max_bits), "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the least ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so a ``doc_id`` with several texts can
    stay in several groups.  Rows without a ``doc_id`` stay only if their group has no other.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    fps = stage_table(fingerprints(docs.select(row.alias("doc_id"), "text"), shingle_words), "fingerprints")
    chosen = _group_names(fps, max_bits).select("component_id").distinct()
    kept = docs.join(chosen, row == chosen["component_id"], "left_semi")
    # Only a table that repeats rows needs its texts shuffled to leave one of each.
    repeated = fps.groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
