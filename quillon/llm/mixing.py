"""Mix overlapping sources to target weights, with as little repetition as possible."""

from __future__ import annotations

import math
from collections import defaultdict, deque

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillon.llm.batches import prepare
from quillon.session import stage_table
from quillon.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
MAX_PATTERNS = 10_000
# Repetition gets dearer in steps of a quarter of a pattern's words, which spreads the load.
STEPS = 4
WORD = r"[^\x20\x09-\x0D]+"
_MIXED = "sources array<string>, copies long, rest long"


def _count_words(batches):
    for b in batches:
        counts = pc.fill_null(pc.count_substring_regex(b.column("text"), WORD), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("sources"), counts], ["doc_id", "sources", "size"])


def count_words(docs: DataFrame, sources: Column) -> DataFrame:
    """``doc_id``, ``sources`` (sorted, each once) and ``size``, the words of ``text``; a null text has none.

    ``sources`` is an array of the names of all sources a document belongs to; null is a name too.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.array_sort(F.array_distinct(sources)).alias("sources"), "text")
    return stage_table(rows.mapInArrow(_count_words, "doc_id long, sources array<string>, size long"), "document-words")


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words of every source; a document counts for each source it belongs to."""
    named = sized.groupBy("sources").agg(F.sum("size").alias("size")).select(F.explode("sources").alias("source"), "size")
    return {r.source: r.size for r in named.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def share_by_weight(sizes: dict[str | None, int], weights: tuple[float, ...], total: float, limit: float) -> dict[str | None, float]:
    """Share ``total`` words among sources by weight, none getting more than ``limit`` times its own words.

    ``weights`` repeat over the sources in code point order, null last.  What a source
    can't take is shared again among the others, until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, open_weight = {}, total, math.fsum(weight.values())
    # A full source stays full as others fill up, so they can be settled by words for each unit of weight.
    for s in sorted(names, key=lambda s: limit * sizes[s] / weight[s]):
        targets[s] = min(limit * sizes[s], left * weight[s] / open_weight)
        left -= targets[s]
        open_weight -= weight[s]
    return targets


def route(patterns: dict[tuple, int], quotas: dict[str | None, int], max_repeats: int = MAX_REPEATS) -> dict[tuple, dict]:
    """Words that each pattern of sources gives to each of its sources: a min-cost flow.

    ``patterns`` maps a combination of sources to the words of the documents in exactly
    those.  A word costs more with every repetition, so the flow fills all patterns one
    price step after the other.  Within a step, a source short of words takes them from a
    pattern with room, or from one that serves another source which finds a replacement.
    A quota that even ``max_repeats`` uses of all words can't meet is met as far as possible.
    """
    flow = {p: defaultdict(int) for p in patterns}
    used = dict.fromkeys(patterns, 0)
    serving = defaultdict(list)
    for p in patterns:
        for s in p:
            serving[s].append(p)
    missing = {s: q for s, q in quotas.items() if q > 0 and serving[s]}
    for step in range(1, max_repeats * STEPS + 1):
        room = {p: words * step // STEPS - used[p] for p, words in patterns.items()}
        for short in missing:
            while missing[short]:
                came, queue, found = {short: None}, deque([short]), None
                while queue and not found:
                    s = queue.popleft()
                    for p in serving[s]:
                        if room[p] > 0:
                            found = (s, p)
                            break
                        for other, words in flow[p].items():
                            if words and other not in came:
                                came[other] = (s, p)
                                queue.append(other)
                if not found:
                    break
                s, p = found
                path, words = [], min(missing[short], room[p])
                while came[s]:
                    path.append((s, *came[s]))
                    words = min(words, flow[came[s][1]][s])
                    s = came[s][0]
                flow[p][found[0]] += words
                room[p] -= words
                used[p] += words
                missing[short] -= words
                for giver, taker, shared in path:
                    flow[shared][giver] -= words
                    flow[shared][taker] += words
    return flow


def _common_patterns(sized: DataFrame, max_patterns: int) -> DataFrame:
    """Let documents with a rare combination of sources count for one of them, chosen by a hash."""
    known = sized.groupBy("sources").agg(F.sum("size").alias("words"))
    if known.count() <= max_patterns:
        return sized
    common = known.filter(F.size("sources") > 1).orderBy(F.desc("words"), "sources").limit(max_patterns).select("sources", F.lit(True).alias("common"))
    one = F.array(F.get("sources", F.pmod(F.xxhash64("doc_id", F.lit("source")), F.size("sources")).cast("int")))
    kept = F.col("common").isNotNull() | (F.coalesce(F.size("sources"), F.lit(0)) < 2)
    return sized.join(F.broadcast(common), "sources", "left").select("doc_id", F.when(kept, F.col("sources")).otherwise(one).alias("sources"), "size")


def mix(sized: DataFrame, targets: dict[str | None, float], max_repeats: int = MAX_REPEATS, seed: int = 1, max_patterns: int = MAX_PATTERNS) -> DataFrame:
    """Rows ``(doc_id, size, taken, sources)``: the words that the mix takes of every row of ``sized``.

    ``taken`` counts repeats and is at most ``max_repeats * size``.  All documents of one
    combination of sources are taken equally often, and a seeded choice of them once more;
    the last one chosen is taken in part, so the sources get their targets to the word.
    Documents of no source aren't taken.  The same rows and seed give the same mix.

    Only sums for each combination of sources come to the driver: ``max_patterns`` of
    several sources at most, and one for each source.  To find the last document chosen,
    hashes are counted in about as many buckets as there are rows in a bucket, and only
    the bucket where the choice ends is sorted.
    """
    spark = sized.sparkSession
    sized = _common_patterns(sized, max_patterns)
    totals = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    patterns = {tuple(r.sources): r.words for r in totals if r.sources and r.words}
    flow = route(patterns, {s: round(t) for s, t in targets.items()}, max_repeats)
    shares = [(list(p), *divmod(sum(flow[p].values()), words)) for p, words in patterns.items()]
    shares = spark.createDataFrame(shares, _MIXED)

    bits = max(1, math.ceil(math.log2(max((r.rows for r in totals), default=0) + 1) / 2))
    chance = F.xxhash64(F.lit(seed), "doc_id", "size")
    drawn = sized.withColumn("chance", chance).withColumn("bucket", F.shiftrightunsigned("chance", 64 - bits))
    buckets = drawn.groupBy("sources", "bucket").agg(F.sum("size").alias("words"))
    reached = F.sum("words").over(Window.partitionBy("sources").orderBy("bucket"))
    last = buckets.withColumn("before", reached - F.col("words")).join(shares, "sources")
    last = last.filter("before < rest and rest <= before + words").select("sources", F.col("bucket").alias("last"), (F.col("rest") - F.col("before")).alias("open"))
    # As few rows as the totals above, so no document has to move to its source's share.
    shares = F.broadcast(spark.createDataFrame(shares.join(last, "sources", "left").collect(), _MIXED + ", last long, open long"))

    placed = drawn.join(shares, "sources", "left")
    every = F.col("size") * F.coalesce("copies", F.lit(0))
    ends_here = F.coalesce(F.col("bucket") == F.col("last"), F.lit(False))
    whole = placed.filter(~ends_here).select("doc_id", "size", (every + F.when(F.col("bucket") < F.col("last"), F.col("size")).otherwise(0)).alias("taken"), "sources")
    ahead = F.sum("size").over(Window.partitionBy("sources").orderBy("chance", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    part = F.greatest(F.lit(0), F.least("size", F.col("open") - F.coalesce(ahead, F.lit(0))))
    return whole.union(placed.filter(ends_here).select("doc_id", "size", (every + part).alias("taken"), "sources"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document to train on, with sources weighing 3, 1 and 2 in turn.

    The mix has 150% of all words; no source or document is used more than twice.
    """
    sized = count_words(read_table(spark, tables_dir, "documents"), F.array("source"))
    sizes = source_sizes(sized)
    targets = share_by_weight(sizes, WEIGHTS, SHARE * sum(sizes.values()), MAX_REPEATS)
    known = spark.createDataFrame([(s, n, float(targets[s])) for s, n in sizes.items()], "source string, source_size long, target double")
    mixed = mix(sized, targets).withColumn("name", F.get("sources", F.lit(0)))
    return mixed.join(F.broadcast(known), F.col("name").eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken")
