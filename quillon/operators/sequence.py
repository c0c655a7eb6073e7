"""Row positions, series sizes and row-offset lags and leads within ordered series.

A series is the rows sharing ``keys`` (none for a single series), ordered by
``order`` whose last column breaks ties uniquely.  Offsets count rows, not time.

``Window.partitionBy(keys)`` would put a whole series into one task, which fails
for a shared reader holding a third of all rows and for a table without keys.
Rows are range-partitioned by key and order instead, so a long series spreads over
as many partitions as it needs:

* each partition numbers its own sorted rows, and the result is written once;
* one small row per series and partition says how many rows of the series lie in
  earlier partitions, which turns the numbers into series positions;
* offsets are taken in blocks of consecutive positions, each block also receiving
  copies of the few rows it needs from its neighbours.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillon.session import stage_table

BLOCK_ROWS = 1_000_000
# monotonically_increasing_id holds the partition above this bit and the row below it.
PARTITION_BIT = 33


def sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    offsets: Mapping[str, tuple[str, int]] | None = None,
    position: str | None = "position",
    size: str | None = None,
    where: Column | None = None,
    previous: Mapping[str, str] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add series position, series size and row offsets to ``df``.

    ``offsets`` maps an output name to ``(column, k)``: the value of ``column``
    ``k`` rows earlier in the same series (``k > 0``, a lag) or ``-k`` rows
    later (``k < 0``, a lead); null past either end.  ``position`` is 1-based;
    ``size`` (when named) is the number of rows of the series.  ``block_rows``
    is the most positions of one series whose offsets one task takes.

    With ``where``, which may use the offsets, only the rows it holds for are
    returned: offsets count all rows, ``position`` and ``size`` those returned.
    ``previous`` then maps an output name to a column whose value it takes from the
    row returned before.
    """
    sort = [F.col(c).asc_nulls_last() for c in [*keys, *order]]
    ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    rows = stage_table(ranged.withColumn("_at", F.monotonically_increasing_id()), "series-rows")
    numbered = _series_positions(rows.withColumn("_part", F.shiftright("_at", PARTITION_BIT)), list(keys))
    if offsets or where is not None:
        numbered = _offsets_in_blocks(numbered, list(keys), offsets or {}, block_rows)
    if where is not None:
        kept = numbered.where(where).select(*df.columns, *offsets or (), F.col("_block").alias("_part"), "_pos")
        numbered = _kept_positions(kept, list(keys), previous or {})
    added = [F.col(c) for c in [*(offsets or ()), *(previous or ())]]
    if position:
        added.append(F.col("_pos").alias(position))
    if size:
        added.append(F.col("_size").alias(size))
    return numbered.select(*df.columns, *added)


def _series_positions(rows: DataFrame, keys: list[str], last: Mapping[str, str] | None = None) -> DataFrame:
    """``rows`` with ``_pos`` and ``_size``, from the numbers ``_at`` given within parts of the order.

    ``last`` maps names to columns whose value it adds from the last row of the part before.
    """
    last = last or {}
    runs = rows.groupBy("_part", *keys).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n"), *[F.max_by(c, "_at").alias(name) for name, c in last.items()]
    )
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_part").alias("_run"),
        *[F.col(c).alias(f"_run_{c}") for c in keys],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        F.sum("_n").over(series).alias("_size"),
        *[F.lag(name).over(series.orderBy("_part")).alias(name) for name in last],
    )
    same = F.col("_part") == F.col("_run")
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_run_{c}"))
    if not keys:  # one row for each partition
        runs = F.broadcast(runs)
    return rows.join(runs, same).withColumn("_pos", F.col("_at") + F.col("_shift"))


def _kept_positions(rows: DataFrame, keys: list[str], previous: Mapping[str, str]) -> DataFrame:
    """Number what a filter left of each block, and fetch values from the row before."""
    block = Window.partitionBy(*keys, "_part").orderBy("_pos")
    within = [F.lag(c).over(block).alias(f"_in_{name}") for name, c in previous.items()]
    rows = stage_table(rows.select("*", F.row_number().over(block).alias("_at"), *within).drop("_pos"), "series-kept")
    numbered = _series_positions(rows, keys, {f"_before_{name}": c for name, c in previous.items()})
    return numbered.withColumns(
        {name: F.when(F.col("_at") == 1, F.col(f"_before_{name}")).otherwise(F.col(f"_in_{name}")) for name in previous}
    )


def _offsets_in_blocks(
    df: DataFrame, keys: list[str], offsets: Mapping[str, tuple[str, int]], block_rows: int
) -> DataFrame:
    """Take row offsets within blocks of consecutive positions.

    A block needs the last ``max lag`` rows of the block before it and the first
    ``max lead`` rows of the block after it; those rows are copied in as halo
    rows, used for the window and dropped afterwards.
    """
    max_lag = max([k for _, k in offsets.values() if k > 0], default=0)
    max_lead = max([-k for _, k in offsets.values() if k < 0], default=0)
    block_rows = max(block_rows, max_lag + max_lead + 1)
    block = F.floor((F.col("_pos") - 1) / block_rows)
    within = (F.col("_pos") - 1) % block_rows
    blocks = F.array(
        block,
        F.when(within >= block_rows - max_lag, block + 1),
        F.when(within < max_lead, block - 1),
    )
    copies = df.select("*", block.alias("_own"), F.explode(F.array_compact(blocks)).alias("_block"))
    w = Window.partitionBy(*keys, "_block").orderBy("_pos")
    taken = [(F.lag(c, k) if k > 0 else F.lead(c, -k)).over(w).alias(name) for name, (c, k) in offsets.items()]
    return copies.select("*", *taken).where("_block = _own")
