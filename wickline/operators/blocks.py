"""Skew handling for ordered operations on groups of any size.

A window function processes an entire group in one task, and a single series may hold a third of all rows.
``Blocks`` detects oversized groups and range-partitions them on their order column, so that windows,
recurrences and joins run on many blocks in parallel. Block boundaries affect results only through
floating-point rounding. Normal-sized groups are not split and incur no overhead.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline import settings
from wickline.sizing import estimate_size_bytes
from wickline.storage.scratch import materialize

# Split points divide a skewed group into slices, and each block spans roughly this many slices.
SLICES_PER_BLOCK = 16
BLOCKS_PER_TASK = 4

# The block size grows to keep the block count within this limit, which bounds every broadcast in this module.
MAX_BLOCKS = 16_384
MAX_CUTS = 4 * MAX_BLOCKS * SLICES_PER_BLOCK

# Approximate per-row size of the key and order columns. Inputs too small for two blocks skip skew detection.
BYTES_PER_POSITION = 32

# The columns that ``spread`` adds besides ``n``.
LAYOUT_COLUMNS = ["block", "opens", "owned"]

_BLOCK_ID_EXPR = f"coalesce(_slice div {SLICES_PER_BLOCK}, 0)"


def _sample_by_hash(sample_interval: int, df: DataFrame) -> DataFrame:
    """Sample about one in ``sample_interval`` rows by hash.

    The sample only determines the split points; every row is still processed. Unlike ``DataFrame.sample``,
    this filter is pushed down through aggregates and into the scan.
    """
    return df.filter(F.xxhash64(*df.columns) <= 2**64 // sample_interval - 2**63 - 1)


@dataclass(frozen=True)
class Blocks:
    """Partitioning plan for a table's skewed groups. ``cuts`` holds the split points, or None if there is no skew."""

    keys: list[str]
    order: str
    size: int
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(cls, df: DataFrame, keys: list[str], order_col: str) -> "Blocks":
        """Plan blocks from the estimated group sizes of ``df``, reading only ``keys`` and ``order_col``.

        Keys must be non-null, and only a few rows in a group may share an ``order_col`` value.
        """
        spark = df.sparkSession
        positions = df.select(*keys, order_col)
        min_block_rows = settings.get_min_block_rows(spark)
        if estimate_size_bytes(positions) <= 2 * min_block_rows * BYTES_PER_POSITION:
            return cls(keys, order_col, min_block_rows)

        sample_interval = max(min_block_rows // (4 * SLICES_PER_BLOCK), 1)
        sample = _sample_by_hash(sample_interval, positions).persist()
        try:
            sizes = sample.groupBy(*keys).agg(
                (F.count("*") * sample_interval).alias("length")
            )
            total_rows, max_group_rows = (
                value or 0
                for value in sizes.agg(F.sum("length"), F.max("length")).first()
            )
            target_blocks = min(
                BLOCKS_PER_TASK * settings.get_shuffle_partitions(spark), MAX_BLOCKS
            )
            unsplit_plan = cls(
                keys, order_col, max(total_rows // target_blocks, min_block_rows)
            )
            return (
                unsplit_plan
                if max_group_rows <= 2 * unsplit_plan.size
                else unsplit_plan._cut_at(sample)
            )
        finally:
            sample.unpersist()

    def _cut_at(self, sample: DataFrame) -> "Blocks":
        """Downsample to one split point per slice, keeping only the groups larger than one block."""
        sample_interval = max(self.size // SLICES_PER_BLOCK, 1)
        cuts = (
            _sample_by_hash(sample_interval, sample)
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_set(self.order)).alias("_cuts"))
            .filter(F.size("_cuts") > self.size // sample_interval)
        )
        cuts_table = cuts.toArrow()
        counts = [len(group_cuts) for group_cuts in cuts_table["_cuts"]]
        if sum(counts) > MAX_CUTS:
            raise RuntimeError(
                f"{sum(counts)} cuts are too many to broadcast; raise {settings.MIN_BLOCK_ROWS_KEY}"
            )
        if not counts:
            return self
        return replace(
            self,
            cuts=cuts.sparkSession.createDataFrame(cuts_table, cuts.schema),
            most_cuts=max(counts),
        )

    @property
    def window(self) -> WindowSpec:
        """Window partitioned by group and block, sorted by the order column."""
        return Window.partitionBy(*self.keys, "block").orderBy(self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` ID that increases with the order column and is always 0 for unsplit groups."""
        if self.cuts is None:
            return df.withColumn("block", F.lit(0))
        return (
            self._with_slice(df)
            .withColumn("block", F.expr(_BLOCK_ID_EXPR))
            .drop("_slice")
        )

    def spread(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Partition rows into overlapping blocks, adding ``n`` and the ``LAYOUT_COLUMNS``.

        ``n`` is the exact 1-based row number within the whole group. Each row is ``owned`` by one block, which
        also holds copies of the preceding ``before`` rows and the following ``after`` rows. Frames over ``window``
        within those bounds are therefore complete for owned rows; drop the overlap rows afterwards.
        ``opens`` marks the first row of a block.
        """
        row_number = F.row_number().over(self.window)
        if self.cuts is None:
            numbered = self.assign(df).withColumn("_position", row_number)
            return numbered.selectExpr(
                *df.columns,
                "bigint(_position) AS n",
                "block",
                "_position = 1 AS opens",
                "true AS owned",
            )

        # Hash partitioning distributes blocks unevenly, so use enough partitions to balance load across cores.
        spark = df.sparkSession
        n_tasks = max(
            settings.get_shuffle_partitions(spark),
            BLOCKS_PER_TASK * spark.sparkContext.defaultParallelism,
        )
        return (
            self._with_slice(df)
            .join(
                F.broadcast(self._routes(df, before, after)),
                [*self.keys, "_slice"],
                "left",
            )
            .fillna(0, ["block", "_offset"])
            .repartition(n_tasks, *self.keys, "block")
            .withColumn("_position", row_number)
            .selectExpr(
                *df.columns,
                "_offset + _position AS n",
                "block",
                "_position = 1 AS opens",
                f"_slice IS NULL OR (_offset + _position - 1) div {self.size} = block AS owned",
            )
        )

    def running(
        self,
        df: DataFrame,
        totals: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        inclusive: bool = False,
    ) -> DataFrame:
        """Add running sums and maxima over all preceding rows in the group, across block boundaries.

        ``df`` must have a ``block`` column and no overlap rows. With ``inclusive``, the current row and its ties
        are included. An empty frame gives a sum of 0 and a null maximum. To get the latest value, take the
        maximum of a struct whose first field is the order column. Skewed groups are scanned twice, so pass
        expensive inputs through ``reusable`` first.
        """
        totals, maxima = totals or {}, maxima or {}
        measures = {name: (F.sum, value) for name, value in totals.items()}
        measures |= {name: (F.max, value) for name, value in maxima.items()}
        frame = (
            self.window
            if inclusive
            else self.window.rowsBetween(Window.unboundedPreceding, -1)
        )
        results = {
            name: agg_fn(value).over(frame)
            for name, (agg_fn, value) in measures.items()
        }
        results |= {name: F.coalesce(results[name], F.lit(0)) for name in totals}
        if self.cuts is None:
            return df.withColumns(results)

        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            self.in_long_groups(df)
            .groupBy(*self.keys, "block")
            .agg(
                *[
                    agg_fn(value).alias(f"_{name}")
                    for name, (agg_fn, value) in measures.items()
                ]
            )
            .withColumns(
                {
                    f"_{name}": agg_fn(f"_{name}").over(preceding_blocks)
                    for name, (agg_fn, _) in measures.items()
                }
            )
        )
        results |= {
            name: results[name] + F.coalesce(f"_{name}", F.lit(0)) for name in totals
        }
        results |= {name: F.greatest(results[name], f"_{name}") for name in maxima}
        joined = df.join(F.broadcast(prefix_aggregates), [*self.keys, "block"], "left")
        return joined.withColumns(results).drop(*[f"_{name}" for name in measures])

    def reusable(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` if ``running`` would scan it twice."""
        return df if self.cuts is None else materialize(df, label)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to a ``lookup`` with a few rows per group, salting skewed groups by block."""
        if self.cuts is None:
            return df.join(lookup, self.keys, how)
        return (
            self._salted(df)
            .join(self._for_every_salt(lookup), [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    @contextmanager
    def joins_to(self, df: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function for repeated inner joins to ``df``, which is shuffled once and cached until exit."""
        keys = [*self.keys, "_salt"]
        cached = (
            self._salted(df)
            .repartition(settings.get_shuffle_partitions(df.sparkSession), *keys)
            .persist()
        )
        try:
            yield lambda lookup: cached.join(
                self._for_every_salt(lookup).hint("shuffle_hash"), keys
            ).drop("_salt")
        finally:
            cached.unpersist()

    def _salted(self, df: DataFrame) -> DataFrame:
        if self.cuts is None:
            return df.withColumn("_salt", F.expr("0L"))
        return (
            self._with_slice(df)
            .withColumn("_salt", F.expr(_BLOCK_ID_EXPR))
            .drop("_slice")
        )

    def _for_every_salt(self, lookup: DataFrame) -> DataFrame:
        if self.cuts is None:
            return lookup.withColumn("_salt", F.expr("explode(array(0L))"))
        last_slices = self.cuts.select(*self.keys, F.size("_cuts").alias("_slice"))
        return (
            lookup.join(F.broadcast(last_slices), self.keys, "left")
            .withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.expr(_BLOCK_ID_EXPR)))
            )
            .drop("_slice")
        )

    def in_long_groups(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the skewed groups that this plan splits."""
        return df.join(
            F.broadcast(self.cuts.select(*self.keys)), self.keys, "left_semi"
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of split points at or before a row, by binary search; null for unsplit groups."""
        joined = df.join(F.broadcast(self.cuts), self.keys, "left").withColumn(
            "_at", F.lit(0)
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            probe = f"_at + {2**bit}"
            joined = joined.withColumn(
                "_at",
                F.expr(f"if(get(_cuts, {probe} - 1) <= {self.order}, {probe}, _at)"),
            )
        # ``explode`` prevents predicate pushdown into the search, where a predicate would triple in size at each step.
        return joined.selectExpr(
            *df.columns, "explode(array(if(_cuts IS NULL, NULL, _at))) AS _slice"
        )

    def _routes(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Map each slice to the blocks that need it, with the row offset of each block's first slice."""
        group_window = Window.partitionBy(*self.keys)
        first_block = f"greatest(_start - {after}, 0) div {self.size}"
        last_block = f"(least(_start + count + {before}, _length) - 1) div {self.size}"
        return (
            self._with_slice(self.in_long_groups(df))
            .groupBy(*self.keys, "_slice")
            .count()
            .withColumn(
                "_start",
                F.sum("count").over(group_window.orderBy("_slice")) - F.col("count"),
            )
            .withColumn("_length", F.sum("count").over(group_window))
            .withColumn(
                "block", F.expr(f"explode(sequence({first_block}, {last_block}))")
            )
            .withColumn(
                "_offset", F.min("_start").over(Window.partitionBy(*self.keys, "block"))
            )
            .select(*self.keys, "_slice", "block", "_offset")
        )
