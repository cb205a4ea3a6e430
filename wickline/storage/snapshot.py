"""Point-in-time reads of a candle table, with partition pruning and predicate pushdown."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import to_partition_date
from wickline.operators.candles import get_latest_rows, latest_value_aggregates
from wickline.operators.frames import join_series
from wickline.schemas import (
    CANDLE_KEY,
    CANDLE_VALUE_COLUMNS,
    DERIVED_COLUMNS,
    SERIES_KEY,
    STORE_COLUMNS,
    STORE_SCHEMA,
)
from wickline.sizing import estimate_size_bytes

# ``stale_writes`` counts a candle's writes not yet reflected in its series' indicators, such as late messages.
SNAPSHOT_COLUMNS = [*STORE_COLUMNS, "stale_writes", "cold"]
DAY_SCHEMA = f"{STORE_SCHEMA}, stale_writes bigint, cold boolean, key_hash bigint"

# Maximum number of symbols or keys to push down to the file scan as an IN filter. Larger sets use a join.
MAX_LISTED = 1_000

# Up to this size, merging all candles is cheaper than an extra pass to find the latest ones first.
SMALL_MERGE_THRESHOLD_BYTES = 4 * 2**20


def key_hash() -> Column:
    """Return the hash of the candle key used by the Parquet bloom filters."""
    return F.xxhash64(*CANDLE_KEY)


def symbol_bucket(symbol: Column | str, num_buckets: Column | int) -> Column:
    """Return the hash bucket for a symbol."""
    return F.pmod(F.hash(symbol), F.lit(num_buckets))


def union_writes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored candles with their updates, giving the stored rows the lowest ``version``."""
    return stored.selectExpr(*SNAPSHOT_COLUMNS, "-1L AS version").union(
        updates.select(*SNAPSHOT_COLUMNS, "version")
    )


def build_merge_aggregates() -> list[Column]:
    """Build aggregates that keep a candle's latest values and the indicators of the latest write that has any."""
    return [
        *latest_value_aggregates(["seq", *CANDLE_VALUE_COLUMNS], "version"),
        *latest_value_aggregates(DERIVED_COLUMNS, "if(n IS NULL, NULL, version)"),
        F.expr(
            "if(max_by(stale_writes, version) > 0, sum(stale_writes), 0) AS stale_writes"
        ),
        F.bool_or("cold").alias("cold"),
    ]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view made up of the ``index`` of compacted partitions and ``pending`` streaming revisions.

    Filter methods narrow the snapshot, and ``read`` returns its rows. ``edition`` is the index path,
    ``pending_batches`` holds the IDs of later micro-batches, and ``upserts`` counts the batch upserts so far.
    """

    path: str
    edition: str | None
    index: DataFrame
    pending: DataFrame
    pending_batches: range
    upserts: int
    key_filters: tuple[Column, ...] = ()

    def of_symbols(self, symbols: Sequence[str]) -> "Snapshot":
        """Filter the snapshot to ``symbols`` so that only their buckets are scanned."""
        in_symbols = F.col("symbol").isin(*symbols)
        symbol_array = F.lit(list(symbols)).cast("array<string>")
        in_bucket = F.exists(
            symbol_array,
            lambda symbol: symbol_bucket(symbol, F.col("buckets")) == F.col("bucket"),
        )
        return replace(
            self,
            index=self.index.filter(in_symbols),
            pending=self.pending.filter(in_bucket),
        )._where(in_symbols)

    def at_keys(self, keys: DataFrame) -> "Snapshot":
        """Prune the snapshot for a lookup of ``keys``; other candles may be missing or incomplete.

        Only partitions for the keys' series and dates are scanned. For small key sets, bloom filters prune row groups.
        """
        keys = keys.select(*CANDLE_KEY).dropna()
        series_dates = keys.select(
            *SERIES_KEY, to_partition_date("start_time").alias("date")
        ).distinct()
        pruned = replace(
            self, index=self.index.join(series_dates, series_dates.columns, "left_semi")
        )
        key_rows = (
            keys.select("symbol", key_hash().alias("key_hash"))
            .distinct()
            .take(MAX_LISTED + 1)
        )
        if len(key_rows) > MAX_LISTED:
            return pruned
        hash_filter = F.col("key_hash").isin([row.key_hash for row in key_rows])
        return pruned.of_symbols(sorted({row.symbol for row in key_rows}))._where(
            hash_filter
        )

    def read(
        self,
        index_filter: Column | None = None,
        latest_count: int | None = None,
        count_filter: str = "true",
    ) -> DataFrame:
        """Read the partitions matching ``index_filter`` (default: all), including any other candles they contain.

        Only dates with pending revisions are merged; the rest of the table is scanned without a shuffle.
        With ``latest_count``, a candle may be omitted if its series has at least that many newer candles matching
        ``count_filter``. This broadcasts one cutoff row per series.
        """
        pending_dates = self.pending_dates()
        partition_dates = self.folders(
            self.index if index_filter is None else self.index.filter(index_filter)
        )
        unchanged = self.scan(
            [name for name, day in partition_dates.items() if day not in pending_dates]
        )
        if not pending_dates:
            return unchanged
        stored = self.scan(
            [name for name, day in partition_dates.items() if day in pending_dates]
        )
        writes = union_writes(stored, self.pending)
        if (
            latest_count is not None
            and estimate_size_bytes(writes) > SMALL_MERGE_THRESHOLD_BYTES
        ):
            keys = (
                writes.groupBy(*CANDLE_KEY)
                .agg(*build_merge_aggregates())
                .filter(count_filter)
                .select(*CANDLE_KEY)
            )
            cutoffs = (
                get_latest_rows(keys, latest_count)
                .filter(f"recency >= {latest_count}")
                .selectExpr(*SERIES_KEY, "start_time AS oldest")
            )
            writes = writes.join(F.broadcast(cutoffs), SERIES_KEY, "left").filter(
                "oldest IS NULL OR start_time >= oldest"
            )
        return unchanged.union(
            writes.groupBy(*CANDLE_KEY).agg(*build_merge_aggregates())
        )

    def since(self, start_points: DataFrame, lookback: int) -> DataFrame:
        """Read each given series from its ``point`` timestamp onward, plus at least ``lookback`` preceding candles."""
        entries = self.index.join(start_points, SERIES_KEY).withColumn(
            "earlier", F.col("date") < to_partition_date("point")
        )
        count_from_point = F.min(F.when(F.col("earlier"), F.col("newer_candles"))).over(
            Window.partitionBy(*SERIES_KEY)
        )
        pruned = replace(self, index=entries.withColumn("from_point", count_from_point))
        symbols = [
            row.symbol
            for row in start_points.select("symbol").distinct().take(MAX_LISTED + 1)
        ]
        if len(symbols) <= MAX_LISTED:
            pruned = pruned.of_symbols(symbols)
        candles = pruned.read(
            F.expr(f"NOT earlier OR newer_candles < from_point + {lookback}")
        )
        return join_series(candles, start_points.select(*SERIES_KEY))

    def stale_starts(self) -> DataFrame:
        """Return a subset of the candle keys with stale writes that includes the earliest one in each series."""
        stored_keys = self.index.filter("first_stale IS NOT NULL").selectExpr(
            *SERIES_KEY, "first_stale AS start_time"
        )
        return stored_keys.union(
            self.pending.filter("stale_writes > 0").select(*CANDLE_KEY)
        )

    def pending_writes(self) -> DataFrame:
        """Merge pending revisions into one write per candle. Partial aggregation before the shuffle avoids skew."""
        writes = self.pending
        if self.pending_batches:
            writes = writes.groupBy(*CANDLE_KEY).agg(
                *build_merge_aggregates(), F.max("version").alias("version")
            )
        return writes.select(*SNAPSHOT_COLUMNS, "version")

    def pending_dates(self) -> set[date]:
        """Return the partition dates affected by pending revisions."""
        dates = self.pending.select(to_partition_date("start_time")).distinct()
        return {day for day, in dates.collect()} if self.pending_batches else set()

    def folders(self, entries: DataFrame) -> dict[str, date]:
        """Map the directories in ``entries`` to their dates. Collects fewer paths than Spark lists to plan the scan."""
        return (
            dict(entries.select("folder", "date").distinct().collect())
            if self.edition
            else {}
        )

    def scan(self, partition_dirs: Sequence[str]) -> DataFrame:
        """Read the compacted candles in ``partition_dirs`` without applying pending revisions."""
        df = self.index.sparkSession.read.schema(DAY_SCHEMA).parquet(
            *(f"{self.path}/{name}" for name in partition_dirs)
        )
        return reduce(DataFrame.where, self.key_filters, df).select(*SNAPSHOT_COLUMNS)

    def _where(self, key_filter: Column) -> "Snapshot":
        return replace(
            self,
            pending=self.pending.filter(key_filter),
            key_filters=(*self.key_filters, key_filter),
        )
