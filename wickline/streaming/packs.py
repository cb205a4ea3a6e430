"""Pack streaming rows by series before shuffling them to a stateful operator.

A single task holds the state for each series, and Spark adds tens of microseconds of overhead per row passed
to a Python state function. A *pack* is one row containing many Arrow-serialized rows. Packing and unpacking run
on all cores, leaving only a few array operations for the task that handles a hot series.

Raw messages are also shuffled as packs: columnar compression reduces them to less than half their row-format size.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.schemas import SERIES_KEY

# Number of Arrow batches to combine before packing; fewer, larger packs reduce overhead.
_BATCHES_PER_CHUNK = 16

# The pack header stores the uncompressed sizes of the schema and the row data.
_PACK_HEADER_FORMAT = "<qq"
_CODEC = "zstd"


def serialize_pack(table: pa.Table) -> bytes:
    """Serialize and compress a table. The schema stays uncompressed so the shuffle codec can compress it across packs."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    stream = sink.getvalue()
    schema_size = table.schema.serialize().size
    header = struct.pack(_PACK_HEADER_FORMAT, schema_size, stream.size - schema_size)
    return b"".join(
        [header, stream[:schema_size], pa.compress(stream[schema_size:], _CODEC)]
    )


def _deserialize_pack(pack: bytes) -> pa.Table:
    schema_size, data_size = struct.unpack_from(_PACK_HEADER_FORMAT, pack)
    payload = memoryview(pack)[struct.calcsize(_PACK_HEADER_FORMAT) :]
    return pa.ipc.open_stream(
        b"".join(
            [
                payload[:schema_size],
                pa.decompress(payload[schema_size:], data_size, _CODEC),
            ]
        )
    ).read_all()


def deserialize_packs(packs: Iterable[bytes]) -> pa.Table:
    """Deserialize one or more packs into a single Arrow table."""
    return pa.concat_tables(map(_deserialize_pack, packs)).combine_chunks()


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for chunk in batched(filter(len, batches), _BATCHES_PER_CHUNK):
        yield pa.Table.from_batches(chunk).combine_chunks()


def _pack_groups(table: pa.Table, keys: pa.Table) -> list[pa.RecordBatch]:
    indexed_keys = keys.append_column("row", pa.array(np.arange(len(table))))
    groups = indexed_keys.group_by(keys.column_names, use_threads=False).aggregate(
        [("row", "list")]
    )
    packs = pa.array(
        [
            serialize_pack(table.take(row_indices.values))
            for row_indices in groups["row_list"]
        ]
    )
    return groups.select(keys.column_names).append_column("pack", packs).to_batches()


def _pack_by_keys(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _combine_batches(batches):
        yield from _pack_groups(table, table.select(keys))


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return (
        table.group_by(table.column_names, use_threads=False)
        .aggregate([])
        .cast(table.schema)
    )


def _pack_by_range(
    column: str, cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _combine_batches(batches):
        distinct_rows = _drop_duplicates(table).combine_chunks()
        partition_ids = np.searchsorted(
            cuts, distinct_rows[column].fill_null(-(2**63)).to_numpy(), side="right"
        )
        yield from _pack_groups(
            distinct_rows, pa.table({"part": partition_ids.astype(np.int32)})
        )


def _unpack_and_deduplicate(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if packs := [pack for batch in batches for pack in batch["pack"].to_pylist()]:
        yield from _drop_duplicates(deserialize_packs(packs)).to_batches()


def _unpack_individually(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch["pack"]:
            yield from _deserialize_pack(pack.as_py()).to_batches()


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from deserialize_packs(batch["pack"].to_pylist()).to_batches()


def pack_by_series(df: DataFrame) -> DataFrame:
    """Group rows by series within each partition and serialize them into a ``pack`` column."""
    return df.mapInArrow(
        partial(_pack_by_keys, SERIES_KEY),
        "symbol string, kline_level string, pack binary",
    )


def unpack(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the ``pack`` column into rows with the given schema."""
    return packed_df.select("pack").mapInArrow(_unpack_batches, schema)


def repartition_by_id(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition into ``num_partitions`` partitions, using the int column ``part`` as the partition ID."""
    packed_df = df.mapInArrow(partial(_pack_by_keys, ["part"]), "part int, pack binary")
    return packed_df.repartitionById(num_partitions, "part").mapInArrow(
        _unpack_individually, df.schema
    )


def deduplicate_by_range(df: DataFrame, column: str, max_partitions: int) -> DataFrame:
    """Deduplicate rows and partition them into at most ``max_partitions`` ascending ranges of a bigint column.

    Each range must fit in memory. Duplicates are dropped before and after the shuffle, so they cannot cause skew.
    """
    range_keys = df.select(column).dropna().repartitionByRange(max_partitions, column)
    lower_bounds = sorted(
        bound
        for _, bound in range_keys.groupBy(F.spark_partition_id())
        .agg(F.min(column))
        .collect()
    )
    split_points = np.array(lower_bounds[1:], np.int64)
    packed_df = df.mapInArrow(
        partial(_pack_by_range, column, split_points), "part int, pack binary"
    )
    return packed_df.repartitionById(len(split_points) + 1, "part").mapInArrow(
        _unpack_and_deduplicate, df.schema
    )
