"""Propagation of linear recurrence state across the blocks of a long series.

A block's final state is its zero-state response plus the decayed state from the previous block. The responses
are computed in parallel, then combined in a short sequential pass over one row per block.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.blocks import Blocks
from wickline.operators.scans import collect_segment_results
from wickline.schemas import SERIES_KEY
from wickline.storage.scratch import materialize

# Rounding prevents a decaying value from reaching zero: it stalls at a small multiple of the smallest subnormal.
_UNDERFLOW_THRESHOLD = 1e-320
_DECAY_STEPS = 1_024


@dataclass(frozen=True)
class LinearRecurrence:
    """A recurrence over a state vector of ``width`` levels.

    ``advance(count, levels, inputs)`` returns the updated levels and must be linear in ``levels`` and ``inputs``.
    """

    width: int
    advance: Callable[[int, np.ndarray, np.ndarray], np.ndarray]

    def hand_on(
        self, count: int, levels: np.ndarray, length: int, response: np.ndarray
    ) -> np.ndarray:
        """Decay ``levels`` over ``length`` steps and add the block's zero-state ``response``.

        Stops early once further decay cannot change the floating-point result.
        """
        for offset in range(0, length, _DECAY_STEPS):
            previous = levels
            levels = self.advance(
                count + offset, levels, np.zeros(min(_DECAY_STEPS, length - offset))
            )
            if (
                (response + levels == response)
                | (levels == previous) & (np.abs(levels) < _UNDERFLOW_THRESHOLD)
            ).all():
                break
        return np.where(
            (np.abs(levels) < _UNDERFLOW_THRESHOLD) & (response != 0),
            response,
            response + levels,
        )


def _compute_block_response(
    recurrence: LinearRecurrence, state: tuple | None, *columns: np.ndarray
) -> tuple[tuple, np.ndarray]:
    """Return the block's current series position and zero-state response, as both a state tuple and a flat array."""
    inputs, is_owned, offsets = columns
    count, levels = state or (int(offsets[0]), np.zeros(recurrence.width))
    state = count + np.count_nonzero(is_owned), recurrence.advance(
        count, levels, inputs[is_owned]
    )
    return state, np.append(*state)


def _propagate_carries(recurrence: LinearRecurrence, responses: pa.Table) -> pa.Table:
    responses = responses.sort_by("block")
    carries = [np.array(responses["start"][0].as_py())]
    for end, *response in responses["response"].to_pylist()[:-1]:
        count = int(carries[-1][0])
        levels = carries[-1][1:]
        carries.append(
            np.append(
                end,
                recurrence.hand_on(count, levels, int(end) - count, np.array(response)),
            )
        )
    return responses.select([*SERIES_KEY, "block"]).append_column(
        "carry", pa.array(carries)
    )


def with_carry(
    df: DataFrame,
    blocks: Blocks,
    recurrence: LinearRecurrence,
    inputs: Column,
    seed: Column | None = None,
) -> DataFrame:
    """Add each block's incoming recurrence state to its first row as ``carry``.

    ``carry`` is an array of the input count before the block's owned rows, followed by the levels at that point.
    ``seed`` is the initial state of a series in the same format, and defaults to zeros. ``df`` must come from
    ``blocks.spread``. Split series are scanned twice, and one row for each of their blocks is broadcast.
    """
    seed = F.array_repeat(F.lit(0.0), recurrence.width + 1) if seed is None else seed
    if blocks.cuts is None:
        return df.withColumn("carry", F.when(F.col("opens"), seed))

    skewed_rows = blocks.in_long_groups(df).withColumn("start", seed)
    offset = seed[0] + F.col("block") * blocks.size
    response_fn = partial(_compute_block_response, recurrence)
    columns = [inputs, F.col("owned"), offset]
    segments = collect_segment_results(
        skewed_rows, response_fn, columns, "block", "start", width=recurrence.width
    )
    responses = segments.groupBy(*SERIES_KEY, "block").agg(
        F.max("start").alias("start"), F.max("result").alias("response")
    )
    schema = (
        f"{responses.select(*SERIES_KEY, 'block').schema.toDDL()}, carry array<double>"
    )
    carries = responses.groupBy(*SERIES_KEY).applyInArrow(
        lambda series: _propagate_carries(recurrence, series), schema
    )
    joined = df.join(
        F.broadcast(materialize(carries, "carries")), [*SERIES_KEY, "block"], "left"
    )
    return joined.withColumn("carry", F.when(F.col("opens"), F.coalesce("carry", seed)))
