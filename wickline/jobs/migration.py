"""Import and export jobs for a wide-column store with string-valued cells."""

from pyspark.sql import DataFrame

from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.jobs.backfill import validated_candles
from wickline.operators import cells
from wickline.schemas import CANDLE_KEY
from wickline.storage.outputs import publish
from wickline.storage.scratch import materialize


def import_cells(cells_df: DataFrame, output: str) -> DataFrame:
    """Convert a cell dump to a typed table at ``output/candles``. Invalid writes go to ``output/quarantine``."""
    writes_df = materialize(cells.parse_candle_writes(cells_df), "writes")
    publish(
        writes_df.filter("lacks IS NOT NULL").select("row_key", "put_seq", "lacks"),
        f"{output}/quarantine",
    )
    return publish(
        cells.recover_candles(writes_df), f"{output}/candles", order_by=CANDLE_KEY
    )


def export_cells(
    records: DataFrame, output: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Write the feed as cells to ``output/cells``, with each file sorted for bulk loading."""
    cells_df = cells.to_cells(validated_candles(records, output), periods)
    return publish(
        cells_df, f"{output}/cells", order_by=["row_key", "family", "qualifier"]
    )
