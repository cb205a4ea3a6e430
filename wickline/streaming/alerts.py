"""Streaming jobs that produce crossover alerts and direction scores from live signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.measures import gain, is_crossover, macd_side
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.models import direction
from wickline.operators import messages
from wickline.operators.candles import last_write
from wickline.operators.indicators import INDICATOR_INPUTS
from wickline.schemas import CANDLE_KEY, KEY_SCHEMA, PRICE_TYPE
from wickline.storage.table import FileSinkTable, VersionedTable
from wickline.streaming import runner
from wickline.streaming.series_state import ARRIVAL, live_revisions


def _decode_indicator_inputs(records: DataFrame) -> DataFrame:
    return messages.select_accepted(messages.decode(records), *ARRIVAL).select(
        "seq", *INDICATOR_INPUTS, *ARRIVAL
    )


class CrossoverAlerts:
    """Appends one alert to ``table`` for each candle that closes with a MACD signal line crossover."""

    def __init__(
        self, spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
    ) -> None:
        self.folder = folder
        self.periods = periods
        schema = f"{KEY_SCHEMA}, seq bigint, direction string, close {PRICE_TYPE}, rsi double, macd double"
        self.table = VersionedTable(
            spark, f"{folder}/alerts", schema, "start_time", hourly=True
        )

    def start(
        self,
        records: DataFrame,
        trigger: runner.Trigger = runner.PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start a streaming query that processes ``records`` in ``seq`` order."""
        crossovers = (
            live_revisions(_decode_indicator_inputs(records), self.periods)
            .filter(F.col("closed") & is_crossover(self.periods))
            .withColumn("direction", macd_side())
            .select(*self.table.schema.names)
        )
        return runner.start_foreach_batch(
            crossovers, self._write, f"{self.folder}/checkpoint", trigger
        )

    def _write(self, crossovers: DataFrame, _: int) -> None:
        self.table.add_new(last_write(crossovers, "~seq"), CANDLE_KEY)


class DirectionScoringJob:
    """Appends to ``table`` a saved model's probability of a price increase for each closed one-minute signal."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        self.folder = folder
        self.model = direction.DirectionModel.load(spark, model_path)
        schema = "seq bigint, symbol string, start_time bigint, gain double, probability double"
        self.table = FileSinkTable(spark, f"{folder}/scores", schema, "start_time")

    def start(
        self,
        records: DataFrame,
        trigger: runner.Trigger = runner.PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start a streaming query that processes ``records`` in ``seq`` order."""
        minute_candles = _decode_indicator_inputs(records).filter(
            F.col("kline_level") == direction.LEVEL
        )
        signals = (
            live_revisions(minute_candles)
            .filter("is_signal AND closed")
            .withColumn("gain", gain())
        )
        scores = self.model.score(direction.with_features(signals))
        return runner.start(
            scores, self.table.writer(scores), f"{self.folder}/checkpoint", trigger
        )
