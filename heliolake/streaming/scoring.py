"""Streaming jobs that predict the machine state for incoming windows."""

from pyspark.sql import DataFrame, SparkSession

from heliolake.models import predictions
from heliolake.models.state_model import StateModel
from heliolake.operators import wire
from heliolake.operators.messages import Subscription, subscribe
from heliolake.operators.window_topic import WindowTopic
from heliolake.operators.windows import Sliding, Windowed
from heliolake.session import cached
from heliolake.sizing import repartition_if_needed
from heliolake.sources.outputs import AppendTable, TextLog
from heliolake.sources.tables import SCHEMAS
from heliolake.streaming.job import StreamJob
from heliolake.streaming.windowing import MODEL_INPUT, ClosedWindowJob


class Scorer(StreamJob):
    """Scores packed windows into ``predictions`` and ``reports``; unscorable windows go to ``skipped``."""

    def __init__(
        self, spark: SparkSession, target: str, model: StateModel, plants: DataFrame
    ):
        super().__init__(spark, target)
        self.model, self.plants = model, plants
        key_schema = "seq bigint, plant_id bigint"
        self.predictions = AppendTable(
            spark,
            self.folder / "predictions",
            f"{key_schema}, {predictions.SCHEMA}, report string",
        )
        self.skipped = AppendTable(
            spark, self.folder / "skipped", f"{key_schema}, reason string"
        )
        self.reports = TextLog(spark, self.folder / "reports")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", "plant_id", "end_ms", *self.model.series)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = predictions.predict(
            repartition_if_needed(batch_df, "seq", "plant_id"),
            self.model,
            ["seq", "plant_id"],
        )
        with cached(predictions.with_report(scored_df, self.plants)) as results_df:
            valid_df = results_df.where("reason IS NULL")
            self._together(
                lambda: self.predictions.append(valid_df, batch_id),
                lambda: self.reports.append(valid_df.select("report"), batch_id),
                lambda: self.skipped.append(
                    results_df.where("reason IS NOT NULL"), batch_id
                ),
            )


class TopicScorer(StreamJob):
    """Scores a window topic's binary messages into ``predictions``; decoding failures go to ``undecodable``.

    A window with an undefined feature gets a null score and prediction, along with a reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        model: StateModel,
        topic: WindowTopic = WindowTopic(),
    ):
        super().__init__(spark, target)
        self.model, self.topic = model, topic
        predictions_schema = (
            f"seq bigint, plant_id bigint, {predictions.SCHEMA}, reason string"
        )
        self.predictions = AppendTable(
            spark, self.folder / "predictions", predictions_schema
        )
        undecodable_schema = f"{SCHEMAS['window_messages']}, reason string"
        self.undecodable = AppendTable(
            spark, self.folder / "undecodable", undecodable_schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return subscribe(stream_df, Subscription(names=(self.topic.name,)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = wire.drop_decoded_bytes(
            self.topic.decode(repartition_if_needed(batch_df, "seq"))
        )
        with cached(
            decoded_df.select(*batch_df.columns, "end_ms", *self.model.series, "reason")
        ) as windows_df:
            scored_df = predictions.predict(
                windows_df.where("reason IS NULL"), self.model, ["seq", "plant_id"]
            )
            self._together(
                lambda: self.predictions.append(scored_df, batch_id),
                lambda: self.undecodable.append(
                    windows_df.where("reason IS NOT NULL"), batch_id
                ),
            )


class MachineStateJob(ClosedWindowJob):
    """Computes ``predictions`` directly from the merged record streams, with no intermediate topic."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        model: StateModel,
        sliding: Sliding = Sliding(),
    ):
        super().__init__(spark, target, sliding)
        self.model = model
        schema = f"plant_id bigint, window_start_ms bigint, {predictions.SCHEMA}"
        self.predictions = AppendTable(spark, self.folder / "predictions", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*MODEL_INPUT)

    def closed(self, windowed: Windowed, batch_id: int) -> None:
        self.predictions.append(
            predictions.predict_windows(windowed, self.model), batch_id
        )
