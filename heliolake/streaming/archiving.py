"""Streaming jobs that archive their input, deduplicated by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heliolake.functions import topics
from heliolake.operators.messages import Subscription, subscribe
from heliolake.operators.records import RECORD_KEY, deduplicate_records
from heliolake.sources.archive import Archive
from heliolake.sources.outputs import KeyedTable
from heliolake.streaming.job import StreamJob


class TopicArchiver(StreamJob):
    """Stores each topic matching a prefix in a typed table in ``archive``."""

    def __init__(
        self, spark: SparkSession, target: str, prefix: str = topics.PRODUCTION_PREFIX
    ):
        super().__init__(spark, target)
        self.archive = Archive(spark, target, prefix)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return subscribe(stream_df, Subscription(self.archive.prefix))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.archive.store(batch_df)


class RecordArchiver(StreamJob):
    """Stores the first record per plant and event time in ``table``.

    The table itself serves as the deduplication state, so duplicates are dropped however late they arrive.
    """

    def __init__(self, spark: SparkSession, target: str, schema: StructType | str):
        super().__init__(spark, target)
        self.table = KeyedTable(
            spark, self.folder / "records", schema, RECORD_KEY, "event_ms"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.insert_new_only(deduplicate_records(batch_df))
