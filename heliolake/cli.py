"""Run the telemetry jobs.

Each input is a Parquet file or directory and defaults to the corresponding table under --data. Log inputs
also accept kafka://host:port. Streaming jobs process the available data and stop, unless --every sets a
trigger interval. Restarting a job with the same --target resumes from its checkpoint.
"""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from heliolake import plans
from heliolake.features.extraction import BASIC_FEATURES, extract_complete_features
from heliolake.functions import topics
from heliolake.models import predictions
from heliolake.models.foreign import ForeignModel
from heliolake.models.state_model import StateModel
from heliolake.models.training import train_state_model
from heliolake.operators import halves, medians, windows
from heliolake.operators.messages import Subscription
from heliolake.operators.records import union_streams
from heliolake.operators.sky import NightRule
from heliolake.operators.window_topic import WindowTopic
from heliolake.operators.windows import Sliding
from heliolake.sensors import FLOW_SENSORS, RADIATION_FLOATS, SOURCES
from heliolake.session import build_session
from heliolake.sources import logs, tables
from heliolake.sources.archive import Archive
from heliolake.sources.files import Folder
from heliolake.sources.flow_archive import FlowArchive, HourlyRollup
from heliolake.sources.outputs import overwrite_and_read
from heliolake.sources.partitions import DEFAULT_ROWS_PER_FILE
from heliolake.sources.record_archive import CLOSING_AGE_MS, RecordArchive
from heliolake.streaming import (
    archiving,
    job,
    monitors,
    publishers,
    scoring,
    serving,
    windowing,
)

# Map each input option to the table that defines its schema.
RECORD_INPUTS = {source: f"{source}_records" for source in SOURCES}
LOG_INPUTS = {"source": "topic_log"}
PLANT_INPUTS = {"plants": "plants"}
REGISTRY_INPUTS = {"schemas": "schema_versions"}
MODEL_INPUTS = {"models": "state_models"}

SETTINGS = {
    "every": dict(
        help="keep running and start a batch at this interval, such as '20 seconds'"
    ),
    "files_per_batch": dict(
        type=int, help="limit a batch; only if file times are in arrival order"
    ),
    "hold_back_ms": dict(
        type=int, default=0, help="how far one stream's files may lag behind another's"
    ),
    "prefix": dict(
        default=topics.PRODUCTION_PREFIX, help="take the topics that start with this"
    ),
    "topics": dict(nargs="+", default=(), help="take just these topics"),
    "topic_sources": dict(
        nargs="+", default=(), help="take just these sources, such as cellar.flows"
    ),
    "pattern": dict(help="take the topics in which this regular expression matches"),
    "start": dict(
        type=datetime.fromisoformat, help="skip what arrived before this time (UTC)"
    ),
    "joined_at": dict(
        type=datetime.fromisoformat,
        required=True,
        help="when the subscriber joins (UTC)",
    ),
    "until": dict(
        type=date.fromisoformat, required=True, help="the last finished day to load"
    ),
    "target_topic": dict(
        default=topics.TILTED_RADIATION, help="what follows the system in the new topic"
    ),
    "min_altitude": dict(
        type=float, help="leave out direct light below this sun altitude in degrees"
    ),
    "width": dict(
        type=int, default=medians.DEFAULT_WINDOW_SIZE, help="messages per median"
    ),
    "suffix": dict(default=topics.MEDIAN_SUFFIX, help="ending of the smoothed topics"),
    "size_ms": dict(type=int, default=Sliding.size_ms, help="length of a window"),
    "slide_ms": dict(
        type=int, default=Sliding.slide_ms, help="time between the starts of windows"
    ),
    "delay_ms": dict(
        type=int, default=60_000, help="how far a record's time may be behind or ahead"
    ),
    "night_below": dict(
        type=float, default=NightRule.threshold, help="night up to this many W/m²"
    ),
    "hold_ms": dict(
        type=int, default=NightRule.hold_ms, help="least time between changes of night"
    ),
    "kind": dict(
        choices=SOURCES, default=SOURCES[0], help="which record stream to take"
    ),
    "closing_age_ms": dict(
        type=int, default=CLOSING_AGE_MS, help="compact what ended this long ago"
    ),
    "rows_per_file": dict(
        type=int, default=DEFAULT_ROWS_PER_FILE, help="size of a compacted file"
    ),
    "window_topic": dict(default=WindowTopic.name, help="the topic of packed windows"),
    "key_schema_id": dict(
        default=WindowTopic.key_schema_id, help="id of its key schema, in hex"
    ),
    "value_schema_id": dict(
        default=WindowTopic.value_schema_id, help="id of its value schema, in hex"
    ),
    "components": dict(type=int, default=10, help="number of principal components"),
    "revision": dict(type=int, required=True, help="number of the new model"),
    "model_files": dict(
        required=True, help="folder with features.json, a projection and a classifier"
    ),
    "allow_pickle": dict(
        action="store_true", help="load pickled stages, which can run any code"
    ),
    "servers": dict(required=True, help="Kafka bootstrap servers"),
    "name": dict(
        required=True, help="a query of heliolake.plans, such as daily_solar_energy"
    ),
}
STREAM_SETTINGS = ("every", "files_per_batch")
MERGED_STREAM_SETTINGS = ("every", "hold_back_ms")
SLIDING_WINDOW_SETTINGS = ("size_ms", "slide_ms")
NIGHT_SETTINGS = ("night_below", "hold_ms")
WINDOW_TOPIC_SETTINGS = ("window_topic", "key_schema_id", "value_schema_id")
COMPACTION_SETTINGS = ("closing_age_ms", "rows_per_file")


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed options for one CLI invocation, with helpers for reading its inputs."""

    spark: SparkSession
    options: argparse.Namespace

    def location(self, option: str) -> str:
        explicit_location = getattr(self.options, option)
        if not explicit_location and not self.options.data:
            raise SystemExit(f"give --{option} or --data")
        return explicit_location or tables.table_path(
            self.options.data, self.options.inputs[option]
        )

    def read(self, option: str) -> DataFrame:
        return tables.read_path(
            self.spark, self.location(option), self.options.inputs[option]
        )

    def stream(self, option: str = "source") -> DataFrame:
        location = self.location(option)
        table = self.options.inputs[option]
        if location.startswith("kafka://"):
            args = vars(self.options)
            subscription = Subscription(
                args.get("prefix", ""), tuple(args.get("topics", ()))
            )
            kafka_options = logs.kafka_options(
                location.removeprefix("kafka://"), subscription, args.get("start")
            )
            return logs.stream_kafka(
                self.spark, kafka_options, binary=table == "wire_log"
            )
        return tables.stream_path(
            self.spark, location, table, getattr(self.options, "files_per_batch", None)
        )

    def merged(self, reader: Callable[[str], DataFrame]) -> DataFrame:
        return union_streams(
            {
                source: reader(source)
                for source in SOURCES
                if source in self.options.inputs
            }
        )

    def follow(
        self, stream_df: DataFrame, job_class: type[job.StreamJob], *job_args: object
    ) -> None:
        stream_job = job_class(self.spark, self.options.target, *job_args)
        hold_back_ms = getattr(self.options, "hold_back_ms", 0)
        if self.options.every:
            stream_job.start(
                stream_df, self.options.every, hold_back_ms
            ).awaitTermination()
        else:
            stream_job.catch_up(stream_df, hold_back_ms)

    @property
    def sliding(self) -> Sliding:
        return Sliding(self.options.size_ms, self.options.slide_ms)

    @property
    def window_topic(self) -> WindowTopic:
        return WindowTopic(
            *(getattr(self.options, setting) for setting in WINDOW_TOPIC_SETTINGS)
        )

    @property
    def closed_ms(self) -> int:
        return time.time_ns() // 10**6 - self.options.closing_age_ms

    @property
    def model(self) -> StateModel:
        return StateModel.latest(self.read("models"))


COMMANDS: dict[str, tuple[Callable[[Run], None], dict[str, str], Sequence[str]]] = {}


def command(inputs: dict[str, str], *settings: str) -> Callable:
    """Register a function as a subcommand with the given input options and settings."""

    def register(function: Callable[[Run], None]) -> Callable[[Run], None]:
        COMMANDS[function.__name__.replace("_", "-")] = (function, inputs, settings)
        return function

    return register


@command({"source": "device_frames"} | REGISTRY_INPUTS, *STREAM_SETTINGS, "prefix")
def frame_bridge(run: Run) -> None:
    """Publish device frames as messages and quarantine malformed frames."""
    run.follow(
        run.stream(), publishers.FrameBridge, run.read("schemas"), run.options.prefix
    )


@command({"source": "wire_log"} | REGISTRY_INPUTS, *STREAM_SETTINGS)
def transcode(run: Run) -> None:
    """Transcode a binary log to a JSON log."""
    run.follow(run.stream(), publishers.WireTranscoder, run.read("schemas"))


@command(LOG_INPUTS | REGISTRY_INPUTS, *STREAM_SETTINGS)
def publish_binary(run: Run) -> None:
    """Encode a JSON log as a binary log using each topic's schemas; quarantine messages that match no schema."""
    run.follow(run.stream(), publishers.WirePublisher, run.read("schemas"))


@command(LOG_INPUTS | PLANT_INPUTS, *STREAM_SETTINGS, "prefix")
def decode_records(run: Run) -> None:
    """Decode a log into controller, radiation and flow records; other jobs can use the target as --data."""
    run.follow(
        run.stream(), publishers.RecordDecoder, run.read("plants"), run.options.prefix
    )


@command(
    LOG_INPUTS,
    *STREAM_SETTINGS,
    "prefix",
    "topics",
    "topic_sources",
    "pattern",
    "start",
)
def replay(run: Run) -> None:
    """Replay the selected topics, with offsets, to a new log."""
    options = run.options
    topic_names = tuple(options.topics)
    sources = tuple(options.topic_sources)
    subscription = Subscription(options.prefix, topic_names, sources, options.pattern)
    run.follow(run.stream(), publishers.TopicReplay, subscription, options.start)


@command(LOG_INPUTS, *STREAM_SETTINGS, "servers")
def to_kafka(run: Run) -> None:
    """Forward a log directory to Kafka with at-least-once delivery."""
    writer = logs.to_kafka(run.stream()).writeStream.format("kafka")
    configured_writer = writer.option("kafka.bootstrap.servers", run.options.servers)
    job.start(
        configured_writer, Folder(run.spark, run.options.target), run.options.every
    ).awaitTermination()


@command(
    {"source": "radiation_records"} | PLANT_INPUTS,
    *STREAM_SETTINGS,
    "target_topic",
    "min_altitude",
)
def tilted_irradiance(run: Run) -> None:
    """Publish the irradiance on each plant's collectors."""
    job_args = (run.read("plants"), run.options.target_topic, run.options.min_altitude)
    run.follow(run.stream(), publishers.TiltedIrradianceFeed, *job_args)


@command(LOG_INPUTS, *STREAM_SETTINGS, "width", "pattern", "suffix")
def rolling_median(run: Run) -> None:
    """Publish each topic's rolling median to a derived topic."""
    options = run.options
    run.follow(
        run.stream(),
        publishers.RollingMedianFeed,
        options.width,
        options.pattern,
        options.suffix,
    )


@command(LOG_INPUTS, *STREAM_SETTINGS, "prefix")
def archive(run: Run) -> None:
    """Archive each topic in its own typed table."""
    run.follow(run.stream(), archiving.TopicArchiver, run.options.prefix)


@command(LOG_INPUTS, "prefix")
def archive_backfill(run: Run) -> None:
    """Backfill the archive from the full retained log in one batch."""
    Archive(run.spark, run.options.target, run.options.prefix).store(run.read("source"))


@command({}, *COMPACTION_SETTINGS)
def compact_archive(run: Run) -> None:
    """Compact small files in the closed monthly partitions of the target topic archive."""
    cutoff_date = datetime.fromtimestamp(run.closed_ms / 1000, UTC).date()
    Archive(run.spark, run.options.target).compact(
        cutoff_date, run.options.rows_per_file
    )


@command(RECORD_INPUTS)
def load_records(run: Run) -> None:
    """Load hourly batches of the three record streams into their archives, partitioned by day."""
    for source in SOURCES:
        RecordArchive(run.spark, run.options.target, source).load(run.read(source))


@command({}, *COMPACTION_SETTINGS)
def compact_records(run: Run) -> None:
    """Merge the small files that load-records has left in the closed days at the target."""
    for source in SOURCES:
        record_archive = RecordArchive(run.spark, run.options.target, source)
        record_archive.compact_until(run.closed_ms, run.options.rows_per_file)


@command(RECORD_INPUTS, *STREAM_SETTINGS, "kind")
def archive_records(run: Run) -> None:
    """Deduplicate and archive one stream, keeping the first record per plant and timestamp."""
    stream_df = run.stream(run.options.kind)
    run.follow(stream_df, archiving.RecordArchiver, stream_df.schema)


@command({"flow": "flow_records", "frames": "device_frames"} | PLANT_INPUTS)
def archive_flows(run: Run) -> None:
    """Merge flow records and flow-meter frames into the flow archive."""
    flow_archive = FlowArchive(run.spark, run.options.target)
    flow_archive.add_records(run.read("flow"))
    flow_archive.add_frames(run.read("frames"), run.read("plants"))


@command({"flow": "flow_records"}, "until")
def hourly_rollup(run: Run) -> None:
    """Update the hourly flow statistics."""
    HourlyRollup(run.spark, run.options.target).apply_loads(
        run.read("flow"), run.options.until
    )


@command(LOG_INPUTS, *STREAM_SETTINGS, "prefix")
def latest_values(run: Run) -> None:
    """Maintain a table of the latest message per topic."""
    run.follow(run.stream(), serving.LatestValueCache, run.options.prefix)


@command(LOG_INPUTS | {"catalog": "sensor_catalog"}, *STREAM_SETTINGS, "prefix")
def sensor_panel(run: Run) -> None:
    """Maintain a table of the current value of each sensor in the catalog."""
    run.follow(
        run.stream(), serving.SensorPanel, run.read("catalog"), run.options.prefix
    )


@command(LOG_INPUTS, *STREAM_SETTINGS, "prefix")
def freshness(run: Run) -> None:
    """Maintain a table of each system's latest event time and lag."""
    run.follow(run.stream(), serving.FreshnessMonitor, run.options.prefix)


@command(LOG_INPUTS, *STREAM_SETTINGS, "prefix")
def envelope_feed(run: Run) -> None:
    """Publish a JSON envelope per valid message."""
    run.follow(run.stream(), serving.EnvelopeFeed, run.options.prefix)


@command(LOG_INPUTS, *STREAM_SETTINGS, "prefix", "joined_at")
def subscriber_feed(run: Run) -> None:
    """Send a subscriber a snapshot of the latest messages, then stream all subsequent messages."""
    feed = serving.SubscriberFeed(
        run.spark, run.options.target, run.options.joined_at, run.options.prefix
    )
    feed.send_snapshot(run.read("source"))
    feed.start(run.stream(), run.options.every).awaitTermination()


@command(RECORD_INPUTS, *MERGED_STREAM_SETTINGS)
def power_monitor(run: Run) -> None:
    """Append the solar yield and heating or cooling load for each record."""
    run.follow(run.merged(run.stream), monitors.PowerMonitor)


@command(
    {"controller": "controller_records", "radiation": "radiation_records"},
    *MERGED_STREAM_SETTINGS,
    *NIGHT_SETTINGS,
)
def state_monitor(run: Run) -> None:
    """Append every night, cloud and recooler fan state transition."""
    rule = NightRule(run.options.night_below, run.options.hold_ms)
    run.follow(run.merged(run.stream), monitors.StateMonitor, rule)


@command({"source": "flow_records"}, *STREAM_SETTINGS, *SLIDING_WINDOW_SETTINGS)
def window_statistics(run: Run) -> None:
    """Maintain sliding-window statistics for the flow meters."""
    run.follow(run.stream(), windowing.WindowStatistics, FLOW_SENSORS, run.sliding)


@command(
    {"source": "radiation_records"},
    *STREAM_SETTINGS,
    *SLIDING_WINDOW_SETTINGS,
    "delay_ms",
)
def radiation_statistics(run: Run) -> None:
    """Append pyranometer statistics for each window once the fleet-wide watermark passes it."""
    job_args = (RADIATION_FLOATS, run.sliding, run.options.delay_ms)
    run.follow(run.stream(), windowing.WatermarkedStatistics, *job_args)


@command(RECORD_INPUTS, *MERGED_STREAM_SETTINGS, *SLIDING_WINDOW_SETTINGS)
def pack_windows(run: Run) -> None:
    """Publish each window as packed half-window arrays when it closes."""
    run.follow(run.merged(run.stream), windowing.WindowPackingFeed, run.sliding)


@command(RECORD_INPUTS, *SLIDING_WINDOW_SETTINGS)
def pack_history(run: Run) -> None:
    """Overwrite the target table with packed windows for all historical records."""
    packed_df = halves.pack_half_windows(
        windows.assign_event_time_windows(run.merged(run.read), run.sliding)
    )
    overwrite_and_read(halves.filter_complete_windows(packed_df), run.options.target)


@command({"source": "window_records"} | MODEL_INPUTS | PLANT_INPUTS, *STREAM_SETTINGS)
def score_windows(run: Run) -> None:
    """Predict the machine state for each packed window."""
    run.follow(run.stream(), scoring.Scorer, run.model, run.read("plants"))


@command({"source": "window_records"}, *STREAM_SETTINGS, *WINDOW_TOPIC_SETTINGS)
def publish_windows(run: Run) -> None:
    """Publish packed windows as binary messages."""
    run.follow(run.stream(), publishers.WindowPublisher, run.window_topic)


@command(
    {"source": "window_messages"} | MODEL_INPUTS,
    *STREAM_SETTINGS,
    *WINDOW_TOPIC_SETTINGS,
)
def score_topic(run: Run) -> None:
    """Predict the machine state for each binary message in a window topic."""
    run.follow(run.stream(), scoring.TopicScorer, run.model, run.window_topic)


@command(
    RECORD_INPUTS | MODEL_INPUTS, *MERGED_STREAM_SETTINGS, *SLIDING_WINDOW_SETTINGS
)
def machine_state(run: Run) -> None:
    """Predict the machine state directly from the record streams."""
    run.follow(run.merged(run.stream), scoring.MachineStateJob, run.model, run.sliding)


@command(RECORD_INPUTS | MODEL_INPUTS, *SLIDING_WINDOW_SETTINGS)
def score_history(run: Run) -> None:
    """Overwrite the target table with predictions for all historical windows."""
    windowed_df = windows.assign_event_time_windows(run.merged(run.read), run.sliding)
    overwrite_and_read(
        predictions.predict_windows(windowed_df, run.model), run.options.target
    )


@command({"source": "window_records"}, "model_files", "allow_pickle")
def score_with_files(run: Run) -> None:
    """Overwrite the target table with predictions from an externally trained model."""
    model = ForeignModel.load(
        run.spark, run.options.model_files, run.options.allow_pickle
    )
    overwrite_and_read(
        model.predict(run.read("source"), ["seq", "plant_id"]), run.options.target
    )


@command({"source": "window_records"}, "components", "revision")
def train(run: Run) -> None:
    """Train on all labelled windows and add the model to the target model table."""
    training_df = extract_complete_features(
        run.read("source").where("critical IS NOT NULL"), BASIC_FEATURES, ["critical"]
    )
    model = train_state_model(
        training_df, BASIC_FEATURES, run.options.components, run.options.revision
    )
    if model is None:
        raise SystemExit("training needs both critical and uncritical windows")
    model.save(run.spark, run.options.target)


@command({}, "name")
def query(run: Run) -> None:
    """Overwrite the target table with the result of a predefined query over --data."""
    queries = plans.get_queries()
    if not run.options.data or run.options.name not in queries:
        raise SystemExit(
            f"give --data and one of these names: {', '.join(sorted(queries))}"
        )
    overwrite_and_read(
        queries[run.options.name](run.spark, run.options.data), run.options.target
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="heliolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (function, inputs, settings) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function, inputs=inputs)
        subparser.add_argument(
            "--target", required=True, help="folder for output, state and progress"
        )
        subparser.add_argument("--data", help="folder with the input tables")
        for option, table in inputs.items():
            subparser.add_argument(f"--{option}", help=f"location of the {table}")
        for setting in settings:
            subparser.add_argument(
                "--" + setting.replace("_", "-"), **SETTINGS[setting]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command line and run the selected job, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("heliolake").setLevel(logging.INFO)
    options.function(
        Run(spark or build_session(f"heliolake {options.function.__name__}"), options)
    )
