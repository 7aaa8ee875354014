"""Air temperatures of an atrium, measured at ten heights in each of its four corners."""

from pyspark.sql import DataFrame

from heliolake.functions import display, json_values, times, topics
from heliolake.functions.numbers import floor_to
from heliolake.functions.text import literal_list
from heliolake.operators import sites
from heliolake.operators.columns import aggregate, derive, derive_once
from heliolake.operators.messages import explode_fields
from heliolake.operators.records import deduplicate_records
from heliolake.operators.views import get_latest_per_schema, get_latest_by_key
from heliolake.session import checkpoint_to_storage

# Sensors are named by corner and height level, where level 0 is the floor.
CORNERS = ("TNE", "TNW", "TSE", "TSW")
HEIGHTS = range(10)


def get_current_temperatures(
    parsed_df: DataFrame, catalog_df: DataFrame, plants_df: DataFrame
) -> DataFrame:
    """Format each catalogued sensor's latest numeric reading, with the local time of its topic's latest message."""
    messages_df = checkpoint_to_storage(get_latest_per_schema(parsed_df))
    numeric_df = explode_fields(messages_df, ["topic", "seq"]).where(
        json_values.is_numeric("kind")
    )
    display_sql = display.with_unit(
        display.fixed(json_values.scalar_text("value")), "unit"
    )
    formatted_df = numeric_df.join(catalog_df, "sensor").selectExpr(
        "topic", "sensor", "seq", f"{display_sql} AS display"
    )
    latest_times_df = aggregate(
        messages_df,
        ["topic"],
        newest_ms="max(newest_ms)",
        system_name=topics.extract_system("topic"),
    )
    with_zone_df = sites.with_time_zone(latest_times_df, plants_df, "system_name")
    local_time_df = derive(
        with_zone_df, _wall=times.to_local_ms("newest_ms", "time_zone")
    )
    return (
        get_latest_by_key(formatted_df, ["topic", "sensor"])
        .join(local_time_df, "topic")
        .selectExpr(
            "system_name",
            "sensor",
            "seq",
            "display",
            f"{times.format_datetime('_wall')} AS updated_local",
        )
    )


def compute_height_profile(timestamped_df: DataFrame) -> DataFrame:
    """Aggregate temperatures per system, hour and height, with each mean's difference from the floor-level mean."""
    deduplicated_df = deduplicate_records(
        timestamped_df.select("topic", "event_ms", "seq", "value_json"),
        ["topic", "event_ms"],
    )
    messages_df = derive_once(
        deduplicated_df,
        fields=json_values.members("value_json"),
        system_name=topics.extract_system("topic"),
        hour_ms=floor_to("event_ms", times.HOUR_MS),
    )
    sensor_names_sql = literal_list(
        f"{corner}_{height}" for corner in CORNERS for height in HEIGHTS
    )
    readings_df = derive(
        explode_fields(messages_df, ["system_name", "hour_ms"]).where(
            f"sensor IN ({sensor_names_sql}) AND {json_values.is_numeric('kind')}"
        ),
        height_level="int(right(sensor, 1))",
        reading=json_values.as_double("value"),
    )
    height_stats_df = aggregate(
        readings_df,
        ["system_name", "hour_ms", "height_level"],
        n="count(*)",
        mean="avg(reading)",
        minimum="min(reading)",
        maximum="max(reading)",
    )
    floor_mean_sql = (
        "max(if(height_level = 0, mean, null)) OVER (PARTITION BY system_name, hour_ms)"
    )
    return derive(height_stats_df, above_floor=f"mean - {floor_mean_sql}")
