"""Enrich records with plant site data: local time, solar position and collector irradiance.

The plants table grows with the fleet, so it has no join hint. Spark broadcasts it while its measured
size is below the threshold, and otherwise uses a shuffle join and splits skewed partitions.
"""

from pyspark.sql import DataFrame

from heliolake.functions import times
from heliolake.functions.numbers import finite_or_null, is_finite
from heliolake.operators.columns import aggregate, derive, derive_once

# Default collector tilt and azimuth for plants that do not specify them.
DEFAULT_TILT_DEG = 45.0
DEFAULT_FACING_DEG = 172.0

STANDARD_PRESSURE_HPA = 1013.25
STANDARD_TEMPERATURE_C = 15.0


def with_time_zone(
    df: DataFrame, plants_df: DataFrame, join_key: str = "plant_id"
) -> DataFrame:
    """Add the plant's ``time_zone``, defaulting to UTC if the plant or its zone is unknown."""
    zones_df = plants_df.selectExpr(
        join_key, f"{times.zone_or_utc('time_zone')} AS time_zone", "plant_id AS _id"
    )
    if join_key != "plant_id":
        zones_df = aggregate(zones_df, [join_key], time_zone="min_by(time_zone, _id)")
    return derive(
        df.join(zones_df.drop("_id"), join_key, "left"),
        time_zone="coalesce(time_zone, 'UTC')",
    )


def with_local_times(records_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Add the event time as epoch seconds and local datetime and time strings, plus the UTC offset."""
    local_df = derive(
        with_time_zone(records_df, plants_df),
        _wall=times.to_local_ms("event_ms", "time_zone"),
    )
    return derive(
        local_df,
        timestamp_s="event_ms / 1000D",
        local_text=times.format_datetime("_wall"),
        local_clock=times.format_time("_wall"),
        utc_offset_s="int((_wall - event_ms) div 1000)",
    ).drop("_wall")


def with_local_day(records_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Add ``local_day``, the date of ``event_ms`` in the plant's time zone."""
    local_day_sql = times.to_local_date(times.to_local_ms("event_ms", "time_zone"))
    return derive(with_time_zone(records_df, plants_df), local_day=local_day_sql)


def with_site(records_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Add the plant's coordinates and collector orientation; null where they are unknown."""
    sites_df = plants_df.selectExpr(
        "plant_id",
        "system_name",
        f"{finite_or_null('latitude')} AS latitude",
        f"{finite_or_null('longitude')} AS longitude",
        f"coalesce(tilt_deg, {DEFAULT_TILT_DEG}D) AS tilt_deg",
        f"coalesce(facing_deg, {DEFAULT_FACING_DEG}D) AS facing_deg",
    )
    return records_df.join(sites_df, "plant_id", "left")


def with_sun_position(
    df: DataFrame,
    pressure_hpa: float = STANDARD_PRESSURE_HPA,
    temperature_c: float = STANDARD_TEMPERATURE_C,
) -> DataFrame:
    """Add the sun's apparent ``altitude_deg`` and ``azimuth_deg`` (clockwise from north).

    Uses the almanac algorithm (Michalsky, Solar Energy 40(3), 1988), accurate to about 0.01 degrees,
    and corrects for atmospheric refraction while the sun is above the horizon.
    """
    atmospheric_factor_sql = (
        f"({pressure_hpa!r}D / 1010) * (283 / (273 + {temperature_c!r}D))"
    )
    intermediate_columns = {
        "_days": f"event_ms / {times.DAY_MS}D - 10957.5D",
        "_anomaly": "radians(357.528D + 0.9856003D * _days)",
        "_ecliptic": (
            "radians(280.460D + 0.9856474D * _days"
            " + 1.915D * sin(_anomaly) + 0.020D * sin(2 * _anomaly))"
        ),
        "_obliquity": "radians(23.439D - 0.0000004D * _days)",
        "_declination": "asin(sin(_obliquity) * sin(_ecliptic))",
        "_hour_angle": (
            "radians(280.46061837D + 360.98564736629D * _days + longitude"
            " - degrees(atan2(cos(_obliquity) * sin(_ecliptic), cos(_ecliptic))))"
        ),
        "_north": "radians(latitude)",
        "_sine": (
            "sin(_north) * sin(_declination) + cos(_north) * cos(_declination) * cos(_hour_angle)"
        ),
        "_height": "degrees(asin(if(abs(_sine) > 1, sign(_sine), _sine)))",
    }
    refraction_sql = f"{atmospheric_factor_sql} * (1.02D / 60) / tan(radians(_height + 10.3D / (_height + 5.11D)))"
    azimuth_from_south_sql = "atan2(sin(_hour_angle), cos(_hour_angle) * sin(_north) - tan(_declination) * cos(_north))"
    return df.selectExpr(
        "*",
        *(f"{expr} AS {name}" for name, expr in intermediate_columns.items()),
        f"_height + if(_height >= -0.8333D, {refraction_sql}, 0D) AS altitude_deg",
        f"pmod(degrees({azimuth_from_south_sql}) + 180, 360D) AS azimuth_deg",
    ).drop(*intermediate_columns)


def with_tilted_irradiance(
    df: DataFrame, min_altitude_deg: float | None = None
) -> DataFrame:
    """Add ``irradiance`` on the collector plane in W/m^2, clamped at a minimum of 0.

    The direct component diverges as the sun nears the horizon. If ``min_altitude_deg`` is set, that
    component is excluded below it. The result is null unless all operands are finite.
    """
    tilt_sql = "radians(tilt_deg)"
    azimuth_term_sql = f"sin({tilt_sql}) * cos(radians(azimuth_deg - facing_deg))"
    gain_sql = (
        f"cos({tilt_sql}) + try_divide({azimuth_term_sql}, tan(radians(altitude_deg)))"
    )
    if min_altitude_deg is not None:
        gain_sql = f"if(altitude_deg < {min_altitude_deg!r}D, 0 * {azimuth_term_sql}, {gain_sql})"
    direct_sql = "(double(total_radiation) - double(diffuse_radiation))"
    unclamped_df = derive_once(
        df, _raw=f"double(diffuse_radiation) + {direct_sql} * ({gain_sql})"
    )
    return derive(
        unclamped_df, irradiance=f"if({is_finite('_raw')}, greatest(_raw, 0D), null)"
    ).drop("_raw")
