"""Queries for solar irradiance, thermal power and energy totals."""

from pyspark.sql import DataFrame, SparkSession

from heliolake.operators import energy, sites
from heliolake.operators.records import RECORD_KEY, deduplicate_records
from heliolake.plans import inputs
from heliolake.session import new_run_path
from heliolake.sources.tables import read_records, read_table, stream_table
from heliolake.streaming.monitors import PowerMonitor
from heliolake.streaming.publishers import TiltedIrradianceFeed


def sun_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the solar altitude and azimuth at the plant for each pyranometer record."""
    radiation = sites.with_site(
        read_table(spark, data_dir, "radiation_records"), _read_plants(spark, data_dir)
    )
    return sites.with_sun_position(radiation).select(
        "seq", *RECORD_KEY, "altitude_deg", "azimuth_deg"
    )


def tilted_irradiance_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the irradiance on each plant's collectors, and return it for every record."""
    feed = TiltedIrradianceFeed(
        spark,
        new_run_path(spark, "tilted_irradiance_feed"),
        _read_plants(spark, data_dir),
    )
    return feed.catch_up(
        stream_table(spark, data_dir, "radiation_records")
    ).results.read()


def plant_power_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute solar yield and heating or cooling load for each incoming record."""
    monitor = PowerMonitor(spark, new_run_path(spark, "plant_power_monitor"))
    return monitor.catch_up(inputs.read_merged_stream(spark, data_dir)).metrics.read()


def plant_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each plant's latest tank and collector temperatures, radiation and power for display."""
    return energy.build_overview(inputs.read_merged_history(spark, data_dir))


def thermal_power_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed thermal power of the solar and HVAC circuits per archived controller record."""
    return energy.compute_circuit_power(_read_controller_with_flows(spark, data_dir))


def daily_solar_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate solar heat gain and loss by plant and local day."""
    return energy.solar_energy_by_day(
        _read_controller_with_flows(spark, data_dir), _read_plants(spark, data_dir)
    )


def hourly_hvac_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heating energy, cooling energy and peak load by plant and hour."""
    return energy.hvac_energy_by_hour(_read_controller_with_flows(spark, data_dir))


def daily_irradiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate horizontal irradiation and sunshine duration by plant and local day."""
    (radiation,) = _read_deduplicated_records(spark, data_dir, "radiation")
    return energy.irradiation_by_day(radiation, _read_plants(spark, data_dir))


def daily_tilted_irradiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collector irradiation by plant and day, excluding direct irradiance at low solar altitudes."""
    (radiation,) = _read_deduplicated_records(spark, data_dir, "radiation")
    return energy.tilted_irradiation_by_day(radiation, _read_plants(spark, data_dir))


def collector_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each plant's solar power on irradiance and the collector-to-ambient temperature difference."""
    return energy.fit_response(
        energy.build_collector_samples(*_read_deduplicated_records(spark, data_dir))
    )


def _read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def _read_deduplicated_records(
    spark: SparkSession, data_dir: str, *sources: str
) -> list[DataFrame]:
    return [
        deduplicate_records(df)
        for df in read_records(spark, data_dir, *sources).values()
    ]


def _read_controller_with_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.with_flows(
        *_read_deduplicated_records(spark, data_dir, "controller", "flow")
    )
