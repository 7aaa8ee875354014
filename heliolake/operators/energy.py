"""Thermal power and irradiation metrics, and their totals over time.

Aggregations and regression fits expect records with unique keys, as returned by
:func:`~heliolake.operators.records.deduplicate_records`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliolake.functions import display
from heliolake.functions.numbers import (
    float_to_decimal_double,
    finite_or_null,
    floor_to,
    is_finite,
)
from heliolake.functions.text import literal
from heliolake.functions.thermal import CIRCUITS, HVAC, SOLAR
from heliolake.functions.times import DAY_MS, HOUR_MS
from heliolake.operators import sites
from heliolake.operators.columns import aggregate, derive, explode_rows_sql
from heliolake.operators.ordered import Reach, lowest, with_running_aggregates
from heliolake.operators.records import KEY_ORDER, RECORD_KEY, union_streams
from heliolake.operators.series import MAX_GAP_MS, latest_record_scan
from heliolake.sensors import PLANT_KEY, PLAUSIBLE_TEMPERATURE_RANGE, SOURCES

# Sensors required from each stream to compute the power metrics.
POWER_SENSORS = {
    "controller": tuple(
        name for circuit in CIRCUITS for name in circuit.controller_sensors
    ),
    "flow": tuple(circuit.flow for circuit in CIRCUITS),
}
# Unit and sensors shown in the plant overview, by stream.
OVERVIEW_SENSORS = {
    "controller": (
        "°C",
        ("tsh0", "tsh1", "tsh2", "tsh3", "tsc0", "tsc1", "tsoc_1", "tsoc_2"),
    ),
    "radiation": ("W/m²", ("total_radiation", "diffuse_radiation")),
}
LOW_SUN_DEG = 5.0
MIN_FIT_SAMPLES = 10
MAX_SQUARED_CORRELATION = 0.9999

# The controller stream is listed last so that the as-of join includes records with the same timestamp.
_PAIRING_ORDER = KEY_ORDER.then_by("source_rank")
_DURATION_MS_SQL = f"if(_next_ms - event_ms <= {MAX_GAP_MS}, _next_ms - event_ms, 0L)"


def with_power_metrics(aligned_df: DataFrame) -> DataFrame:
    """Add the solar yield and the heating or cooling load for display, in kW."""
    return derive(
        aligned_df,
        solar_active=SOLAR.active,
        solar_kw=f"abs({SOLAR.active_power})",
        hvac_mode=f"""CASE WHEN NOT {HVAC.active} THEN 'inactive'
            WHEN {HVAC.power} < 0 THEN 'heating' WHEN {HVAC.power} >= 0 THEN 'cooling' END""",
        hvac_kw=f"abs({HVAC.active_power})",
    )


def build_overview(merged_df: DataFrame) -> DataFrame:
    """Return each plant's current key metrics as ``item``, ``mode`` and ``display`` text.

    Values come from each stream's latest record by arrival time. Missing values are shown as a dash.
    """
    latest_exprs, power_inputs, items = {}, {}, []
    for source in SOURCES:
        unit, display_sensors = OVERVIEW_SENSORS.get(source, ("", ()))
        power_sensors = POWER_SENSORS.get(source, ())
        record_sql = f"struct({', '.join((*display_sensors, *power_sensors))})"
        latest_exprs[source] = (
            f"max_by({record_sql}, struct(arrived_at, seq)) FILTER (WHERE source = '{source}')"
        )
        power_inputs |= {
            name: f"if({source} IS NULL, 0F, {source}.{name})" for name in power_sensors
        }
        items += [
            _build_overview_item(
                name,
                "null",
                finite_or_null(float_to_decimal_double(f"{source}.{name}")),
                1,
                unit,
            )
            for name in display_sensors
        ]
    items.append(
        _build_overview_item(
            "solar_power", "if(solar_active, 'active', 'inactive')", "solar_kw", 2, "kW"
        )
    )
    items.append(_build_overview_item("hvac_power", "hvac_mode", "hvac_kw", 2, "kW"))
    current_df = with_power_metrics(
        derive(aggregate(merged_df, PLANT_KEY, **latest_exprs), **power_inputs)
    )
    text_sql = (
        f"if(decimals = 1, {display.fixed('value', 1)}, {display.fixed('value', 2)})"
    )
    return current_df.selectExpr(*PLANT_KEY, explode_rows_sql(items)).selectExpr(
        *PLANT_KEY,
        "item",
        "mode",
        f"coalesce({display.with_unit(text_sql, 'unit')}, '-') AS display",
    )


def with_durations(records: DataFrame) -> DataFrame:
    """Add ``lasted_ms``: the time until the plant's next record, or 0 if none follows within ``MAX_GAP_MS``."""
    with_next_df = with_running_aggregates(
        records, KEY_ORDER, _next_ms=lowest("event_ms", Reach.AFTER)
    )
    return derive(with_next_df, lasted_ms=_DURATION_MS_SQL).drop("_next_ms")


def with_flows(controller_df: DataFrame, flow_df: DataFrame) -> DataFrame:
    """As-of join the latest flows (initially 0) to controller records, adding ``flow_age_ms`` and ``lasted_ms``."""
    flow_sensors = POWER_SENSORS["flow"]
    joined_df = with_running_aggregates(
        union_streams(
            {
                "flow": flow_df.select(*RECORD_KEY, *flow_sensors),
                "controller": controller_df,
            }
        ),
        _PAIRING_ORDER,
        _flow=latest_record_scan("flow", ("event_ms", *flow_sensors)),
        _next_ms=lowest("if(source = 'controller', event_ms, null)", Reach.AFTER),
    )
    return joined_df.where("source = 'controller'").selectExpr(
        *controller_df.columns,
        *(f"if(_flow IS NULL, 0F, _flow.{name}) AS {name}" for name in flow_sensors),
        "event_ms - _flow.event_ms AS flow_age_ms",
        f"{_DURATION_MS_SQL} AS lasted_ms",
    )


def compute_circuit_power(joined_df: DataFrame) -> DataFrame:
    """Compute the signed power of each circuit from the output of :func:`with_flows`."""
    circuits_sql = explode_rows_sql(
        {
            "circuit": f"'{circuit.name}'",
            "active": circuit.active,
            "signed_kw": circuit.active_power,
        }
        for circuit in CIRCUITS
    )
    return joined_df.selectExpr(*RECORD_KEY, circuits_sql, "flow_age_ms")


def solar_energy_by_day(joined_df: DataFrame, plants: DataFrame) -> DataFrame:
    """Sum the heat gained and lost by the solar circuit per local day."""
    return aggregate(
        derive(sites.with_local_day(joined_df, plants), kw=SOLAR.active_power),
        (*PLANT_KEY, "local_day"),
        gained_kwh=_positive_integral_sql("kw"),
        lost_kwh=_positive_integral_sql("-kw"),
        active_ms="sum(if(kw IS NULL, 0L, lasted_ms))",
    )


def hvac_energy_by_hour(joined_df: DataFrame) -> DataFrame:
    """Compute heating energy, cooling energy and peak load per hour."""
    return aggregate(
        derive(joined_df, hour_ms=floor_to("event_ms", HOUR_MS), kw=HVAC.active_power),
        (*PLANT_KEY, "hour_ms"),
        heating_kwh=_positive_integral_sql("-kw"),
        cooling_kwh=_positive_integral_sql("kw"),
        peak_kw="max(abs(kw))",
    )


def irradiation_by_day(radiation_df: DataFrame, plants: DataFrame) -> DataFrame:
    """Sum horizontal irradiation and sunshine duration per local day."""
    return aggregate(
        sites.with_local_day(with_durations(radiation_df), plants),
        (*PLANT_KEY, "local_day"),
        total_wh_m2=_positive_integral_sql("double(total_radiation)"),
        diffuse_wh_m2=_positive_integral_sql("double(diffuse_radiation)"),
        covered_ms="sum(lasted_ms)",
        sunshine_ms="sum(if(sunshine_presence, lasted_ms, 0L))",
    )


def tilted_irradiation_by_day(
    radiation_df: DataFrame, plants: DataFrame, min_altitude_deg: float = LOW_SUN_DEG
) -> DataFrame:
    """Sum the irradiation on the collector plane per UTC day."""
    sun_position_df = sites.with_sun_position(
        sites.with_site(with_durations(radiation_df), plants)
    )
    tilted_df = sites.with_tilted_irradiance(sun_position_df, min_altitude_deg)
    return aggregate(
        derive(tilted_df, day_ms=floor_to("event_ms", DAY_MS)),
        (*PLANT_KEY, "day_ms"),
        records="count(irradiance)",
        tilted_wh_m2=_positive_integral_sql("irradiance"),
    ).where("records > 0")


def build_collector_samples(
    controller_df: DataFrame, radiation_df: DataFrame, flow_df: DataFrame
) -> DataFrame:
    """Return solar power ``y``, irradiance ``u`` and excess temperature ``v`` while the pump runs."""
    joined_df = with_running_aggregates(
        union_streams(
            {
                "radiation": radiation_df,
                "flow": flow_df,
                "controller": controller_df.where(f"psop > 0 AND {is_finite('psop')}"),
            }
        ),
        _PAIRING_ORDER,
        _sun=latest_record_scan("radiation", ("event_ms", "total_radiation")),
        _flow=latest_record_scan("flow", ("event_ms", SOLAR.flow)),
    )
    min_temp, max_temp = PLAUSIBLE_TEMPERATURE_RANGE
    conditions = (
        "source = 'controller'",
        *(
            f"event_ms - {column}.event_ms <= {MAX_GAP_MS}"
            for column in ("_sun", "_flow")
        ),
        *(
            f"{name} BETWEEN {min_temp} AND {max_temp}"
            for name in (SOLAR.outlet, SOLAR.inlet, "tou")
        ),
    )
    valid_df = derive(
        joined_df.where(" AND ".join(conditions)), **{SOLAR.flow: f"_flow.{SOLAR.flow}"}
    )
    return valid_df.selectExpr(
        *PLANT_KEY,
        f"{SOLAR.power} AS y",
        "double(_sun.total_radiation) AS u",
        f"(double({SOLAR.outlet}) + double({SOLAR.inlet})) / 2 - double(tou) AS v",
    ).where(f"y IS NOT NULL AND {is_finite('u')}")


def fit_response(samples: DataFrame, keys: Sequence[str] = PLANT_KEY) -> DataFrame:
    """Regress ``y`` on ``u`` and ``v`` per key by least squares, using covariances to allow partial aggregation."""
    moments_df = aggregate(
        samples,
        keys,
        samples="count(*)",
        varied="min(u) < max(u) AND min(v) < max(v)",
        **{f"mean_{a}": f"avg({a})" for a in "uvy"},
        **{
            a + b: f"covar_pop({a}, {b})"
            for a, b in ("uu", "uv", "uy", "vv", "vy", "yy")
        },
    ).where(f"samples >= {MIN_FIT_SAMPLES}")
    not_collinear = f"varied AND uv * uv <= {MAX_SQUARED_CORRELATION}D * uu * vv"
    slopes_df = derive(
        derive(moments_df, determinant=f"if({not_collinear}, uu * vv - uv * uv, null)"),
        per_irradiance="try_divide(uy * vv - vy * uv, determinant)",
        per_kelvin="try_divide(vy * uu - uy * uv, determinant)",
    )
    return slopes_df.selectExpr(
        *keys,
        "samples",
        "mean_y - per_irradiance * mean_u - per_kelvin * mean_v AS intercept",
        "per_irradiance",
        "per_kelvin",
        "sqrt(abs(yy - per_irradiance * uy - per_kelvin * vy)) AS rmse",
    )


def _build_overview_item(
    name: str, mode: str, value: str, decimals: int, unit: str
) -> dict[str, str]:
    return dict(
        item=literal(name),
        mode=mode,
        value=value,
        decimals=str(decimals),
        unit=literal(unit),
    )


def _positive_integral_sql(rate: str) -> str:
    return (
        f"sum(if({rate} > 0 AND {is_finite(rate)}, {rate} * lasted_ms / {HOUR_MS}, 0D))"
    )
