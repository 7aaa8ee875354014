"""Example-based tests for sun position, irradiance, power metrics and sky state."""

import pytest

from heliolake.operators import energy, series, sites, sky, viewers
from heliolake.operators.records import MERGED_EVENT_ORDER, union_streams
from heliolake.session import create_small_dataframe
from tests.building import ms, table, collect_tuples, values


def test_sun_position_matches_published_example(spark):
    # Reda and Andreas, Solar Energy 76(5), 2004.
    site_df = create_small_dataframe(
        spark,
        [(ms("2003-10-17T19:30:30"), 39.742476, -105.1786)],
        "event_ms bigint, latitude double, longitude double",
    )
    sun = sites.with_sun_position(site_df, pressure_hpa=820, temperature_c=11).first()
    assert (90 - sun.altitude_deg, sun.azimuth_deg) == pytest.approx(
        (50.11162, 194.34024), abs=0.02
    )


def test_irradiance_is_clamped_at_zero_with_optional_min_altitude(spark):
    cases = [
        (600, 100, 172, 45, 807.106781, 807.106781),
        (600, 100, 262, 30, 453.553391, 453.553391),
        (100, 100, 172, 20, 100, 100),
        (600, 100, 352, 10, 0, 0),
        (600, 100, 172, 1, 20708.613572, 100),
        (4, 2, 352, -10, 11.434617, 2),
        (600, 100, 172, 0, None, 100),
        (float("inf"), 100, 352, 1, None, None),
    ]
    radiation_fields = "total_radiation float, diffuse_radiation float"
    schema = f"seq int, {radiation_fields}, azimuth_deg double, altitude_deg double"
    input_df = create_small_dataframe(
        spark, [(seq, *case[:4]) for seq, case in enumerate(cases)], schema
    )
    input_df = input_df.selectExpr("*", "45D AS tilt_deg", "172D AS facing_deg")
    for min_altitude, expected_index in ((None, 4), (5.0, 5)):
        actual = values(
            sites.with_tilted_irradiance(input_df, min_altitude), "irradiance"
        )
        assert actual == pytest.approx([case[expected_index] for case in cases])


def test_power_metrics_use_latest_values_from_both_streams(spark):
    heating = dict(tsopo=70, tsopi=60, psop=100, psos=0, tco_1=30, tci_1=35, pc_1=50)
    cooling = heating | dict(psop=0, tco_1=16, tci_1=12)
    merged_df = union_streams(
        {
            "controller": table(
                spark,
                "controller_records",
                [dict(heating, event_ms=2), dict(cooling, event_ms=4)],
            ),
            "radiation": table(spark, "radiation_records", [dict(event_ms=3)]),
            "flow": table(
                spark, "flow_records", [dict(event_ms=1, fvfs_sop=30, fvfs_c_1=12)]
            ),
        }
    )
    metrics_df = energy.with_power_metrics(
        series.align_as_of(merged_df, MERGED_EVENT_ORDER, energy.POWER_SENSORS)
    )
    solar_kw, modes, hvac_kw = zip(
        *collect_tuples(metrics_df, "solar_kw", "hvac_mode", "hvac_kw", by="event_ms")
    )
    assert solar_kw == pytest.approx((None, 19.0072, 19.0072, None))
    assert modes == ("inactive", "heating", "heating", "cooling")
    assert hvac_kw == pytest.approx((None, 4.182, 4.182, 3.3456))


def test_night_flag_persists_through_hold_off_and_suspends_cloudy_updates(spark):
    readings = [
        (0, 100, True),
        (10, 5, False),
        (70, 50, False),
        (71, 50, False),
        (100, 0, True),
    ]
    radiation_df = table(
        spark,
        "radiation_records",
        [
            dict(
                event_ms=1000 * seconds,
                total_radiation=total,
                sunshine_presence=has_sunshine,
            )
            for seconds, total, has_sunshine in readings
        ],
    )
    assert collect_tuples(sky.with_sky_state(radiation_df), "night", "cloudy") == [
        (False, False),
        (True, False),
        (True, False),
        (False, True),
        (False, False),
    ]


def test_connection_count_ignores_disconnect_at_zero(spark):
    kinds = ["connect", "disconnect", "disconnect", "connect", "connect"]
    events_df = table(spark, "api_events", [{"kind": kind} for kind in kinds])
    assert values(viewers.count_connections(events_df), "connected") == [1, 0, 0, 1, 2]
