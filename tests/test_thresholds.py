"""Boundary tests for usage report thresholds, with hand-calculated expected results."""

from datetime import timedelta

import pytest

from rollcall.analytics import affinity, releases, servers, traffic, upgrades
from tests.builders import at, make_history_df, jan, stored
from tests.comparison import collect_sorted


def on(day_offsets, gid, **fields):
    """Build one history row per day offset from Monday, 2024-01-01."""
    return [
        stored(at("2024-01-01") + timedelta(day), gid=gid, **fields)
        for day in day_offsets
    ]


def test_spike_requires_7_baseline_days_100_connections_and_5x_median(spark):
    cases = {
        "on all three": (range(7), 20, 100),
        "six days in reach": (range(-1, 6), 20, 100),
        "too few connections": (range(7), 1, 99),
        "too small a rise": (range(7), 21, 104),
    }
    rows = on(range(4), "even", c=10) + on(range(4, 8), "even", c=31)
    rows += on([28], "even", d="b", c=52) + on([28, 28], "even", d="a", c=26)
    for gid, (days, baseline, peak) in cases.items():
        rows += on(days, gid, c=baseline) + on([28], gid, c=peak)
    spikes_df = traffic.spikes(make_history_df(spark, *rows))
    assert collect_sorted(spikes_df, *spikes_df.columns) == [
        ("even", jan(29), 104, 20.5, 8, "a", 52),
        ("on all three", jan(29), 100, 20.0, 7, "nodejs", 100),
    ]


def test_migration_requires_switch_within_14_days_and_28_days_on_new_driver(spark):
    new_driver_days = {
        "overlaps by 14": [6, 48],
        "overlaps by 15": [5, 48],
        "waits 14": [34, 48],
        "waits 15": [35, 48],
        "stays 27": [20, 47],
        "waits 3": [23, 99],
    }
    rows = on([10, 20], "same start", d="old") + on([10, 99], "same start", d="new")
    for gid, days in new_driver_days.items():
        rows += on([0, 20], gid, d="old") + on(days, gid, d="new")
    flows_df = affinity.migrations(make_history_df(spark, *rows))
    assert collect_sorted(flows_df, *flows_df.columns) == [
        ("old", "new", 3, pytest.approx(3 / 7), 1.0)
    ]


def test_connection_impact_requires_3_days_of_data_within_14_days_before_and_after(
    spark,
):
    cases = {
        "doubles": ([-14, -2, -1], 5, [1, 2, 14], 10),
        "fivefold": ([-3, -2, -1], 1, [1, 2, 3], 5),
        "one too early": ([-15, -2, -1], 1, [1, 2, 3], 99),
        "one too late": ([-3, -2, -1], 1, [1, 2, 15], 99),
        "idle before": ([-3, -2, -1], 0, [1, 2, 3], 99),
    }
    rows = []
    for gid, (days_before, count_before, days_after, count_after) in cases.items():
        rows += on(days_before, gid, dv="1.0", c=count_before) + on(
            [0], gid, dv="2.0", c=1000
        )
        rows += on(days_after, gid, dv="2.0", c=count_after)
    impact_df = releases.connection_impact(make_history_df(spark, *rows))
    assert collect_sorted(impact_df, *impact_df.columns) == [
        ("nodejs", "2.0", 2, 3.5, 5.0)
    ]


def test_adoption_lags_count_only_upgrades_and_use_discrete_quantiles(spark):
    rows = on([0], "starts on it", dv="3.10") + on([5], "same day", dv="3.9")
    rows += (
        on([5], "same day", dv="3.10")
        + on([0], "back", dv="4.0")
        + on([9], "back", dv="3.10")
    )
    for lag in (1, 2, 3, 4, 5, 6, 30, 31, 40, 90):
        rows += on([-1], str(lag), dv="3.9") + on([lag, lag + 1], str(lag), dv="3.10.2")
    lags_df = releases.adoption_lags(make_history_df(spark, *rows))
    assert collect_sorted(lags_df, *lags_df.columns) == [
        ("nodejs", "3.10", jan(1), 10, 7, 5, 40)
    ]


def test_censored_group_is_at_risk_through_last_observed_day(spark):
    rows = (
        on([0], "a", sv="4.9")
        + on([3], "a", sv="4.10")
        + on([0, 3], "leaves", sv="4.9")
    )
    rows += on([0], "b", sv="4.2") + on([0], "b", sv="4.9") + on([8], "b", sv="5.0")
    rows += on([0], "rolls back", sv="4.9") + on([9], "rolls back", sv="4.2")
    survival_df = servers.upgrade_survival(make_history_df(spark, *rows))
    assert collect_sorted(survival_df, *survival_df.columns) == [
        ("4.9", 3, 4, 1, 1, pytest.approx(3 / 4)),
        ("4.9", 8, 2, 1, 0, pytest.approx(3 / 8)),
        ("4.9", 9, 1, 0, 1, pytest.approx(3 / 8)),
    ]


def test_projected_shares_use_only_transitions_between_consecutive_weeks(spark):
    rows = on([6, 7], "moves", dv="1.9") + on([7], "moves", dv="1.10")
    rows += on([0, 13], "stays", dv="1.9")
    rows += on([-1], "skips a week", dv="1.10") + on([7], "skips a week", dv="1.9")
    shares_df = upgrades.projected_shares(make_history_df(spark, *rows))
    old_release_shares = [2 / 3 / 2**week for week in range(27)]
    expected = [1 - share for share in old_release_shares] + old_release_shares
    actual = collect_sorted(shares_df, "release_line", "weeks_ahead", "projected_share")
    assert [share for _, _, share in actual] == pytest.approx(expected)
