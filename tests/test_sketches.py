"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rollcall.analytics import queries, sketches
from rollcall.definitions import definition
from tests.builders import entry, report, make_reports_df
from tests.comparison import records, run_sql, collect_sorted


@pytest.fixture(params=["small_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_by_keys(folder, get_keys):
    gids_by_key = defaultdict(set)
    for row in run_sql(folder, definition("dated_history")):
        if row["gid"] is not None:
            for key in get_keys(row):
                gids_by_key[key].add(row["gid"])
    return gids_by_key


def test_active_group_estimates_are_within_tolerance(spark, folder):
    def get_keys(row):
        periods = {"week": row["week_start"], "month": row["month_start"], "all": None}
        return [(*period, d) for period in periods.items() for d in (row["d"], None)]

    gids_by_key = group_by_keys(folder, get_keys)
    for *key, estimate in queries.approx_active_groups(spark, folder).collect():
        assert estimate == pytest.approx(
            len(gids_by_key.pop(tuple(key))), rel=0.05, abs=2
        )
    assert not gids_by_key


def test_turnover_estimates_are_within_tolerance(spark, folder):
    gids_by_key = group_by_keys(folder, lambda row: [(row["d"], row["month_start"])])
    month_pairs = {
        (*a, b[1]) for a, b in combinations(sorted(gids_by_key), 2) if a[0] == b[0]
    }
    for d, from_month, to_month, *estimates in queries.approx_group_turnover(
        spark, folder
    ).collect():
        month_pairs.remove((d, from_month, to_month))
        before = gids_by_key[d, from_month]
        after = gids_by_key[d, to_month]
        exact_counts = [len(before & after), len(after - before), len(before - after)]
        assert estimates == pytest.approx(
            exact_counts, abs=max(2, 0.05 * len(before | after))
        )
    assert not month_pairs


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    daily_df = spark.range(600_000).selectExpr(
        "'nodejs' AS d",
        "string(if(id < 300000, id, id - 100000)) AS gid",
        "timestamp_seconds(if(id < 300000, 0, 40 * 86400)) AS ts",
    )
    daily_sketches_df = sketches.build_daily_group_sketches(daily_df)
    monthly_sketches_df = sketches.build_monthly_group_sketches(daily_df)
    assert all(
        len(row.sketch) < 300_000
        for row in daily_sketches_df.collect() + monthly_sketches_df.collect()
    )
    overall = (
        sketches.estimate_active_groups(daily_sketches_df)
        .filter("period = 'all'")
        .first()
    )
    assert overall.approx_groups == pytest.approx(500_000, rel=0.05)
    turnover = sketches.estimate_turnover(monthly_sketches_df).first()
    assert turnover[3:] == pytest.approx((100_000, 200_000, 200_000), abs=25_000)


def test_quantiles_are_within_rank_tolerance(spark, folder):
    counts_by_driver = defaultdict(list)
    for row in run_sql(folder, definition("filter_known_drivers")):
        if row["count"] is not None:
            counts_by_driver[row["d"]].append(row["count"])
            counts_by_driver[None].append(row["count"])
    for row in records(queries.approx_connection_quantiles(spark, folder)):
        values = sorted(counts_by_driver.pop(row["d"]))
        n = len(values)
        rank_tolerance = 0.002 * len(values) + 1
        assert (row["n_entries"], row["min_count"], row["max_count"]) == (
            n,
            values[0],
            values[-1],
        )
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            assert min_rank <= max_rank
            assert min_rank - rank_tolerance <= q * n <= max_rank + rank_tolerance
    assert not counts_by_driver


def test_heavy_hitter_platforms_match_exact_counts(spark, folder):
    pairs = (
        (row["d"], row["p"]) for row in run_sql(folder, definition("explode_entries"))
    )
    exact_counts = Counter(pair for pair in pairs if None not in pair)
    heavy_hitters = {
        (*pair, n, exact_counts.total())
        for pair, n in exact_counts.items()
        if 200 * n > exact_counts.total()
    }
    assert (
        set(map(tuple, queries.approx_heavy_platforms(spark, folder).collect()))
        == heavy_hitters
    )


def test_detects_heavy_hitter_just_above_threshold_among_rare_platforms(spark):
    platforms = ["heavy"] * 21 + [f"rare {n}" for n in range(3979)]
    reports_df = make_reports_df(
        spark, *(report(None, entry(p=platform)) for platform in platforms)
    )
    heavy_hitters_df = sketches.find_heavy_hitter_platforms(reports_df)
    assert collect_sorted(heavy_hitters_df, "p", "approx_entries", "total_entries") == [
        ("heavy", 21, 4000)
    ]
