"""Test the distributed algorithms against brute force on edge cases the datasets do not cover."""

import random
import statistics
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from rollcall.analytics.affinity import cluster_customer_groups, frequent_sets
from rollcall.analytics.servers import build_version_intervals
from rollcall.analytics.upgrades import proven_routes
from rollcall.operators.components import connected_components
from rollcall.operators.medians import exact_medians
from rollcall.quality.duplicates import distinct_reports
from rollcall.session import literal_frame
from tests.builders import at, entry, make_history_df, report, make_reports_df, stored
from tests.comparison import collect_sorted


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((999, leaf) for leaf in range(400, 600)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    components_df = connected_components(literal_frame(spark, edges, "a INT, b INT"))
    assert collect_sorted(components_df, "node", "root") == expected


def test_exact_medians_with_ties_mixed_signs_and_clustered_values(spark):
    rng = random.Random(2)

    def sample_value():
        return rng.choice([rng.gauss(0, 1e6), 1 + rng.random() / 1e6, 0.0, 1.0])

    values_by_key = {key: [sample_value() for _ in range(key)] for key in range(1, 60)}
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    medians_df = exact_medians(
        literal_frame(spark, rows, "key INT, v DOUBLE"), ["key"], "v"
    )
    assert dict(collect_sorted(medians_df, "key", "median")) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


@pytest.mark.parametrize("slot_seconds", [1, 600, 86_400])
def test_flapping_version_intervals_are_independent_of_slot_size(spark, slot_seconds):
    rng = random.Random(3)
    versions = [
        mv for _ in range(80) for mv in rng.choice("abc") * rng.choice([1, 1, 2, 25])
    ]
    timestamps = [at("2024-01-01") + timedelta(minutes=n) for n in range(len(versions))]
    reports_df = make_reports_df(
        spark, *(report(timestamps[n], mv=mv) for n, mv in enumerate(versions))
    )

    expected, position, previous_version = [], 0, None
    bounds = [*(ts.replace(tzinfo=None) for ts in timestamps), None]
    for version, run in groupby(versions):
        run_length = len(list(run))
        expected.append(
            (
                bounds[position],
                bounds[position + run_length],
                version,
                previous_version,
                run_length,
            )
        )
        position = position + run_length
        previous_version = version
    columns = "valid_from", "valid_to", "sv", "previous_sv", "n_observations"
    assert (
        collect_sorted(build_version_intervals(reports_df, slot_seconds), *columns)
        == expected
    )


def test_route_prefers_highest_target_then_fewest_steps_then_highest_next_hop(spark):
    upgrades = [
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 9),
        (2, 10),
        (3, 10),
        (4, 5),
        (5, 10),
        (11, 1),
    ]
    rows = [
        stored(day, gid=str(upgrade), dv=f"1.{minor}")
        for upgrade in upgrades
        for day, minor in zip(("2024-01-01", "2024-01-09"), upgrade, strict=True)
    ]
    routes_df = proven_routes(make_history_df(spark, *rows)).filter("from_line = '1.1'")
    actual = collect_sorted(
        routes_df, "target_line", "next_line", "n_steps", "n_reachable"
    )
    assert actual == [("1.10", "1.3", 2, 6)]


@pytest.mark.parametrize(("n_groups", "is_frequent"), [(1400, True), (1401, False)])
def test_support_threshold_is_exact(spark, n_groups, is_frequent):
    drivers = ["rare"] * 7 + ["usual"] * (n_groups - 7)
    rows = (stored("2024-01-01", gid=str(n), d=d) for n, d in enumerate(drivers))
    itemsets_df = frequent_sets(make_history_df(spark, *rows), min_days=1)
    assert ((["rare"],) in collect_sorted(itemsets_df, "drivers")) == is_frequent


def test_shared_app_name_links_five_groups_but_not_six(spark):
    group_apps = [
        (f"{app}{n}", app) for app, size in (("a", 5), ("b", 6)) for n in range(size)
    ]
    reports_df = make_reports_df(
        spark, *(report(None, entry(app=app), gid=gid) for gid, app in group_apps * 2)
    )
    clusters = set(
        collect_sorted(
            cluster_customer_groups(reports_df), "cluster_id", "cluster_size"
        )
    )
    assert clusters == {("a0", 5), *((f"b{n}", 1) for n in range(6))}


def test_deduplicates_reports_by_exact_content(spark):
    entry_lists = [
        None,
        [],
        [None],
        [{}],
        [{"raw": {}}],
        [entry(), entry("x")],
        [entry("x"), entry()],
    ]
    originals = [report("2024-01-01", entries=entries) for entries in entry_lists]
    resent = [row | {"report_id": row["report_id"] + 10**9} for row in originals]
    deduplicated_df = distinct_reports(
        make_reports_df(spark, *originals, *originals, *resent)
    )
    expected = [(row["report_id"], 3, 2) for row in originals]
    assert collect_sorted(deduplicated_df, "report_id", "n_rows", "n_ids") == expected
    assert distinct_reports(deduplicated_df).count() == len(originals)
