"""Tests for model accuracy on holdout data, data leakage and row order independence."""

from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from rollcall.day_range import DayRange
from rollcall.definitions import expand_definitions
from rollcall.models import anomalies, queries
from rollcall.models.anomalies import score_daily_anomalies
from rollcall.models.churn import predict_churn
from rollcall.models.families import classify_platforms
from rollcall.models.forecast import forecast_active_groups
from rollcall.models.rule_induction import apply_rules, induce_rules
from rollcall.models.segments import segment_groups
from rollcall.session import overriding, small_splits
from rollcall.sources.dataset import Dataset
from tests.builders import (
    at,
    entry,
    make_history_df,
    jan,
    report,
    make_reports_df,
    stored,
)
from tests.comparison import assert_same_rows, records, run_sql, collect_sorted


@pytest.fixture(scope="module")
def large_data(sample_data):
    return sample_data("0.1")


def repartition_history_before(history_df, cutoff_date):
    return history_df.filter(DayRange(None, cutoff_date).covers("ts")).repartition(
        5, F.xxhash64("_id")
    )


def drop_column(rows, column):
    return [{key: value for key, value in row.items() if key != column} for row in rows]


def test_churn_model_ranks_churned_groups_higher(spark, large_data):
    rows = records(queries.group_churn_model(spark, large_data))
    reference_sql = """
        SELECT gid, count(DISTINCT dt) FILTER (age BETWEEN 1 AND 28) AS active_days,
               count(*) FILTER (age BETWEEN -27 AND 0) = 0 AS churned
        FROM (SELECT *, DATE '2023-11-27' - dt AS age FROM {{dated_history}} WHERE gid IS NOT NULL)
        GROUP BY gid HAVING active_days > 0"""
    assert_same_rows(
        drop_column(rows, "churn_probability"),
        run_sql(large_data, expand_definitions(reference_sql)),
    )

    probabilities = np.array([row["churn_probability"] for row in rows])
    churned = np.array([row["churned"] for row in rows])
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    roc_auc = (
        np.sign(probabilities[churned, None] - probabilities[~churned]).mean() + 1
    ) / 2
    assert roc_auc >= 0.8


def test_churn_model_ignores_data_on_or_after_cutoff(spark, small_data):
    history_df = Dataset(spark, small_data).history()
    cutoff_date = date(2023, 11, 27)
    with_future, without_future = (
        collect_sorted(predict_churn(df, cutoff_date), "gid", "churn_probability")
        for df in (history_df, repartition_history_before(history_df, cutoff_date))
    )
    assert with_future == without_future


def test_churn_model_learns_from_old_churn_with_unbounded_training_window(spark):
    history_df = make_history_df(
        spark, stored("2023-01-01", gid="gone"), stored("2024-01-05")
    )
    full_history_prediction, recent_history_prediction = (
        predict_churn(history_df, jan(10), training_weeks=weeks).first()
        for weeks in (None, 8)
    )
    assert (
        full_history_prediction.churn_probability
        > recent_history_prediction.churn_probability
        == 0.5
    )


def test_churn_probability_defaults_to_half_without_training_data(spark):
    predictions_df = predict_churn(
        make_history_df(spark, stored("2024-01-05")), jan(10)
    )
    assert collect_sorted(predictions_df, "churned", "churn_probability") == [
        (True, 0.5)
    ]


@pytest.mark.parametrize("dataset", ["small_data", "large_data"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = records(queries.driver_usage_forecast(spark, data_dir))
    reference_sql = """
        SELECT d, DATE '2023-12-11' + n::INT AS dt,
               count(DISTINCT gid) FILTER (h.dt = DATE '2023-12-11' + n::INT) AS actual_groups,
               count(DISTINCT gid) FILTER (h.dt = DATE '2023-12-04' + n::INT % 7) AS naive_groups
        FROM {{dated_history}} AS h, range(14) AS days(n)
        GROUP BY d, n HAVING min(h.dt) < DATE '2023-12-11'"""
    assert_same_rows(
        drop_column(rows, "forecast_groups"),
        run_sql(data_dir, expand_definitions(reference_sql)),
    )
    model_error, naive_error = (
        sum(abs(row[column] - row["actual_groups"]) for row in rows)
        for column in ("forecast_groups", "naive_groups")
    )
    assert model_error < naive_error


def test_forecast_skips_missing_days_and_ignores_future_data(spark):
    days = [at("2023-11-06") + timedelta(n) for n in range(56) if n not in (52, 53)]
    past_rows = [
        stored(day, gid=str(n))
        for day in days
        for n in range(2 if day.weekday() > 4 else 6)
    ]
    future_rows = [stored("2024-01-02", gid=str(n)) for n in range(50)]
    forecast_df = forecast_active_groups(
        make_history_df(spark, *past_rows, *future_rows), DayRange(jan(1), jan(8))
    )
    assert [
        value for _, value in collect_sorted(forecast_df, "dt", "forecast_groups")
    ] == [6] * 5 + [2] * 2


@pytest.mark.parametrize("scale", ["0.001", "0.01", "0.1"])
def test_segmentation_converges_to_compact_clusters(spark, sample_data, scale):
    rows = records(queries.group_usage_segments(spark, sample_data(scale)))
    reference_sql = """
        SELECT gid, sum(c)::BIGINT AS connections, count(DISTINCT dt) AS active_days,
               count(DISTINCT dt) FILTER (isodow(dt) > 5) / active_days AS weekend_share,
               count(DISTINCT d) AS n_drivers
        FROM {{dated_history}} WHERE gid IS NOT NULL GROUP BY gid"""
    assert_same_rows(
        drop_column(rows, "segment"),
        run_sql(sample_data(scale), expand_definitions(reference_sql)),
    )

    connections, active_days, weekend_share, n_drivers, segments = np.array(
        [[*r.values()][1:] for r in rows]
    ).T
    features = np.column_stack(
        [np.log1p(connections.clip(0)), active_days, weekend_share, np.log(n_drivers)]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.98
    assert (
        squared_distances[range(len(rows)), segments.astype(int)].sum()
        <= 0.4 * (features**2).sum()
    )


def test_segmentation_uses_requested_partitions_for_small_input(spark):
    history_df = make_history_df(
        spark, *(stored("2024-01-01", gid=str(n), c=n) for n in range(9))
    )
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as mock_fit:
        segment_groups(history_df, starts=1, partitions=3)
    assert mock_fit.call_args.args[1].rdd.getNumPartitions() == 3


def test_segments_do_not_depend_on_row_order(spark, awkward_data):
    history_df = Dataset(spark, awkward_data).history()
    repartitioned_df = repartition_history_before(history_df, jan(31))
    assert_same_rows(
        records(segment_groups(history_df)), records(segment_groups(repartitioned_df))
    )


@pytest.mark.parametrize(
    "sizes", [[7], [1, 1, 9], [1, 10**6, 10**6 + 1, 10**6 + 2, 10**6 + 3] * 9]
)
def test_few_distinct_feature_vectors_get_separate_segments(spark, sizes):
    rows = (stored("2024-01-01", gid=str(n), c=c) for n, c in enumerate(sizes))
    actual = set(
        collect_sorted(
            segment_groups(make_history_df(spark, *rows)), "segment", "connections"
        )
    )
    assert actual == set(enumerate(sorted(set(sizes))))


def test_classifier_predicts_family_on_holdout_data(spark, large_data):
    rows = records(queries.platform_family_classifier(spark, large_data))
    reference_sql = """
        SELECT d, p, family, CASE WHEN family IS NULL THEN 'unknown'
            WHEN min(rt) >= DATE '2024-01-01' THEN 'test' ELSE 'train' END AS data_role
        FROM {{explode_entries}} LEFT JOIN driver_catalog USING (d)
        WHERE d IS NOT NULL AND p IS NOT NULL GROUP BY d, p, family"""
    assert_same_rows(
        drop_column(rows, "predicted_family"),
        run_sql(large_data, expand_definitions(reference_sql)),
    )
    is_correct = [
        row["predicted_family"] == row["family"]
        for row in rows
        if row["data_role"] == "test"
    ]
    assert np.mean(is_correct) >= 0.9
    assert len({(row["p"], row["predicted_family"]) for row in rows}) == len(
        {r["p"] for r in rows}
    )


@pytest.mark.parametrize(("test_from", "expected"), [(jan(2), "node"), (jan(1), None)])
def test_classifier_handles_single_class_or_empty_training_set(
    spark, catalog, test_from, expected
):
    reports_df = make_reports_df(
        spark, report("2024-01-01", entry(), entry("other", p=""))
    )
    predictions_df = classify_platforms(reports_df, catalog, test_from)
    assert collect_sorted(predictions_df, "predicted_family") == [(expected,)] * 2


def test_induced_rules_generalize_to_unseen_platform_strings(spark, catalog):
    templates = {
        "mongoc": "PHP 8.{0}.1 / cfg=0x{0}f GCC 1{0}.2",
        "mongo-java-driver": "Java|{1} Labs|17.0.{0}",
        "nodejs": "Node.js v{0}.0, LE",
    }
    observations = [("2023-10-01", "Ash"), ("2023-10-01", "Elm"), ("2024-01-01", "Oak")]
    rows = [
        stored(day, d=d, p=template.format(n, vendor), gid=vendor)
        for d, template in templates.items()
        for n, (day, vendor) in enumerate(observations)
    ]
    outlier_row = stored("2023-10-01", d="mgo", p="oddity 1.0")
    rules_df = induce_rules(make_history_df(spark, *rows, outlier_row), catalog)
    assert collect_sorted(rules_df, "d", "field", "label", "holdout_coverage") == [
        ("mongo-java-driver", "lver", "Java", 1.0),
        ("mongoc", "build", "GCC", 1.0),
        ("mongoc", "lver", "PHP", 1.0),
    ]
    unseen_rows = (
        stored("2024-02-01", d=d, p=template.format(7, "Yew"))
        for d, template in templates.items()
    )
    extracted_df = apply_rules(make_history_df(spark, *unseen_rows), rules_df)
    assert collect_sorted(extracted_df, "value") == [("17.0.7",), ("17.2",), ("8.7.1",)]


def test_rule_induction_uses_all_version_tokens_and_latest_days(spark, catalog):
    platform_by_day = {
        "2023-10-01": "Lua 5.4 / Lapis 1.16 / Sailor 0.5",
        "2024-01-01": "Zig 0.11",
    }
    rows = [
        stored(day, d="mgo", p=platform, gid=gid)
        for day, platform in platform_by_day.items()
        for gid in "ab"
    ]
    rules_df = induce_rules(make_history_df(spark, *rows), catalog)
    assert collect_sorted(
        rules_df, "label", "field", "coverage", "holdout_coverage"
    ) == [
        ("Lapis", "fr", 0.5, 0.0),
        ("Lua", "lver", 0.5, 0.0),
        ("Sailor", "fr", 0.5, 0.0),
        ("Zig", "lver", 0.5, None),
    ]


def test_compilers_are_not_classified_as_languages_or_frameworks(spark, large_data):
    label_fields = set(
        collect_sorted(
            queries.platform_rule_induction(spark, large_data), "label", "field"
        )
    )
    assert {label for label, field in label_fields if field == "build"} == {
        "GCC",
        "clang",
    }
    assert {field for label, field in label_fields if label in ("GCC", "clang")} == {
        "build"
    }
    assert {("PHP", "lver"), ("Swift", "lver"), ("go", "lver")} <= label_fields


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    groups = ["steady", "switcher", "night owl", "prober"]
    baseline_platform = entry()["raw"]["platform"]
    history_rows = [
        stored(f"2023-12-{n}", gid=gid, p=baseline_platform)
        for gid in groups
        for n in range(10, 32)
    ]
    injected_anomalies = {
        "switcher": ("09", entry(p="Bun 1.0")),
        "night owl": ("02", entry()),
        "prober": ("09", entry("scanner")),
    }
    reports = []
    for gid in groups:
        for day in range(1, 21):
            hour, report_entry = (
                injected_anomalies[gid]
                if day == 15 and gid in injected_anomalies
                else ("09", entry())
            )
            reports.append(
                report(f"{jan(day)}T{hour}:00", report_entry, report_entry, gid=gid)
            )
    new_group_report = report("2024-01-15T03:00", entry("mgo"), gid="newcomer")
    partial_day_report = report("2024-01-21T01:00", gid="steady")

    reports_df = make_reports_df(spark, *reports, new_group_report, partial_day_report)
    scores_df = score_daily_anomalies(
        reports_df, make_history_df(spark, *history_rows), today=jan(21)
    )
    assert collect_sorted(
        scores_df.filter("score > 2"), "gid", "dt", "group_rank", "reason"
    ) == [
        ("night owl", jan(15), 1, "hours: 0-4 UTC"),
        ("prober", jan(15), 1, "unlisted: scanner"),
        ("switcher", jan(15), 1, "platform: Bun #.#"),
    ]
    assert scores_df.count() == 4 * 20 + 1
    assert collect_sorted(
        scores_df.filter("score IS NULL"), "gid", "group_rank", "reason"
    ) == [("newcomer", None, "unscored: fewer than 7 earlier days")]


@pytest.fixture
def mixes(spark):
    """Return skewed data for 400 groups over 10 days: one value in 90% of rows, 100 in the rest."""
    return spark.range(4000).selectExpr(
        "string(id DIV 10) AS gid",
        "DATE '2024-01-01' + int(id % 10) AS dt",
        "'driver' AS facet",
        "if(id % 10 = 9, string(id % 1000), 'nodejs') AS value",
        "1L AS count",
    )


def test_anomaly_scoring_bounds_rows_per_partition(mixes, monkeypatch):
    monkeypatch.setattr(anomalies, "_MIX_ROWS_PER_TASK", 200, raising=False)
    rows = records(
        anomalies._compute_kl_terms(mixes).withColumn("task", F.spark_partition_id())
    )
    assert len(rows) == 4000
    assert np.bincount([row["task"] for row in rows]).max() < 400


@pytest.mark.parametrize("common_from", [0.001, 0.5, 1.0])
def test_priors_are_exact_for_common_and_rare_values(
    spark, mixes, monkeypatch, common_from
):
    monkeypatch.setattr(anomalies, "_COMMON_PRIOR", common_from)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prior_counts_df = anomalies._with_priors(mixes).groupBy("prior").count()
        assert collect_sorted(prior_counts_df, "prior", "count") == [
            (0.001, 400),
            (0.9, 3600),
        ]


def test_prior_join_keeps_skewed_key_spread_across_partitions(spark, mixes):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        priors_df = anomalies._with_priors(mixes.repartition(4, "gid"))
        rows = records(priors_df.withColumn("task", F.spark_partition_id()))
    assert len({row["task"] for row in rows if row["value"] == "nodejs"}) == 4


def test_small_splits_temporarily_sets_shuffle_partitions_to_split_count(
    spark, tmp_path
):
    spark.range(100_000, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with small_splits(spark.read.parquet(str(tmp_path / "rows")), max_bytes=10_000):
        n_splits = spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions()
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == n_splits > 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
