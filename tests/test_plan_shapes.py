"""Tests for the physical plan properties that keep reports efficient at scale."""

import re

import pytest
from pyspark.sql.functions import col, format_string, when

from hostlens.jobs.questions import answer_question, run_question
from hostlens.operators.session_times import errors_after_login
from hostlens.operators.switches import user_switches
from hostlens.queries import errors, hosts, privacy, ratings, sessions
from hostlens.session import overridden
from hostlens.sources.tables import read_table
from tests.support import physical_plan, sample_dir
from tests.two_hosts import write_lines


@pytest.fixture(scope="module")
def logs(spark):
    return read_table(spark, sample_dir("sf0.001"), "host_logs")


@pytest.mark.parametrize("question", range(1, 9))
def test_question_scans_once_and_aggregates_before_shuffle(logs, question):
    plan = physical_plan(answer_question(question, logs))
    assert plan.count("FileScan") == 1
    assert re.search(r"ReadSchema: struct<host:string(,line:string)?>", plan)
    assert "Aggregate" in plan[plan.rindex("Exchange") :]
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)


def test_top_errors_applies_window_group_limit_before_shuffle(logs):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", physical_plan(answer_question(6, logs))
    )


def test_plan_does_not_grow_with_host_count(spark, tmp_path):
    paths = [write_lines(tmp_path / f"host-{i}", ["line"]) for i in range(50)]
    assert physical_plan(run_question(spark, 4, paths)).count("FileScan") == 1


def test_exact_marker_filter_is_pushed_down_to_parquet_scan(spark):
    assert "StringContains(line," in physical_plan(
        sessions.exact_session_lines(spark, sample_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "report", [privacy.replace_first_user, ratings.predict_ratings]
)
def test_small_mappings_and_models_avoid_shuffle(spark, report):
    assert "Exchange hashpartitioning" not in physical_plan(
        report(spark, sample_dir("sf0.001"))
    )


def test_join_predictions_scans_ratings_once(spark):
    plan = physical_plan(ratings.join_predictions(spark, sample_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet \[user_id#\w+,product_id", plan)) == 1


@pytest.mark.parametrize(
    "report",
    [
        hosts.hourly_host_activity,
        hosts.log_silences,
        errors.error_spikes,
        errors.error_bursts,
        errors.new_error_patterns,
        sessions.peak_concurrent_sessions,
        sessions.daily_active_users,
    ],
)
def test_window_functions_run_on_preaggregated_rows(spark, report):
    plan = physical_plan(report(spark, sample_dir("sf0.001")))
    assert "partial_" in plan[plan.rindex("Window [") :]
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "report",
    [
        sessions.errors_after_login,
        errors.error_context,
        ratings.top_products_per_user,
        ratings.co_rated_products,
    ],
)
def test_joins_are_equi_joins(spark, report):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        physical_plan(report(spark, sample_dir("sf0.001"))),
    )


@pytest.mark.parametrize("operator", [errors_after_login, user_switches])
def test_adaptive_execution_splits_skewed_join_key(spark, operator):
    line_template = "Mar  1 08:00:00 h su: (to n%s) amy on error systemd: Starting Session 1 of user amy."
    skewed_logs = spark.range(20_000, numPartitions=8).select(
        col("id").alias("line_id"),
        when(col("id") % 10 == 0, col("id").cast("string"))
        .otherwise("hot")
        .alias("host"),
        format_string(line_template, "id").alias("line"),
    )
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, low_thresholds):
        result = operator(skewed_logs)
        assert len(result.collect()) == 20_000
    assert "skew=true" in physical_plan(result)
