"""Test reports on small synthetic datasets against hand-calculated expected results."""

import math
from datetime import datetime

import pytest

from hostlens.operators import error_patterns, errors, scoring
from hostlens.operators.baseline import fit_bias_baseline
from hostlens.operators.hosts import duplicate_line_stats
from hostlens.operators.ratings import validate_rating_files
from hostlens.operators.sessions import session_marker_audit
from hostlens.operators.switches import refused_switches
from hostlens.sources.models import FactorModel
from hostlens.sources.tables import SCHEMAS, create_small_table
from tests.support import assert_same_rows, make_logs, rows
from tests.two_hosts import LINES_BY_HOST, NORTH_LINES, make_login_line


@pytest.fixture(scope="module")
def faults(spark):
    """Error logs spanning five 5-minute windows: four contain a disk error, and two of those also have a fan error."""
    events_by_host = {
        "ha": [
            (1, 0, "disk 1"),
            (1, 1, "disk 2"),
            (2, 0, "disk 3"),
            (2, 4, "fan"),
            (2, 5, "disk 4"),
            (2, 9, "fan"),
        ],
        "hb": [(2, 0, "disk 5"), (3, 0, "net")],
    }
    lines = {
        host: [
            f"Mar  {day} 08:0{minute}:00 {host} error {message}"
            for day, minute, message in events
        ]
        for host, events in events_by_host.items()
    }
    return make_logs(spark, lines)


@pytest.fixture(scope="module")
def model(spark):
    """Rank-1 factor model that predicts ratings of 3, 2 and 1 for products 10, 20 and 30 for both users 1 and 2."""
    user_factors = create_small_table(
        spark, [(1, [1.0]), (2, [1.0])], SCHEMAS["user_factors"]
    )
    product_factors = create_small_table(
        spark, [(10, [3.0]), (20, [2.0]), (30, [1.0])], SCHEMAS["product_factors"]
    )
    return FactorModel(user_factors, product_factors, 1)


def history(spark, *ratings):
    return create_small_table(spark, ratings, SCHEMAS["ratings"])


def test_error_frequencies_are_sorted_by_count_descending(spark):
    logs = make_logs(
        spark, {"h": [f"h error {letter}" for letter in "abccbcd"] + ["an ERROR"]}
    )
    actual = [(row.message, row.n) for row in errors.error_frequencies(logs).collect()]
    assert actual == [
        (" error c", 3),
        (" error b", 2),
        (" error a", 1),
        (" error d", 1),
        (None, 1),
    ]


def test_duplicate_line_stats(spark):
    logs = make_logs(
        spark,
        {
            "north": [NORTH_LINES[0]] * 3
            + [NORTH_LINES[10]] * 2
            + [NORTH_LINES[8]] * 2
            + [NORTH_LINES[1], "", ""]
        },
    )
    assert rows(duplicate_line_stats(logs)) == [("north", 8, 4, 2, 1)]


def test_refused_switches(spark):
    refused_line = "x su: REFUSED (to root) {} on pts/0".format
    success_line = "x su: (to root) {} on pts/0".format
    lines = {
        "a": [*[refused_line("amy")] * 2, success_line("cy")],
        "b": [refused_line("amy"), success_line("amy"), refused_line("bob")],
    }
    assert rows(refused_switches(make_logs(spark, lines))) == [
        ("amy", "root", 3, 2, 1),
        ("bob", "root", 1, 1, 0),
    ]


def test_session_marker_audit(spark):
    logs = make_logs(
        spark,
        LINES_BY_HOST
        | {
            "west": [
                make_login_line("user1"),
                make_login_line("amy")[:-1],
                make_login_line("amy"),
            ]
        },
    )
    assert rows(session_marker_audit(logs)) == [
        ("north", 6, 4, 1, 1, 0),
        ("south", 4, 4, 0, 0, 0),
        ("west", 3, 3, 0, 0, 2),
    ]


def test_process_error_rollup(spark):
    logs = make_logs(
        spark,
        {"a": ["cron[1]: error", "cron[2]: fine", "sshd: fine"], "b": ["cron: error"]},
    )
    detail_rows = [
        ("a", "cron", 2, 1, 0.5),
        ("a", "sshd", 1, 0, 0.0),
        ("b", "cron", 1, 1, 1.0),
    ]
    subtotal_rows = [
        ("a", None, 3, 1, 1 / 3),
        ("b", None, 1, 1, 1.0),
        (None, "cron", 3, 2, 2 / 3),
        (None, "sshd", 1, 0, 0.0),
    ]
    assert_same_rows(
        errors.process_error_rollup(logs).collect(),
        [*detail_rows, *subtotal_rows, (None, None, 4, 2, 0.5)],
    )


def test_summarize_fleet_error_patterns(faults):
    assert rows(error_patterns.summarize_fleet_error_patterns(faults)) == [
        (" error disk #", 5, 2, "ha", 4),
        (" error fan", 2, 1, "ha", 2),
        (" error net", 1, 1, "hb", 1),
    ]


def test_find_new_error_patterns(faults):
    assert rows(
        error_patterns.find_new_error_patterns(faults, datetime(2024, 3, 2))
    ) == [
        ("ha", " error fan", datetime(2024, 3, 2, 8, 4), 2, True),
        ("hb", " error disk #", datetime(2024, 3, 2, 8), 1, False),
        ("hb", " error net", datetime(2024, 3, 3, 8), 1, True),
    ]


def test_co_occurring_errors_lift(faults):
    lift = (2 / 5) / (4 / 5 * 2 / 5)
    assert_same_rows(
        error_patterns.co_occurring_errors(faults).collect(),
        [(" error disk #", " error fan", 2, lift)],
    )


def test_validate_rating_files(spark):
    rating_lines = [
        (10 * index, "bad", line)
        for index, line in enumerate(["1\t2\t3", "1\t2", "", "1\t2\tx"])
    ]
    rating_lines.append((5, "good", "1\t2\t3"))
    validation_df = validate_rating_files(
        create_small_table(spark, rating_lines, SCHEMAS["rating_lines"])
    )
    columns = (
        "file_name",
        "n_lines",
        "n_valid",
        "n_blank",
        "n_short",
        "n_bad_number",
        "first_bad_line",
    )
    assert rows(validation_df, *columns) == [
        ("bad", 4, 1, 1, 1, 1, 2),
        ("good", 1, 1, 0, 0, 0, None),
    ]


def test_product_rating_summary(spark, model):
    summary_df = scoring.product_rating_summary(
        history(spark, (1, 10, 5), (1, 10, 3), (9, 10, 1), (1, 99, 4)), model
    )
    assert_same_rows(
        summary_df.collect(),
        [(10, 3, 2, 3.0, 2, 3.0, 2.0), (99, 1, 1, 4.0, 0, None, None)],
    )


def test_ranking_quality(spark, model):
    quality_df = scoring.ranking_quality(
        history(spark, (1, 10, 2), (1, 20, 5), (1, 30, 4), (2, 10, 1)), model, k=2
    )
    rank_2_discount = 1 / math.log2(3)
    assert_same_rows(
        quality_df.collect(), [(1, 3, 2, 1, rank_2_discount / (1 + rank_2_discount))]
    )


def test_fit_bias_baseline_single_iteration(spark):
    baselines_df = fit_bias_baseline(
        history(spark, (1, 10, 5), (2, 10, 3), (1, 20, 1)), sweeps=1, damping=2
    )
    expected_products = [("product", 10, 2, 3 + 2 / 4), ("product", 20, 1, 3 - 2 / 3)]
    expected_users = [
        ("user", 1, 2, 3 + (3 / 2 - 4 / 3) / 4),
        ("user", 2, 1, 3 - 1 / 2 / 3),
    ]
    assert_same_rows(baselines_df.collect(), expected_products + expected_users)
