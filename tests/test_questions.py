"""End-to-end tests for the nine questions, from log files to answers."""

import pytest

from hostlens.jobs.anonymization import read_mapping
from hostlens.jobs.questions import run_all_questions, run_question
from hostlens.session import BROADCAST_BYTES, TASK_BYTES, overridden
from tests.support import assert_same_rows, rows, rows_read, stored_columns
from tests.two_hosts import NORTH_LINES, make_login_line, read_saved_lines, write_lines

EXPECTED_SESSION_COUNTS = [
    ("north", "achille", 2),
    ("north", "achilles", 1),
    ("north", "hector", 1),
    ("north", "root", 1),
    ("south", "Zeus", 1),
    ("south", "hector", 1),
    ("south", "paris", 1),
    ("south", "root", 1),
]
EXPECTED_ANSWERS = {
    1: [("north", 14), ("south", 5), ("idle", 0)],
    2: [("north", 4), ("south", 0), ("idle", 0)],
    3: [(host, user) for host, user, _ in EXPECTED_SESSION_COUNTS],
    4: EXPECTED_SESSION_COUNTS,
    5: [("north", 4), ("south", 0), ("idle", 0)],
    6: [
        ("north", " kernel: I/O Error on sda", 2, 1),
        ("north", " named: error resolving ", 1, 2),
        ("north", None, 1, 3),
    ],
    7: [("hector",), ("root",)],
    8: [
        ("achille", "north"),
        ("achilles", "north"),
        ("Zeus", "south"),
        ("paris", "south"),
    ],
}


@pytest.fixture
def paths(log_paths, tmp_path):
    return [*log_paths, write_lines(tmp_path / "idle", [])]


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_question_returns_expected_answer(spark, paths, question):
    assert_same_rows(
        run_question(spark, question, paths).collect(), EXPECTED_ANSWERS[question]
    )


def test_user_and_top_k_are_configurable(spark, log_paths):
    assert rows(run_question(spark, 2, log_paths, user="HECTOR")) == [
        ("north", 1),
        ("south", 1),
    ]
    assert rows(run_question(spark, 6, log_paths, k=1)) == EXPECTED_ANSWERS[6][:1]


def test_single_host_has_no_shared_users(spark, log_paths):
    assert rows(run_question(spark, 7, log_paths[:1])) == []
    assert run_question(spark, 8, log_paths[:1]).count() == 4


@pytest.mark.parametrize("question", [0, 9, 10])
def test_invalid_requests_raise_value_error(spark, log_paths, question):
    with pytest.raises(ValueError, match="question"):
        run_question(spark, question, log_paths)


def test_question_9_preserves_line_order_and_overwrites_only_given_hosts(
    spark, log_paths, tmp_path
):
    output = tmp_path / "out"
    assert run_question(spark, 9, log_paths, str(output)).count() == 19
    north_lines = read_saved_lines(output / "anonymized", "north")
    assert [line[:15] for line in north_lines] == [line[:15] for line in NORTH_LINES]
    assert north_lines[7].endswith("su: (to user-2) user-0 on pts/0")

    rerun_df = run_question(
        spark,
        9,
        [write_lines(tmp_path / "later" / "south", [make_login_line("ann")])],
        str(output),
    )
    assert rows(rerun_df) == [("south", make_login_line("user-0"))]
    assert read_saved_lines(output / "anonymized", "south") == [
        make_login_line("user-0")
    ]
    assert read_saved_lines(output / "anonymized", "north") == north_lines
    assert rows(read_mapping(spark, str(output)), "host", "user_name", "pseudonym") == [
        ("north", "achille", "user-0"),
        ("north", "achilles", "user-1"),
        ("north", "root", "user-2"),
        ("south", "ann", "user-0"),
    ]


def test_question_9_clears_stale_output_for_given_hosts_without_lines_or_users(
    spark, tmp_path
):
    def run_anonymization(lines_by_host):
        paths = [
            write_lines(tmp_path / host / "messages", lines)
            for host, lines in lines_by_host.items()
        ]
        return run_question(
            spark, 9, dict(zip(lines_by_host, paths)), str(tmp_path / "out")
        )

    with stored_columns() as materialized_columns:
        run_anonymization(
            {
                "web:1%": [make_login_line("amy")],
                "db": [make_login_line("bob")],
                "mail": [make_login_line("cy")],
            }
        )
    assert "line" not in materialized_columns
    assert rows(run_anonymization({"web:1%": [], "db": ["no users"]})) == [
        ("db", "no users")
    ]
    assert rows(read_mapping(spark, str(tmp_path / "out"))) == [
        ("mail", "cy", 0, "user-0")
    ]
    assert read_saved_lines(tmp_path / "out" / "anonymized", "mail") == [
        make_login_line("user-0")
    ]


@pytest.mark.usefixtures("large_dictionary")
def test_question_9_preserves_order_of_skewed_host_without_materializing_lines(
    spark, tmp_path
):
    def make_lines(user):
        return [make_login_line(user), *(f"message {i} for {user}" for i in range(600))]

    write_lines(tmp_path / "busy" / "messages-1", make_lines("amy")[:300])
    write_lines(tmp_path / "busy" / "messages-2", make_lines("amy")[300:])
    with stored_columns() as materialized_columns:
        run_question(
            spark,
            9,
            [f"{tmp_path}/busy", write_lines(tmp_path / "calm", ["amy"])],
            f"{tmp_path}/out",
        )
    anonymized_dir = tmp_path / "out" / "anonymized"
    assert "line" not in materialized_columns
    assert len(list(anonymized_dir.glob("host=busy/part-*"))) > 8
    assert (
        read_saved_lines(anonymized_dir, "busy"),
        read_saved_lines(anonymized_dir, "calm"),
    ) == (make_lines("user-0"), ["amy"])


def test_run_all_questions_overwrites_previous_output(spark, paths, tmp_path):
    output = tmp_path / "out"
    assert rows(run_all_questions(spark, paths, str(output))) == [
        ("idle", 0, 0, 0, 0, 0, 0, 0, 0),
        ("north", 14, 4, 5, 4, 2, 2, 4, 2),
        ("south", 5, 0, 4, 4, 2, 2, 0, 0),
    ]
    for question, expected in EXPECTED_ANSWERS.items():
        assert_same_rows(
            spark.read.parquet(f"{output}/answers/{question}").collect(), expected
        )
    assert read_saved_lines(output / "anonymized", "south")[-1].endswith(
        "su: (to root) user-1 for user-0"
    )
    assert read_saved_lines(output / "anonymized", "north")[5].endswith(
        "of user hector."
    )

    assert rows(run_all_questions(spark, paths[1:2], str(output))) == [
        ("south", 5, 0, 4, 4, 0, 4, 0, 0)
    ]
    assert read_saved_lines(output / "anonymized", "north") == []
    assert rows(read_mapping(spark, str(output)).select("host").distinct()) == [
        ("south",)
    ]


@pytest.mark.usefixtures("large_dictionary")
def test_run_all_questions_does_not_materialize_lines(spark, paths, tmp_path):
    with stored_columns() as materialized_columns:
        summary = run_all_questions(spark, paths, f"{tmp_path}/out")
    assert "line" not in materialized_columns
    assert_same_rows(rows(summary, "host", "n_lines"), EXPECTED_ANSWERS[1])
    assert read_saved_lines(tmp_path / "out" / "anonymized", "south")[-1].endswith(
        "su: (to root) user-1 for user-0"
    )


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES: 0}], ids=["broadcast", "chunks"]
)
def test_run_all_questions_scans_twice_and_splits_skewed_host_across_tasks(
    spark, tmp_path, limits
):
    def make_lines(user):
        return [
            make_login_line(user),
            *(f"message {i} for {user}" for i in range(19_999)),
        ]

    with overridden(spark, {TASK_BYTES: 1 << 19} | limits), rows_read(
        spark
    ) as read_counts:
        summary = run_all_questions(
            spark,
            [write_lines(tmp_path / "busy", make_lines("amy"))],
            f"{tmp_path}/out",
        )
    anonymized_dir = tmp_path / "out" / "anonymized"
    file_sizes = [
        part.stat().st_size for part in anonymized_dir.glob("host=busy/part-*")
    ]
    assert rows(summary) == [("busy", 20_000, 0, 1, 1, 0, 1, 0, 0)]
    assert read_saved_lines(anonymized_dir, "busy") == make_lines("user-0")
    assert max(file_sizes) < sum(file_sizes) / 4
    assert read_counts.count(20_000) == 2


@pytest.mark.parametrize(
    "task_bytes", [1, 1 << 26], ids=["every line drawn", "hardly any drawn"]
)
def test_run_all_questions_matches_individual_runs_on_edge_cases(
    spark, tmp_path, task_bytes
):
    edge_case_lines = [
        "",
        "",
        make_login_line(""),
        make_login_line("amy"),
        make_login_line("amy"),
        make_login_line("bob").lower(),
        make_login_line("error"),
        "ERROR",
        "a error",
    ]
    lines_by_host = {
        "a": edge_case_lines,
        "b": edge_case_lines[:4],
        "blank": [""],
        "idle": [],
    }
    paths = [
        write_lines(tmp_path / host, lines) for host, lines in lines_by_host.items()
    ]
    with overridden(spark, {TASK_BYTES: task_bytes}):
        run_all_questions(spark, paths, f"{tmp_path}/all")
    for question in EXPECTED_ANSWERS:
        answer_df = spark.read.parquet(f"{tmp_path}/all/answers/{question}")
        assert rows(answer_df) == rows(run_question(spark, question, paths))
    run_question(spark, 9, paths, f"{tmp_path}/one")
    for host in lines_by_host:
        assert read_saved_lines(
            tmp_path / "all" / "anonymized", host
        ) == read_saved_lines(tmp_path / "one" / "anonymized", host)
