"""Test pseudonym mappings and the first-match and whole-word anonymization rules."""

import random
import re

import pytest

from hostlens.jobs.anonymization import (
    write_anonymized_logs,
    read_anonymized,
    read_mapping,
)
from hostlens.operators.anonymize import (
    WHOLE_WORD_RULE,
    anonymize_logs,
    anonymize_tokens,
    audit_name_leaks,
)
from hostlens.operators.pseudonyms import fleet_mapping, sorted_users, user_mapping
from hostlens.queries import privacy, privacy_sql
from hostlens.session import BROADCAST_BYTES, TASK_BYTES, overridden
from hostlens.sources.tables import read_table, create_small_table
from tests.support import (
    assert_matches_sql,
    make_logs,
    physical_plan,
    rows,
    rows_read,
    stored_columns,
)
from tests.two_hosts import LINES_BY_HOST, make_login_line, read_saved_lines

# For each name-matching strategy: the config overrides that select it and a physical plan operator unique to it.
STRATEGIES = {
    "broadcast": ({}, "ArrowEvalPython"),
    "chunks": ({BROADCAST_BYTES: 0, TASK_BYTES: 8_000}, "MapInArrow"),
    "join": ({BROADCAST_BYTES: 0, TASK_BYTES: 1}, "Generate"),
}


def get_message_bodies(logs_df, line_ids):
    lines_by_id = dict(rows(logs_df, "line_id", "line"))
    return [lines_by_id[line_id].split(": ", 1)[-1] for line_id in line_ids]


def test_user_mapping_indexes_case_sensitive_users_per_host_in_code_point_order(spark):
    logs_df = make_logs(spark, LINES_BY_HOST)
    users_by_host = {
        "north": ["achille", "achilles", "root"],
        "south": ["Zeus", "hector", "paris", "root"],
    }
    expected = [
        (host, name, index, f"user-{index}")
        for host in users_by_host
        for index, name in enumerate(users_by_host[host])
    ]
    assert rows(user_mapping(logs_df)) == expected
    assert [tuple(row) for row in sorted_users(logs_df).collect()] == [
        entry[:2] for entry in expected
    ]
    assert ("north", "hector", 2, "user-2") in rows(
        user_mapping(logs_df, case_sensitive=False)
    )


def test_first_match_rule_leaks_names_and_corrupts_words(spark):
    logs_df = make_logs(spark, LINES_BY_HOST)
    assert get_message_bodies(anonymize_logs(logs_df), [4, 8, 9, 10, 14, 19]) == [
        "Starting Session 3 of user user-0s.",
        "(to user-2) user-0 on pts/0",
        "user-0 : USER=root",
        "",
        "chuser-2 ERROR",
        "(to root) user-1 for user-0",
    ]
    assert rows(audit_name_leaks(logs_df)) == [
        ("north", "root", 1, 9),
        ("south", "root", 1, 19),
    ]


def test_whole_word_rule_does_not_leak_names_or_corrupt_words(spark):
    assert get_message_bodies(
        anonymize_tokens(make_logs(spark, LINES_BY_HOST)), [4, 8, 9, 10, 14, 19]
    ) == [
        "Starting Session 3 of user user-1.",
        "(to user-2) user-0 on pts/0",
        "user-0 : USER=user-2",
        "",
        "chroot ERROR",
        "(to user-3) user-1 for user-0",
    ]


def test_second_pass_can_match_inside_pseudonym(spark):
    logs_df = make_logs(
        spark, {"h": [make_login_line("amy"), make_login_line("ser"), "su: amy"]}
    )
    assert get_message_bodies(anonymize_logs(logs_df), [3]) == ["uuser-1-0"]


def test_whole_word_rule_uses_leftmost_longest_match(spark):
    pseudonyms = {"a": "1", "a.b": "2", "b.c": "3", "1": "4"}
    mapping_df = create_small_table(
        spark, pseudonyms.items(), "user_name string, pseudonym string"
    )
    expected = {
        "a.b.c": "2.c",
        "a.bc": "1.bc",
        "xa.b.c": "xa.3",
        "📈a📈a": "📈1📈1",
        "éa a² a- _a": "éa a² a- _a",
    }
    anonymized_df = anonymize_tokens(
        make_logs(spark, {"h": list(expected)}), mapping_df
    )
    assert [line for _, line in rows(anonymized_df, "line_id", "line")] == list(
        expected.values()
    )


def test_very_long_line_is_fully_anonymized(spark):
    logs_df = make_logs(spark, {"h": [make_login_line("amy"), "amy é " * 20_000]})
    assert get_message_bodies(anonymize_tokens(logs_df), [2]) == ["user-0 é " * 20_000]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_densely_overlapping_names_match_regex_reference(spark, strategy):
    rng = random.Random(5)

    def generate_random_text(max_length):
        return "".join(rng.choices("aabé.. -📈", k=rng.randint(1, max_length)))

    pseudonyms = {generate_random_text(5): f"<{index}>" for index in range(60)}
    lines = [generate_random_text(30) for _ in range(2_000)]
    names_longest_first = "|".join(
        map(re.escape, sorted(pseudonyms, key=len, reverse=True))
    )
    whole_word_pattern = re.compile(f"(?<![abé-])(?:{names_longest_first})(?![abé-])")
    mapping_df = create_small_table(
        spark, pseudonyms.items(), "user_name string, pseudonym string"
    )
    with overridden(spark, STRATEGIES[strategy][0]):
        anonymized_rows = rows(
            anonymize_tokens(make_logs(spark, {"h": lines}), mapping_df),
            "line_id",
            "line",
        )
    assert [line for _, line in anonymized_rows] == [
        whole_word_pattern.sub(lambda match: pseudonyms[match[0]], line)
        for line in lines
    ]


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize(
    ("rule", "sql"),
    [
        (anonymize_logs, privacy_sql.FIRST_MATCH_ANONYMIZED),
        (anonymize_tokens, privacy_sql.WHOLE_WORD_ANONYMIZED),
    ],
    ids=["first match", "whole word"],
)
def test_all_strategies_match_reference_sql(spark, awkward_dir, strategy, rule, sql):
    overrides, expected_operator = STRATEGIES[strategy]
    with overridden(spark, overrides):
        anonymized_df = rule(read_table(spark, awkward_dir, "host_logs")).select(
            "line_id", "host", "line"
        )
        assert expected_operator in physical_plan(anonymized_df)
        assert_matches_sql(anonymized_df, sql, awkward_dir)


@pytest.mark.usefixtures("large_dictionary")
def test_leak_audit_streams_lines_through_workers_in_batches(spark, awkward_dir):
    with stored_columns() as written_columns:
        leaks_df = audit_name_leaks(read_table(spark, awkward_dir, "host_logs"))
    assert "line" not in written_columns
    assert not re.search("FlatMap(Co)?Groups", physical_plan(leaks_df))
    assert_matches_sql(leaks_df, privacy_sql.LEAKED_NAMES, awkward_dir, min_rows=1)


def test_fleet_wide_rerun_overwrites_previous_output(spark, tmp_path):
    for lines_by_host in (
        LINES_BY_HOST,
        {"east": [make_login_line("amy")], "west": ["mail for amy"]},
    ):
        logs_df = make_logs(spark, lines_by_host)
        write_anonymized_logs(
            logs_df, fleet_mapping(logs_df), WHOLE_WORD_RULE, str(tmp_path)
        )
    assert rows(read_anonymized(spark, str(tmp_path))) == [
        ("east", make_login_line("user-0")),
        ("west", "mail for user-0"),
    ]
    assert rows(read_mapping(spark, str(tmp_path))) == [(None, "amy", 0, "user-0")]


@pytest.mark.usefixtures("large_dictionary")
def test_write_returns_rows_without_intermediate_copy_or_extra_shuffle(
    spark, awkward_dir, tmp_path
):
    logs_df = read_table(spark, awkward_dir, "host_logs").select(
        "line_id", "host", "line"
    )
    with stored_columns() as written_columns:
        anonymized_df = write_anonymized_logs(
            logs_df, user_mapping(logs_df), WHOLE_WORD_RULE, str(tmp_path)
        )
    assert "line" not in written_columns
    assert "Exchange" not in physical_plan(anonymized_df)
    assert_matches_sql(anonymized_df, privacy_sql.WHOLE_WORD_ANONYMIZED, awkward_dir)
    assert rows(read_anonymized(spark, str(tmp_path))) == rows(
        anonymized_df, "host", "line"
    )


def test_fleet_wide_report_returns_rows_without_rescanning_logs(spark, awkward_dir):
    with stored_columns() as written_columns:
        anonymized_df = privacy.anonymize_fleet_wide(spark, awkward_dir)
    with rows_read(spark) as counts:
        assert_matches_sql(
            anonymized_df, privacy_sql.FLEET_WIDE_ANONYMIZED, awkward_dir, min_rows=1
        )
    assert "line" not in written_columns
    assert sum(counts) == 0


def test_reuse_rows_scans_lines_once_and_preserves_nulls_and_duplicates(
    spark, tmp_path
):
    (whole_word_pass,), scanned_line_count = (
        WHOLE_WORD_RULE,
        spark.sparkContext.accumulator(0),
    )

    def count_and_process_batch(lines, matches, matcher):
        scanned_line_count.add(len(lines.offsets) - 1)
        return whole_word_pass.on_batch(lines, matches, matcher)

    def make_duplicated_logs(user):
        df = make_logs(
            spark,
            {
                "a": [make_login_line(user), None, ""],
                "b": [f"mail for {user}"],
                None: [user],
            },
        )
        return df.union(df)

    rule = [whole_word_pass._replace(on_batch=count_and_process_batch)]
    with overridden(spark, {TASK_BYTES: 8_000}):
        anonymized_df = write_anonymized_logs(
            make_duplicated_logs("amy"),
            fleet_mapping(make_duplicated_logs("amy")),
            rule,
            str(tmp_path),
            reuse_rows=True,
        )
    assert rows(anonymized_df) == rows(make_duplicated_logs("user-0"))
    assert (
        read_saved_lines(tmp_path / "anonymized", "a")
        == [make_login_line("user-0")] * 2 + [""] * 4
    )
    assert scanned_line_count.value == 8
