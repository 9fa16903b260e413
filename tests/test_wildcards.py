"""Tests for glob pattern matching on paths that contain special characters."""

import pytest

from hostlens.sources.wildcards import count_matching_lines, expand_wildcards
from tests.support import rows
from tests.two_hosts import write_lines


@pytest.fixture
def folder(tmp_path):
    line_counts = {
        "x-web-1/messages": 2,
        "x-web-1/old/messages": 3,
        "x-db-2/m[1]*": 1,
        "x-DB-3/messages": 4,
        "x-db-44/m": 0,
    }
    for path, n_lines in line_counts.items():
        write_lines(tmp_path / "in[a]" / path, ["same"] * n_lines)
    (tmp_path / "in[a]" / "broken.gz").write_text("unreadable, and taken by no pattern")
    return tmp_path / "in[a]"


def test_reports_matched_files_per_pattern(spark, folder):
    patterns = ["*-{web,db,d?}-?", "*[3-4]/m*", "x-web-1/old/", "x-web", "missing/*"]
    assert rows(count_matching_lines(spark, folder, patterns)) == [
        ("*-{web,db,d?}-?", "x-db-2/m[1]*", 1),
        ("*-{web,db,d?}-?", "x-web-1/messages", 2),
        ("*[3-4]/m*", "x-DB-3/messages", 4),
        ("*[3-4]/m*", "x-db-44/m", 0),
        ("x-web-1/old/", "x-web-1/old/messages", 3),
        ("missing/*", None, 0),
        ("x-web", None, 0),
    ]


def test_matches_file_names_with_colons(spark, tmp_path):
    write_lines(tmp_path / "web" / "messages-08:00", ["a", ""])
    assert rows(count_matching_lines(spark, tmp_path, ["*/mess*"])) == [
        ("*/mess*", "web/messages-08:00", 2)
    ]


def test_expand_wildcards_rejects_pattern_without_matches(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing matches"):
        expand_wildcards(spark, [f"{tmp_path}/*.tsv"])
