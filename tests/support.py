"""Shared test helpers."""

import io
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hostlens.sources.tables import SCHEMAS, create_small_table, table_path


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only the given columns."""
    return _sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal in any order, tolerating floating-point error caused by summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, min_rows: int = 0
) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert len(expected) >= min_rows
    assert_same_rows(df.collect(), expected)


def make_logs(
    spark: SparkSession, lines_by_host: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a log DataFrame with one file per host and line IDs assigned from 1 in input order."""
    lines = [
        (host, line)
        for host, host_lines in lines_by_host.items()
        for line in host_lines
    ]
    log_rows = [
        (line_id, host, "messages", None, line)
        for line_id, (host, line) in enumerate(lines, start=1)
    ]
    return create_small_table(spark, log_rows, SCHEMAS["host_logs"])


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def stored_columns() -> Iterator[set[str]]:
    """Record the names of all columns written to Parquet inside the ``with`` block."""
    column_names = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        column_names.update(writer._df.columns)
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield column_names


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Record how many rows each stage in the ``with`` block reads from files. The list is populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stage_metrics() -> Iterator[tuple[int, int]]:
        spark_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            spark_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            stage = stages_newest_first.next()
            yield stage.stageId(), stage.inputRecords()

    counts, (baseline_stage_id, _) = [], next(iter_stage_metrics(), (-1, 0))
    yield counts
    counts.extend(
        count
        for _, count in itertools.takewhile(
            lambda stage: stage[0] > baseline_stage_id, iter_stage_metrics()
        )
    )


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(
    target_class: type, method_name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``Stopped`` on call number ``call``, before it runs or, if ``after`` is set, after."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with mock.patch.object(target_class, method_name, inject_failure):
        yield


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            value for value in row if value is not None and not isinstance(value, float)
        ]
        return (
            [value is None for value in row],
            non_float_values,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(records, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
