"""Tests for size-based range partitioning."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from hostlens.plans.ranges import range_partition_by_size
from hostlens.session import TASK_BYTES, overridden


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with overridden(spark, {TASK_BYTES: 1 << 20}):
        yield


def test_partitions_are_ordered_and_bounded_with_null_and_skewed_keys(spark):
    # The host name with invalid UTF-8 is synthetic test data.
    host_expr = "CASE WHEN id < 4000 THEN NULL WHEN id < 36000 THEN 'hot' ELSE string(X'FFC3') END AS host"
    logs = spark.range(40_000).selectExpr(
        host_expr, "nullif(id div 2, 0) AS line_id", "rpad('', 1000) AS line", "id"
    )
    partitioned_df = range_partition_by_size(logs, ["host", "line_id"])
    partition_stats = sorted(
        partitioned_df.groupBy(spark_partition_id())
        .agg(F.min("id"), F.max("id"), count("*"))
        .collect()
    )
    assert partitioned_df.columns == logs.columns
    assert [
        row_id
        for _, min_id, max_id, _ in partition_stats
        for row_id in range(min_id, max_id + 1)
    ] == list(range(40_000))
    assert all(
        n_rows == max_id + 1 - min_id < 1_500
        for _, min_id, max_id, n_rows in partition_stats
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_empty_and_single_row_tables_preserve_row_count(spark, n_rows):
    assert (
        len(range_partition_by_size(spark.range(1).limit(n_rows), ["id"]).collect())
        == n_rows
    )
