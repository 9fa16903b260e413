"""Jobs that turn raw logs into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hostlens.functions.clock import DEFAULT_YEAR
from hostlens.jobs.outputs import overwrite_table
from hostlens.operators.parsing import malformed_lines, parse_syslog
from hostlens.operators.sketches import approx_distinct_users, user_sketches
from hostlens.sources.stored import UpsertTable


def write_parsed_logs(
    logs: DataFrame, output: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write well-formed lines to ``<output>/parsed``, partitioned by date, and the rest to ``<output>/malformed``.

    Both tables are overwritten. Returns the parsed table.
    """
    overwrite_table(malformed_lines(logs, year), f"{output}/malformed")
    parsed = parse_syslog(logs, year).withColumn(
        "log_date", col("logged_at").cast("date")
    )
    return overwrite_table(parsed, f"{output}/parsed", partition_by=["log_date"])


def update_user_sketches(logs: DataFrame, store: str) -> DataFrame:
    """Upsert a sketch for each file in ``logs``, and estimate distinct users from all sketches in ``store``.

    Reprocessing a file replaces its previous sketch; other files are never reread.
    """
    schema = "host string, file_name string, n_sessions bigint, sketch binary"
    sketches = UpsertTable(logs.sparkSession, store, schema, keys=["host", "file_name"])
    sketches.upsert(sketches.next_batch(), user_sketches(logs))
    return approx_distinct_users(sketches.read())
