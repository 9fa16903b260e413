"""Build mappings from known user names to pseudonyms: ``user-0``, ``user-1`` and so on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
)

from hostlens.operators.sessions import (
    extract_session_users,
    filter_session_starts,
    filter_session_starts_exact,
)
from hostlens.plans.joins import join_aggregated
from hostlens.plans.ranking import number_rows

PSEUDONYM_PREFIX = "user-"


def _filter_named_sessions(logs: DataFrame, case_sensitive: bool) -> DataFrame:
    """Return session starts with a non-empty user name. An empty name would match everywhere, so it isn't mapped."""
    starts = (
        filter_session_starts_exact(logs)
        if case_sensitive
        else filter_session_starts(logs)
    )
    return extract_session_users(starts).filter(col("user_name") != "")


def _with_pseudonym(indexed_users: DataFrame) -> DataFrame:
    return indexed_users.withColumn(
        "pseudonym", concat(lit(PSEUDONYM_PREFIX), col("user_index").cast("string"))
    )


def sorted_users(logs: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """Return each host's distinct, non-empty user names in code-point order."""
    return (
        _filter_named_sessions(logs, case_sensitive)
        .select("host", "user_name")
        .distinct()
        .orderBy("host", "user_name")
    )


def assign_pseudonyms(host_users: DataFrame) -> DataFrame:
    """Assign a ``user_index`` and ``pseudonym`` to each host's distinct, non-empty names in code-point order."""
    names = (
        host_users.select("host", "user_name").filter(col("user_name") != "").distinct()
    )
    return _with_pseudonym(number_rows(names, ["host"], ["user_name"], "user_index"))


def user_mapping(logs: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """Build a pseudonym mapping per host for the users who started a session on it.

    Hosts are numbered separately, so a user may have several pseudonyms, and a new user renumbers later ones.
    """
    return assign_pseudonyms(_filter_named_sessions(logs, case_sensitive))


def fleet_mapping(logs: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Build a fleet-wide mapping in which every user has a single pseudonym."""
    names = _filter_named_sessions(logs, case_sensitive).withColumn(
        "host", lit("fleet")
    )
    return assign_pseudonyms(names).drop("host")


def first_seen_users(logs: DataFrame) -> DataFrame:
    """Return each host's user names with ``added_on``, the earliest date each was received, or null if unknown."""
    return (
        _filter_named_sessions(logs, case_sensitive=True)
        .groupBy("host", "user_name")
        .agg(F.min(col("received_at").cast("date")).alias("added_on"))
    )


def assign_new_pseudonyms(first_seen: DataFrame, mapping: DataFrame) -> DataFrame:
    """Create entries for the ``first_seen_users`` not in ``mapping``, continuing its numbering by date and name."""
    new_users = first_seen.join(mapping, ["host", "user_name"], "left_anti")
    numbered = number_rows(
        new_users, ["host"], [asc_nulls_last("added_on"), "user_name"], "position"
    )
    existing_counts = mapping.groupBy("host").agg(count("*").alias("n_taken"))
    user_index = (coalesce("n_taken", lit(0)) + col("position")).alias("user_index")
    entries = join_aggregated(numbered, existing_counts, ["host"], "left").select(
        "host", "user_name", "added_on", user_index
    )
    return _with_pseudonym(entries)


def pseudonym_usage(mapping: DataFrame, pseudonymized_logs: DataFrame) -> DataFrame:
    """Return each mapping entry with ``n_lines``, the number of its host's lines that contain the pseudonym.

    ``user-1`` doesn't match ``user-12``. An entry with a null host is fleet-wide and counts the lines of all hosts.
    """
    pseudonyms = array_distinct(
        regexp_extract_all("line", lit(f"{PSEUDONYM_PREFIX}[0-9]+"), 0)
    )
    candidates = pseudonymized_logs.filter(col("line").contains(PSEUDONYM_PREFIX))
    mentions = candidates.select(
        col("host").alias("seen_on"), explode(pseudonyms).alias("seen")
    )
    host_counts = mentions.groupBy("seen", "seen_on").count()
    counts = host_counts.rollup("seen", "seen_on").agg(F.sum("count").alias("n_lines"))
    join_condition = (col("pseudonym") == col("seen")) & col("host").eqNullSafe(
        col("seen_on")
    )
    n_lines = coalesce("n_lines", lit(0)).alias("n_lines")
    return mapping.join(counts, join_condition, "left").select(
        "host", "pseudonym", "user_name", n_lines
    )
