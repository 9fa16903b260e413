"""Analyze ``su`` user switches and the account graph that they form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from hostlens.functions.syslog import (
    SU_GRANTED,
    SU_REFUSED,
    is_su_event,
    extract_su_source_user,
    extract_su_target_user,
)
from hostlens.operators.sessions import distinct_users
from hostlens.plans.graphs import connected_components, shortest_paths
from hostlens.plans.joins import join_aggregated

SUPERUSER = "root"


def extract_user_switches(logs: DataFrame, outcome: str = SU_GRANTED) -> DataFrame:
    """Return the ``host``, ``actor`` and ``target`` account of each ``su`` event with the given outcome."""
    line = col("line")
    return logs.filter(is_su_event(line, outcome)).select(
        "host",
        extract_su_source_user(line, outcome).alias("actor"),
        extract_su_target_user(line, outcome).alias("target"),
    )


def user_switches(logs: DataFrame) -> DataFrame:
    """Count granted switches per host, actor and target, and flag whether the actor ever logged in to that host."""
    counts = (
        extract_user_switches(logs)
        .groupBy("host", "actor", "target")
        .agg(count("*").alias("n_switches"))
    )
    logins = (
        distinct_users(logs)
        .withColumnRenamed("user_name", "actor")
        .withColumn("actor_has_session", lit(True))
    )
    return join_aggregated(counts, logins, ["host", "actor"], "left").fillna(
        {"actor_has_session": False}
    )


def refused_switches(logs: DataFrame) -> DataFrame:
    """Count refusals, hosts with a refusal and granted switches for each refused actor and target pair.

    Refusals alongside a success may indicate a guessed password; refusals on many hosts indicate probing.
    """
    account_keys = ["actor", "target"]
    refused = extract_user_switches(logs, SU_REFUSED).groupBy(*account_keys)
    granted = (
        extract_user_switches(logs, SU_GRANTED)
        .groupBy(*account_keys)
        .agg(count("*").alias("n_granted"))
    )
    return (
        refused.agg(
            count("*").alias("n_refused"), count_distinct("host").alias("n_hosts")
        )
        .join(granted, account_keys, "left")
        .fillna(0)
    )


def switch_paths(logs: DataFrame, target_user: str = SUPERUSER) -> DataFrame:
    """Find the accounts that can reach ``target_user`` through observed switches.

    ``hops`` is the length of the shortest path and ``next_account`` is its next hop.
    """
    return shortest_paths(
        extract_user_switches(logs).withColumnRenamed("actor", "source"), target_user
    ).select(
        col("node").alias("user_name"),
        col("hops").cast("int"),
        col("next_node").alias("next_account"),
    )


def linked_account_groups(logs: DataFrame, excluded_user: str = SUPERUSER) -> DataFrame:
    """Group accounts into connected components of switches, showing the blast radius of a compromised account.

    Switches from and to ``excluded_user`` are ignored, since it would connect nearly every account.
    """
    edges = extract_user_switches(logs).filter(
        (col("actor") != excluded_user) & (col("target") != excluded_user)
    )
    members = connected_components(edges.withColumnRenamed("actor", "source")).toDF(
        "user_name", "group_name"
    )
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    return join_aggregated(members, group_sizes, ["group_name"]).select(
        "user_name", "group_name", "group_size"
    )
