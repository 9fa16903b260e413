"""Detect anomalous logins by comparing each user's hosts with those of their peer group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log2

from hostlens.plans.joins import lookup_join, join_aggregated
from hostlens.plans.ranking import top_k
from hostlens.plans.scratch import materialize

_LOGIN_KEY = ["host", "user_name"]


def unusual_logins(
    session_counts: DataFrame,
    min_surprise: float = 1.0,
    n_top_hosts: int = 3,
    n_similar_hosts: int = 8,
) -> DataFrame:
    """Score every row of ``sessions_per_user`` against the user's peer group, and flag anomalies as ``unusual``.

    A user is a frequent user of their ``n_top_hosts`` most-used hosts. For a given login, the peer group
    is the other frequent users of the top hosts that the user uses more than this one and, with lower weight,
    of the ``n_similar_hosts`` hosts most similar to each of those. ``colleagues_seen`` is the weighted count
    of peers who also log in to this host, and ``colleagues_expected`` is the count expected at the fleet-wide
    rate. Both exclude the user (leave-one-out), so a login is never its own evidence. Scoring is deterministic.

    ``surprise`` is ``log2((expected + 1) / (seen + 1))`` and must reach ``min_surprise`` for a flag.
    As a result, nothing is flagged in a fleet where everyone uses only their team's hosts. A user's
    most-used host, a gateway shared by all users and a host with little data are not flagged either.
    """
    counts = materialize(session_counts.select(*_LOGIN_KEY, "n_sessions"))
    top_hosts = top_k(
        counts, ["user_name"], [desc("n_sessions"), "host"], n_top_hosts, "place"
    )
    frequent_users = materialize(
        top_hosts.drop("place").toDF("habit", "user_name", "habit_sessions")
    )
    user_host_pairs = join_aggregated(counts, frequent_users, ["user_name"])
    cooccurrences = materialize(
        user_host_pairs.groupBy("habit", "host").agg(count("*").alias("n_together"))
    )
    users_per_host = materialize(
        counts.groupBy("host").agg(count("*").alias("n_users"))
    )

    secondary_logins = user_host_pairs.filter(col("habit_sessions") > col("n_sessions"))
    peer_groups = (
        lookup_join(
            secondary_logins,
            materialize(
                _find_similar_hosts(cooccurrences, users_per_host, n_similar_hosts)
            ),
            ["habit"],
        )
        .filter(col("peer") != col("host"))
        .groupBy(*_LOGIN_KEY, col("peer").alias("habit"), "n_regulars")
        .agg(F.max("weight").alias("weight"))
        .join(frequent_users, ["user_name", "habit"], "left")
    )
    self_count = col("habit_sessions").isNotNull().cast("int")
    peer_counts = (
        lookup_join(peer_groups, cooccurrences, ["habit", "host"], "left")
        .groupBy(*_LOGIN_KEY)
        .agg(
            F.sum(col("weight") * (col("n_together") - self_count)).alias(
                "colleagues_seen"
            ),
            F.sum(col("weight") * (col("n_regulars") - self_count)).alias("colleagues"),
        )
    )
    n_other_users = max(frequent_users.select("user_name").distinct().count() - 1, 1)
    return (
        lookup_join(counts, users_per_host, ["host"])
        .join(peer_counts, _LOGIN_KEY, "left")
        .fillna(0)
        .withColumn(
            "colleagues_expected",
            col("colleagues") * (col("n_users") - 1) / n_other_users,
        )
        .withColumn(
            "surprise",
            log2((col("colleagues_expected") + 1) / (col("colleagues_seen") + 1)),
        )
        .withColumn("unusual", col("surprise") >= min_surprise)
        .drop("n_users", "colleagues")
    )


def _find_similar_hosts(
    cooccurrences: DataFrame, users_per_host: DataFrame, n_similar_hosts: int
) -> DataFrame:
    """Pair each top host (``habit``) with itself and its most similar hosts, scaling the closest to weight 1.

    Similarity is the fraction of a host's users who are frequent users of the top host. The overlap is
    reduced by one, so that a single shared user cannot make two hosts similar.
    """
    is_same_host = col("habit") == col("host")
    overlaps = cooccurrences.filter(~is_same_host & (col("n_together") > 1)).join(
        users_per_host, "host"
    )
    similarities = overlaps.withColumn(
        "share", (col("n_together") - 1) / col("n_users")
    )
    similar_hosts = top_k(
        similarities, ["habit"], [desc("share"), "host"], n_similar_hosts, "place"
    ).select(
        "habit",
        col("host").alias("peer"),
        col("share") / F.max("share").over(Window.partitionBy("habit")),
    )
    group_sizes = cooccurrences.filter(is_same_host).select(
        col("host").alias("peer"), col("n_together").alias("n_regulars")
    )
    self_pairs = group_sizes.select(
        col("peer").alias("habit"), "peer", lit(1.0).alias("weight")
    )
    return self_pairs.union(similar_hosts).join(group_sizes, "peer")
