"""The nine standard questions about a set of hosts, answered from their log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from hostlens.functions import syslog
from hostlens.functions.syslog import DEFAULT_USER
from hostlens.jobs.anonymization import write_anonymized_logs, read_anonymized
from hostlens.jobs.outputs import overwrite_table
from hostlens.operators import errors, sessions
from hostlens.operators.anonymize import FIRST_MATCH_RULE
from hostlens.operators.errors import DEFAULT_TOP_K
from hostlens.operators.hosts import line_counts, fill_missing_hosts
from hostlens.operators.pseudonyms import assign_pseudonyms, user_mapping
from hostlens.plans.name_search import with_chunk_weights
from hostlens.plans.ranges import WEIGHT_COLUMN
from hostlens.plans.scratch import materialize
from hostlens.session import run_in_parallel
from hostlens.sources.log_files import (
    SCAN_ORDER,
    LogPaths,
    group_paths_by_host,
    scan_logs,
)
from hostlens.sources.tables import create_small_table

QUESTIONS = {
    1: "How many lines has each host logged?",
    2: "How many sessions has one given user started on each host?",
    3: "Which users have started a session on each host?",
    4: "How many sessions has each user started on each host?",
    5: "How many errors has each host logged?",
    6: "What are each host's most frequent errors?",
    7: "Which users have started sessions on more than one host?",
    8: "Which users have started sessions on exactly one host?",
    9: "What do the logs look like with user names replaced by pseudonyms?",
}


def run_question(
    spark: SparkSession,
    question: int,
    paths: LogPaths,
    output: str | None = None,
    user: str = DEFAULT_USER,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Answer one of the ``QUESTIONS`` for the hosts whose log files or directories are at ``paths``.

    ``user`` applies to question 2 and ``k`` to question 6. If ``output`` is set, answers 1 to 8 are
    written to ``<output>/answers/<number>``. Question 9 requires ``output`` for the anonymized logs
    and their pseudonym mapping, and returns the lines written for the given hosts.
    """
    logs_df = scan_logs(spark, paths)
    hosts_df = _build_hosts_df(spark, paths)
    if question != 9:
        answer_df = answer_question(question, logs_df, hosts_df, user, k)
        return (
            answer_df
            if output is None
            else overwrite_table(answer_df, f"{output}/answers/{question}")
        )
    if output is None:
        raise ValueError("question 9 needs an output folder")
    write_anonymized_logs(
        logs_df,
        user_mapping(logs_df),
        FIRST_MATCH_RULE,
        output,
        SCAN_ORDER,
        hosts=group_paths_by_host(paths),
    )
    return read_anonymized(spark, output).join(hosts_df, "host", "left_semi")


def answer_question(
    question: int,
    logs_df: DataFrame,
    hosts_df: DataFrame | None = None,
    user: str = DEFAULT_USER,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Answer one of questions 1 to 8 from log lines. Hosts in ``hosts_df`` with no lines get counts of 0."""
    match question:
        case 1:
            return line_counts(logs_df, hosts_df)
        case 2:
            return sessions.user_session_counts(logs_df, user, hosts_df)
        case 3:
            return sessions.distinct_users(logs_df)
        case 4:
            return sessions.sessions_per_user(logs_df)
        case 5:
            return errors.error_totals(logs_df, hosts_df)
        case 6:
            return errors.top_errors(logs_df, k)
        case 7:
            return sessions.multi_host_users(sessions.distinct_users(logs_df))
        case 8:
            return sessions.single_host_users(sessions.distinct_users(logs_df))
    raise ValueError(f"there is no report for question {question!r}")


def run_all_questions(
    spark: SparkSession,
    paths: LogPaths,
    output: str,
    user: str = DEFAULT_USER,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Answer all nine questions, overwriting any previous output, and return one summary row per host.

    Answers 1 to 8 are written to ``<output>/answers/<number>`` and the summary to ``<output>/summary``.
    One scan of the files produces these and the pseudonym mapping for question 9; a second scan
    anonymizes the logs.
    """

    def write_answers(answers: dict[int, DataFrame]) -> dict[int, DataFrame]:
        written_dfs = run_in_parallel(
            spark,
            lambda question: overwrite_table(
                answers[question], f"{output}/answers/{question}"
            ),
            list(answers),
        )
        return dict(zip(answers, written_dfs))

    logs_df = scan_logs(spark, paths)
    aggregated_df = materialize(_preaggregate_logs(logs_df, user))
    line_count = col("n")
    totals_df = aggregated_df.groupBy("host").agg(
        F.sum(line_count).alias("n_lines"),
        F.sum(when(col("is_user_session"), line_count)).alias("n_user_sessions"),
        F.sum(when(col("user_name").isNotNull(), line_count)).alias("n_sessions"),
        count_distinct("user_name").alias("n_users"),
        F.sum(when(col("is_error"), line_count)).alias("n_errors"),
    )
    host_counts_df = materialize(
        fill_missing_hosts(totals_df, _build_hosts_df(spark, paths))
    )
    logins_df = aggregated_df.filter(col("user_name").isNotNull())
    saved_answers = write_answers(
        {
            1: host_counts_df.select("host", "n_lines"),
            2: host_counts_df.select(
                "host", col("n_user_sessions").alias("n_sessions")
            ),
            4: logins_df.groupBy("host", "user_name").agg(
                F.sum(line_count).alias("n_sessions")
            ),
            5: host_counts_df.select("host", "n_errors"),
            6: errors.rank_messages(
                aggregated_df.filter("is_error")
                .groupBy("host", "message")
                .agg(F.sum(line_count).alias("n")),
                k,
            ),
        }
    )
    saved_answers |= write_answers(
        {
            3: sessions.union_host_users(saved_answers[4]),
            7: sessions.multi_host_users(saved_answers[4]),
            8: sessions.single_host_users(saved_answers[4]),
        }
    )

    mapping_df = assign_pseudonyms(logins_df.filter("exact_case"))
    sample_df = aggregated_df.select("host", "drawn.*")
    write_anonymized_logs(
        logs_df,
        mapping_df,
        FIRST_MATCH_RULE,
        output,
        SCAN_ORDER,
        replace_all=True,
        drawn=sample_df,
    )
    return overwrite_table(
        _build_host_summary(
            host_counts_df, own_users=saved_answers[8], top_errors=saved_answers[6]
        ),
        f"{output}/summary",
    )


def _preaggregate_logs(logs_df: DataFrame, user: str) -> DataFrame:
    """Count log lines, grouped by every attribute the questions need.

    The few lines sampled to partition the work for question 9 keep their scan position in ``drawn``,
    so each remains a separate row.
    """
    line = col("line")
    weighted_df = with_chunk_weights(logs_df)
    return weighted_df.groupBy(
        "host",
        when(syslog.is_session_start(line), syslog.session_user(line)).alias(
            "user_name"
        ),
        line.contains(syslog.SESSION_MARKER).alias("exact_case"),
        syslog.is_user_session(line, user).alias("is_user_session"),
        syslog.is_error(line).alias("is_error"),
        when(
            syslog.is_error(line), syslog.extract_error_message(line, col("host"))
        ).alias("message"),
        when(col(WEIGHT_COLUMN).isNotNull(), struct(*SCAN_ORDER, WEIGHT_COLUMN)).alias(
            "drawn"
        ),
    ).agg(count("*").alias("n"))


def _build_host_summary(
    host_counts_df: DataFrame, own_users: DataFrame, top_errors: DataFrame
) -> DataFrame:
    return (
        host_counts_df.join(
            own_users.groupBy("host").agg(count("*").alias("n_own_users")),
            "host",
            "left",
        )
        .join(
            top_errors.groupBy("host").agg(F.max("n").alias("top_error_n")),
            "host",
            "left",
        )
        .fillna(0)
        .select(
            "host",
            "n_lines",
            "n_user_sessions",
            "n_sessions",
            "n_users",
            (col("n_users") - col("n_own_users")).alias("n_shared_users"),
            "n_own_users",
            "n_errors",
            "top_error_n",
        )
    )


def _build_hosts_df(spark: SparkSession, paths: LogPaths) -> DataFrame:
    return create_small_table(
        spark, [(host,) for host in group_paths_by_host(paths)], "host string"
    )
