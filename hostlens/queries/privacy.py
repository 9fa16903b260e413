"""Reports that build pseudonym mappings and use them to anonymize logs."""

from pyspark.sql import DataFrame, SparkSession

from hostlens.jobs.anonymization import write_anonymized_logs
from hostlens.jobs.incremental import PseudonymStore
from hostlens.operators import anonymize, pseudonyms
from hostlens.plans.scratch import new_scratch_path
from hostlens.sources.tables import read_table


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_logs").select("line_id", "host", "line")


def sorted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's user names in the order used to assign pseudonyms."""
    return pseudonyms.sorted_users(_read_log_lines(spark, data_dir))


def user_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonym for each (host, user) pair."""
    return pseudonyms.user_mapping(_read_log_lines(spark, data_dir))


def stable_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a persistent mapping incrementally in arrival order, so new users never change existing pseudonyms."""
    store = PseudonymStore(spark, new_scratch_path(spark, "pseudonyms"))
    store.backfill(read_table(spark, data_dir, "host_logs"))
    return store.read()


def replace_first_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a single pass of the first-match rule to the logs."""
    logs = _read_log_lines(spark, data_dir)
    return anonymize.replace_first_user(logs, pseudonyms.user_mapping(logs))


def anonymize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all whole-word matches of each host's own user names and write the logs partitioned by host."""
    logs = _read_log_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "anonymized")
    return write_anonymized_logs(
        logs, pseudonyms.user_mapping(logs), anonymize.WHOLE_WORD_RULE, output_path
    )


def anonymize_fleet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize the logs with one fleet-wide mapping, which also masks users on hosts they never logged in to."""
    logs = _read_log_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "anonymized")
    return write_anonymized_logs(
        logs,
        pseudonyms.fleet_mapping(logs),
        anonymize.WHOLE_WORD_RULE,
        output_path,
        reuse_rows=True,
    )


def anonymization_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user names left unmasked by the first-match rule. Review these before sharing its output."""
    return anonymize.audit_name_leaks(_read_log_lines(spark, data_dir))
