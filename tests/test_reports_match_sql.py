"""Compare every report that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from hostlens.cli import REPORTS
from hostlens.queries import (
    errors,
    errors_sql,
    hosts,
    hosts_sql,
    live,
    live_sql,
    privacy,
    privacy_sql,
    ratings,
    ratings_sql,
    sessions,
    sessions_sql,
)
from tests.support import assert_matches_sql, sample_dir

SQL_BY_REPORT = {
    hosts.label_hosts: hosts_sql.HOST_LABELS,
    hosts.parse_syslog: hosts_sql.PARSED_LINES,
    hosts.hourly_host_activity: hosts_sql.HOURLY_HOST_ACTIVITY,
    hosts.log_silences: hosts_sql.LOG_SILENCES,
    hosts.host_reboots: hosts_sql.HOST_REBOOTS,
    hosts.resent_lines: hosts_sql.RESENT_LINES,
    hosts.multiline_events: hosts_sql.MULTILINE_EVENTS,
    hosts.network_address_activity: hosts_sql.NETWORK_ADDRESS_ACTIVITY,
    sessions.user_session_lines: sessions_sql.USER_SESSION_LINES,
    sessions.user_session_records: sessions_sql.USER_SESSION_RECORDS,
    sessions.session_lines: sessions_sql.SESSION_LINES,
    sessions.exact_session_lines: sessions_sql.EXACT_SESSION_LINES,
    sessions.session_starts: sessions_sql.SESSION_STARTS,
    sessions.session_users: sessions_sql.SESSION_USERS,
    sessions.host_users: sessions_sql.HOST_USERS,
    sessions.hosts_per_user: sessions_sql.HOSTS_PER_USER,
    sessions.host_pair_user_overlap: sessions_sql.HOST_PAIR_USER_OVERLAP,
    sessions.session_marker_audit: sessions_sql.SESSION_MARKER_AUDIT,
    sessions.session_durations: sessions_sql.SESSION_DURATIONS,
    sessions.peak_concurrent_sessions: sessions_sql.PEAK_CONCURRENT_SESSIONS,
    sessions.daily_active_users: sessions_sql.DAILY_ACTIVE_USERS,
    sessions.errors_after_login: sessions_sql.ERRORS_AFTER_LOGIN,
    sessions.host_hops: sessions_sql.HOST_HOPS,
    sessions.user_switches: sessions_sql.USER_SWITCHES,
    sessions.refused_switches: sessions_sql.REFUSED_SWITCHES,
    sessions.switch_paths_to_root: sessions_sql.SWITCH_PATHS_TO_ROOT,
    sessions.linked_account_groups: sessions_sql.LINKED_ACCOUNT_GROUPS,
    errors.error_lines: errors_sql.ERROR_LINES,
    errors.error_messages: errors_sql.ERROR_MESSAGES,
    errors.host_messages: errors_sql.HOST_MESSAGES,
    errors.error_frequencies: errors_sql.ERROR_FREQUENCIES,
    errors.error_context: errors_sql.ERROR_CONTEXT,
    errors.process_error_rollup: errors_sql.PROCESS_ERROR_ROLLUP,
    errors.fleet_error_patterns: errors_sql.FLEET_ERROR_PATTERNS,
    errors.new_error_patterns: errors_sql.NEW_ERROR_PATTERNS,
    errors.co_occurring_errors: errors_sql.CO_OCCURRING_ERRORS,
    errors.error_spikes: errors_sql.ERROR_SPIKES,
    errors.error_bursts: errors_sql.ERROR_BURSTS,
    privacy.sorted_users: privacy_sql.SORTED_USERS,
    privacy.user_mapping: privacy_sql.USER_MAPPING,
    privacy.stable_pseudonyms: privacy_sql.STABLE_PSEUDONYMS,
    privacy.replace_first_user: privacy_sql.FIRST_USER_REPLACED,
    privacy.anonymize_tokens: privacy_sql.WHOLE_WORD_ANONYMIZED,
    privacy.anonymize_fleet_wide: privacy_sql.FLEET_WIDE_ANONYMIZED,
    privacy.anonymization_leak_audit: privacy_sql.LEAKED_NAMES,
    ratings.rating_file_validation: ratings_sql.RATING_FILE_VALIDATION,
    ratings.merge_ratings: ratings_sql.MERGED_RATINGS,
    ratings.rating_pairs: ratings_sql.RATING_PAIRS,
    ratings.predict_ratings: ratings_sql.PREDICTED_RATINGS,
    ratings.join_predictions: ratings_sql.JOINED_PREDICTIONS,
    ratings.mean_squared_error: ratings_sql.MEAN_SQUARED_ERROR,
    ratings.product_rating_summary: ratings_sql.PRODUCT_RATING_SUMMARY,
    ratings.ranking_quality: ratings_sql.RANKING_QUALITY,
    ratings.top_products_per_user: ratings_sql.TOP_PRODUCTS_PER_USER,
    ratings.co_rated_products: ratings_sql.CO_RATED_PRODUCTS,
    ratings.rating_bias_baseline: ratings_sql.RATING_BIAS_BASELINE,
    live.stream_host_counters: live_sql.HOST_COUNTERS,
    live.stream_top_errors: errors_sql.TOP_ERRORS,
    live.stream_error_windows: live_sql.ERROR_WINDOWS,
    live.stream_multi_host_users: live_sql.SECOND_HOST_ALERTS,
    live.stream_open_sessions: live_sql.OPEN_SESSIONS,
    live.stream_dedupe_lines: live_sql.UNIQUE_LINES,
    live.stream_anonymize_logs: privacy_sql.WHOLE_WORD_ANONYMIZED,
    live.stream_model_error: live_sql.DAILY_MODEL_ERROR,
}

REPORTS_WITH_LARGE_DATA_PATH = [
    sessions.host_pair_user_overlap,
    errors.co_occurring_errors,
    privacy.anonymize_tokens,
    privacy.anonymize_fleet_wide,
    privacy.anonymization_leak_audit,
    ratings.predict_ratings,
    ratings.product_rating_summary,
    ratings.co_rated_products,
    ratings.rating_bias_baseline,
    live.stream_anonymize_logs,
    live.stream_model_error,
]

EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_users": 1,
    "mean_squared_error": 1,
    "als_model_selection": 6,
    "als_warm_start": 10,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_matches_sql_on_sample_data(spark, report):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(report(spark, data_dir), SQL_BY_REPORT[report], data_dir)


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, report):
    assert_matches_sql(
        report(spark, awkward_dir), SQL_BY_REPORT[report], awkward_dir, min_rows=1
    )


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("report", REPORTS_WITH_LARGE_DATA_PATH)
def test_matches_sql_with_broadcast_disabled(spark, awkward_dir, report):
    assert_matches_sql(report(spark, awkward_dir), SQL_BY_REPORT[report], awkward_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_row_count_on_empty_tables(spark, empty_dir, name):
    assert len(REPORTS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
