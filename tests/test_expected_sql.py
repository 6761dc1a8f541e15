"""Every job with expected-result SQL equals that SQL (run by DuckDB) on two table sets."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, data_root

from skein.plans import catalogue, sensor, sms, streams, text, topics

CASES = [
    (catalogue.genres_per_publisher, catalogue.DISTINCT_GENRES_PER_PUBLISHER_SQL),
    (catalogue.games_by_publisher, catalogue.ROWS_PER_PUBLISHER_SQL),
    (catalogue.parse_games, catalogue.QUOTE_BLIND_GAMES_SQL),
    (catalogue.catalogue_line_report, catalogue.PARSED_LINES_PER_PUBLISHER_SQL),
    (catalogue.explode_fields, catalogue.QUOTE_BLIND_FIELDS_SQL),
    (catalogue.catalogue_line_reconciliation, catalogue.LINES_KEPT_PER_FILE_SQL),
    (topics.decode_records, topics.DECODED_RECORDS_SQL),
    (topics.consume_first_n, topics.FIRST_100_SMS_RECORDS_SQL),
    (topics.consume_for, topics.SMS_RECORDS_FIRST_HALF_OF_APRIL_SQL),
    (topics.list_topics, topics.VISIBLE_TOPICS_SQL),
    (topics.topic_end_offsets, topics.PARTITION_END_OFFSETS_SQL),
    (topics.topic_word_extraction, topics.SMS_TOPIC_WORDS_SQL),
    (topics.group_positions, topics.CURRENT_POSITIONS_SQL),
    (topics.consume_resume, topics.SMS_BATCH_RESUMED_BY_CATALOGUE_SYNC_SQL),
    (topics.reset_and_replay, topics.SMS_POSITIONS_BEFORE_AND_AFTER_REPLAY_SQL),
    (topics.group_lag, topics.POSITION_LAG_SQL),
    (topics.scalar_udf, topics.PARTITION_END_OFFSETS_BY_SQL_FUNCTION_SQL),
    (topics.next_record_per_position, topics.NEXT_RECORD_PER_POSITION_SQL),
    (topics.retry_duplicates, topics.RETRY_DUPLICATES_SQL),
    (streams.stream_collect, streams.SMS_TOPIC_DECODED_SQL),
    (streams.stream_start_position, streams.SMS_TOPIC_DECODED_SQL),
    (sensor.sensor_snapshot_roundtrip, sensor.PROBE_IDENTITY_SQL),
    (sensor.sensor_sql_view, sensor.PROBE_IDENTITY_SQL),
    (sensor.validate_required_fields, sensor.PROBE_ROWS_WITH_IDENTITY_SQL),
    (sensor.map_partitions, sensor.SMS_TOKENS_PER_LINE_SQL),
    (sensor.screen_sessions, sensor.SCREEN_SESSIONS_SQL),
    (sensor.traffic_anomalies, sensor.TRAFFIC_ANOMALIES_SQL),
    (catalogue.best_sellers_per_genre, catalogue.BEST_SELLERS_SQL),
    (catalogue.apply_catalogue_changes, catalogue.CATALOGUE_AFTER_CHANGES_SQL),
    (sms.parse_sms_records, sms.SMS_RECORDS_SQL),
    (sms.sms_device_context, sms.SMS_WITH_PHONE_STATE_SQL),
    (streams.stream_probe_hourly, streams.HOURLY_PROBES_SQL),
    (streams.stream_latest_by_key, streams.LATEST_PROBE_PER_KEY_SQL),
    (streams.stream_busy_senders, streams.BUSY_SENDERS_SQL),
    (streams.stream_silent_phones, streams.SILENT_PHONES_SQL),
    (catalogue.sales_subtotals, catalogue.SALES_SUBTOTALS_SQL),
    (sensor.wifi_encounters, sensor.WIFI_ENCOUNTERS_SQL),
    (sensor.sensor_incremental_load, sensor.LOADED_READINGS_SQL),
    (text.extract_words, text.SMS_TOKENS_WITHOUT_STOP_WORDS_SQL),
    (text.text_counters, text.SMS_WORD_COUNTERS_SQL),
    (text.tokenize, text.SMS_TOKENS_SQL),
    (text.word_frequencies, text.SMS_WORD_FREQUENCIES_SQL),
    (text.lowercase_lines, text.SMS_LOWER_LINES_SQL),
    (text.sms_initial_report, text.SMS_LINES_PER_INITIAL_SQL),
    (text.filter_prefix, text.SMS_HELLO_LINES_SQL),
    (text.filter_non_empty, text.SMS_NON_EMPTY_LINES_SQL),
    (text.distinct_lines, text.SMS_DISTINCT_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_expected_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)


def test_publisher_genre_report_order_equals_sql(spark):
    root = data_root("sf0.001")
    report = catalogue.games_by_publisher_genre(spark, root)
    assert_same_rows(report, catalogue.NAMED_GAMES_PER_PUBLISHER_GENRE_SQL, root, ordered=True)
