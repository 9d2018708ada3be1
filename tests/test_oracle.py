"""Each query with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, data_dir
from keyfold.plans import accounts, activity, applog, behavior, identity, numbers, places, trips
from keyfold.streaming import jobs as streams

CASES = [
    (identity.id_mapping, identity.ID_MAPPING_SQL),
    (identity.multi_device_users, identity.MULTI_DEVICE_USERS_SQL),
    (identity.multi_device_detail, identity.MULTI_DEVICE_DETAIL_SQL),
    (identity.shared_devices, identity.SHARED_DEVICES_SQL),
    (identity.devices_per_user_histogram, identity.DEVICES_PER_USER_HISTOGRAM_SQL),
    (identity.new_devices_daily, identity.NEW_DEVICES_DAILY_SQL),
    (identity.id_mapping_daily_upsert, identity.ID_MAPPING_DAILY_UPSERT_SQL),
    (identity.id_mapping_compaction, identity.ID_MAPPING_COMPACTION_SQL),
    (identity.id_mapping_growth, identity.ID_MAPPING_GROWTH_SQL),
    (applog.app_log_rejects, applog.APP_LOG_REJECTS_SQL),
    (applog.app_log_daily_quality, applog.APP_LOG_DAILY_QUALITY_SQL),
    (behavior.behavior_rejects, behavior.BEHAVIOR_REJECTS_SQL),
    (behavior.behavior_store_mismatch, behavior.BEHAVIOR_STORE_MISMATCH_SQL),
    (behavior.behavior_store_hourly_visitors, behavior.BEHAVIOR_STORE_HOURLY_VISITORS_SQL),
    (behavior.behavior_city_brand_daily, behavior.BEHAVIOR_CITY_BRAND_DAILY_SQL),
    (behavior.behavior_hourly_quality, behavior.BEHAVIOR_HOURLY_QUALITY_SQL),
    (behavior.behavior_late_hours, behavior.BEHAVIOR_LATE_HOURS_SQL),
    (activity.app_sessions, activity.APP_SESSIONS_SQL),
    (activity.app_funnel_daily, activity.APP_FUNNEL_DAILY_SQL),
    (activity.member_attribute_history, activity.MEMBER_ATTRIBUTE_HISTORY_SQL),
    (accounts.similar_device_accounts, accounts.SIMILAR_DEVICE_ACCOUNTS_SQL),
    (accounts.device_aliases, accounts.DEVICE_ALIASES_SQL),
    (places.visits_near_place, places.VISITS_NEAR_PLACE_SQL),
    (activity.user_retention_daily, activity.USER_RETENTION_DAILY_SQL),
    (activity.member_profile, activity.MEMBER_PROFILE_SQL),
    (lambda *a: activity.visit_last_app_event(*a).drop("event"), activity.VISIT_LAST_EVENT_TIME_SQL),
    (numbers.plain_table_reload, numbers.PLAIN_TABLE_RELOAD_SQL),
    (numbers.table_to_csv, numbers.TABLE_TO_CSV_SQL),
    (numbers.partition_static_refresh, numbers.PARTITION_STATIC_REFRESH_SQL),
    (numbers.partition_row_counts, numbers.PARTITION_ROW_COUNTS_SQL),
    (trips.trip_commit_stats, trips.TRIP_COMMIT_STATS_SQL),
    (lambda *a: trips.trip_fares_by_commit(*a).drop("total_fare"), trips.TRIP_COUNTS_BY_COMMIT_SQL),
    (trips.trip_late_updates, trips.TRIP_LATE_UPDATES_SQL),
    (trips.trip_key_versions, trips.TRIP_KEY_VERSIONS_SQL),
    (trips.generate_trip_payload, trips.GENERATE_TRIP_PAYLOAD_SQL),
    (trips.generate_trip_updates, trips.GENERATE_TRIP_UPDATES_SQL),
]

STREAM_CASES = [
    (streams.stream_id_mapping, identity.ALL_DAYS_MAPPING_SQL),
    (streams.stream_multi_device_users, identity.ALL_DAYS_MULTI_DEVICE_USERS_SQL),
    (streams.stream_app_daily_active, applog.DAILY_ACTIVE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, scale, query, sql):
    source = data_dir(scale)
    assert_same_rows(query(spark, source), source, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
def test_stream_matches_reference_sql(spark, scale, query, sql):
    source = data_dir(scale)
    assert_same_rows(query(spark, source), source, sql)
