"""Every job with an SQL statement of its result agrees with it on the small tables
and on the odd tables (nulls, repeated rows and keys)."""

import os

import pytest

from quarry.jobs import cells, climate, listening, relational, storage, text, weather
from tests.helpers import rows, sql_rows

CASES = [
    (weather.max_temperature_by_year, weather.YEARLY_MAXIMUM_SQL),
    (weather.reading_status_counts, weather.STATUS_COUNTS_SQL),
    (weather.quality_code_counts, weather.QUALITY_COUNTS_SQL),
    (weather.missing_percentage, weather.MISSING_SHARE_SQL),
    (weather.suspect_readings, weather.SUSPECT_READINGS_SQL),
    (weather.hottest_record_by_year, weather.HOTTEST_RECORD_SQL),
    (weather.max_daily_temperature, weather.DAILY_MAXIMUM_SQL),
    (weather.mean_max_daily_temperature, weather.MEAN_DAILY_MAXIMUM_SQL),
    (weather.temperature_distribution, weather.DISTRIBUTION_SQL),
    (weather.year_stats, weather.YEAR_STATS_SQL),
    (weather.max_temperature_across_sources, weather.ACROSS_SOURCES_SQL),
    (weather.monthly_climate, weather.CLIMATE_SQL),
    (weather.station_directory, weather.STATIONS_SQL),
    (weather.readings_with_station_name, weather.READINGS_WITH_STATION_SQL),
    (weather.max_by_station_name, weather.MAX_BY_STATION_NAME_SQL),
    (weather.station_max_report, weather.STATION_MAX_REPORT_SQL),
    (weather.hottest_reading_per_station_year, weather.HOTTEST_PER_STATION_YEAR_SQL),
    (weather.station_coverage, weather.STATION_COVERAGE_SQL),
    (weather.stations_with_readings, weather.STATIONS_WITH_READINGS_SQL),
    (weather.import_stations, weather.IMPORT_STATIONS_SQL),
    (weather.mean_temperature_by_station, weather.MEAN_BY_STATION_SQL),
    (weather.split_readings_by_validity, weather.SPLIT_BY_VALIDITY_SQL),
    (weather.yearly_summary_tables, weather.YEARLY_SUMMARY_SQL),
    (weather.partition_readings_by_station_year, weather.PARTITION_BY_STATION_YEAR_SQL),
    (weather.max_temperature_external_scripts, weather.YEARLY_MAXIMUM_SQL),
    (weather.clean_readings_for_sort, weather.CLEAN_READINGS_SQL),
    (weather.sequence_file_round_trip, weather.SEQUENCE_ROUND_TRIP_SQL),
    (weather.write_temperature_lookup_table, weather.CLEAN_READINGS_SQL),
    (weather.lookup_first_by_temperature, weather.LOOKUP_FIRST_SQL),
    (weather.lookup_all_by_temperature, weather.LOOKUP_ALL_SQL),
    (climate.monthly_temperature_anomalies, climate.ANOMALIES_SQL),
    (climate.monthly_temperature_percentiles, climate.PERCENTILES_SQL),
    (climate.station_reporting_gaps, climate.GAPS_SQL),
    (climate.observation_inventory, climate.INVENTORY_SQL),
    (climate.station_locations, climate.LOCATIONS_SQL),
    (climate.unparsable_value_counts, climate.UNPARSABLE_SQL),
    (climate.load_weather_readings, climate.LOAD_REPORT_SQL),
    (climate.longest_warm_spells, climate.WARM_SPELLS_SQL),
    (climate.station_temperature_trends, climate.TRENDS_SQL),
    (climate.precipitation_reports, climate.PRECIPITATION_SQL),
    (climate.readings_at_suspect_times, climate.SUSPECT_TIMES_SQL),
    (climate.suspect_reading_context, climate.SUSPECT_CONTEXT_SQL),
    (climate.nearest_stations, climate.NEAREST_STATIONS_SQL),
    (listening.listener_retention, listening.RETENTION_SQL),
    (listening.weekly_track_chart, listening.WEEKLY_CHART_SQL),
    (listening.daily_listens_external_programs, listening.DAILY_LISTENS_SQL),
    (listening.track_statistics, listening.TRACK_STATISTICS_SQL),
    (listening.unique_listeners, listening.UNIQUE_LISTENERS_SQL),
    (listening.track_totals, listening.TRACK_TOTALS_SQL),
    (listening.listen_reject_counts, listening.REJECT_COUNTS_SQL),
    (listening.top_k_tracks, listening.TOP_K_TRACKS_SQL),
    (listening.key_value_lines, listening.KEY_VALUE_SQL),
    (listening.listen_fields_min_arity, listening.MIN_ARITY_SQL),
    (cells.apply_cell_puts, cells.CURRENT_CELLS_SQL),
    (cells.get_rows, cells.GET_ROWS_SQL),
    (cells.station_info, cells.STATION_INFO_SQL),
    (cells.count_table_rows, cells.COUNT_ROWS_SQL),
    (relational.cogroup_customer_orders, relational.COGROUP_SQL),
    (relational.cogroup_inner_customer_orders, relational.COGROUP_INNER_SQL),
    (relational.cross_regions_nations, relational.CROSS_SQL),
    (relational.event_type_labels, relational.EVENT_LABELS_SQL),
    (relational.nations_by_region, relational.NATIONS_BY_REGION_SQL),
    (relational.part_global_stats, relational.PART_STATS_SQL),
    (relational.nation_names_by_length, relational.NAMES_BY_LENGTH_SQL),
    (relational.user_value_totals, relational.USER_TOTALS_SQL),
    (relational.log_counts_by_country, relational.LOG_COUNTS_SQL),
    (relational.max_price_by_customer, relational.MAX_PRICE_SQL),
    (relational.orders_sorted_limit, relational.ORDERS_SORTED_SQL),
    (relational.ragged_union, relational.RAGGED_UNION_SQL),
    (relational.deduplicate_log_records, relational.DEDUPLICATE_SQL),
    (relational.embedding_elements, relational.EMBEDDING_ELEMENTS_SQL),
    (relational.bucket_sample, relational.BUCKET_SAMPLE_SQL),
    (relational.max_widget_id, relational.MAX_WIDGET_SQL),
    (relational.project_to_schema, relational.PROJECT_SQL),
    (relational.log_time_parts, relational.LOG_TIME_PARTS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.line_frequency_histogram, text.LINE_HISTOGRAM_SQL),
    (text.utf8_profile, text.UTF8_PROFILE_SQL),
    (text.station_lines_by_regex, text.STATION_REGEX_SQL),
    (text.clean_station_names, text.CLEAN_NAMES_SQL),
    (storage.avro_round_trip, storage.WIDGETS_SQL),
    (storage.read_with_evolved_schema, storage.EVOLVED_SQL),
    (storage.write_bucketed_widgets, storage.WIDGETS_SQL),
    (storage.load_log_partitions, storage.LOG_ROWS_SQL),
    (storage.scan_log_partitions, storage.SCAN_PARTITIONS_SQL),
    (storage.cluster_logs_by_country, storage.CLUSTER_SQL),
    (storage.save_results_guarded, weather.YEARLY_MAXIMUM_SQL),
    (storage.cached_year_maxima, weather.YEARLY_MAXIMUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert rows(job(spark, root)) == sql_rows(root, sql)
