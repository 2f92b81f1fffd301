"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from roomledger.plans import analysis, analysis_sql, exports, reports, reports_sql, requests, requests_sql, streams, tables, tables_sql
from tests.helpers import assert_same_rows

CASES = [
    (reports.kpi_summary, reports_sql.KPI_SUMMARY),
    (reports.kpi_summary_checkin, reports_sql.KPI_SUMMARY_CHECKIN),
    (reports.kpi_summary_open_ended, reports_sql.KPI_SUMMARY_OPEN_ENDED),
    (reports.kpi_summary_from_only, reports_sql.KPI_SUMMARY_FROM_ONLY),
    (reports.kpi_summary_reversed, reports_sql.KPI_SUMMARY_REVERSED),
    (reports.kpi_summary_empty, reports_sql.KPI_SUMMARY_EMPTY),
    (reports.kpi_current_month, reports_sql.KPI_CURRENT_MONTH),
    (reports.kpi_previous_month, reports_sql.KPI_PREVIOUS_MONTH),
    (reports.monthly_kpis_this_year, reports_sql.MONTHLY_KPIS_THIS_YEAR),
    (reports.monthly_kpis_last_12, reports_sql.MONTHLY_KPIS_LAST_12),
    (reports.monthly_kpis_checkin, reports_sql.MONTHLY_KPIS_CHECKIN),
    (reports.monthly_kpis_full_history, reports_sql.MONTHLY_KPIS_FULL_HISTORY),
    (reports.metric_series, reports_sql.METRIC_SERIES),
    (reports.metric_series_last_12, reports_sql.METRIC_SERIES_LAST_12),
    (reports.metric_series_checkin, reports_sql.METRIC_SERIES_CHECKIN),
    (reports.period_aggregate, reports_sql.PERIOD_AGGREGATE),
    (reports.period_aggregate_last_12, reports_sql.PERIOD_AGGREGATE_LAST_12),
    (reports.series_with_total, reports_sql.SERIES_WITH_TOTAL),
    (reports.service_ranking, reports_sql.SERVICE_RANKING),
    (reports.service_ranking_page_2, reports_sql.SERVICE_RANKING_PAGE_2),
    (reports.service_ranking_past_end, reports_sql.SERVICE_RANKING_PAST_END),
    (reports.service_ranking_full, reports_sql.SERVICE_RANKING_FULL),
    (reports.service_ranking_by_month, reports_sql.SERVICE_RANKING_BY_MONTH),
    (reports.service_series, reports_sql.SERVICE_SERIES),
    (reports.service_series_uncategorised, reports_sql.SERVICE_SERIES_UNCATEGORISED),
    (reports.service_series_unknown, reports_sql.SERVICE_SERIES_UNKNOWN),
    (reports.service_series_all_categories, reports_sql.SERVICE_SERIES_ALL_CATEGORIES),
    (reports.service_series_with_total, reports_sql.SERVICE_SERIES_WITH_TOTAL),
    (exports.report_json_flatten, reports_sql.REPORT_JSON_FLATTEN),
    (tables.booking_facts, tables_sql.BOOKING_FACTS),
    (tables.conform_guest_dump, tables_sql.CONFORM_GUEST_DUMP),
    (tables.conform_rejects, tables_sql.CONFORM_REJECTS),
    (tables.service_lines_current, tables_sql.SERVICE_LINES_CURRENT),
    (requests.client_keys, tables_sql.CLIENT_KEYS),
    (reports.kpi_summary_with_dump, tables_sql.KPI_SUMMARY_WITH_DUMP),
    (requests.parse_limit_rules, tables_sql.PARSE_LIMIT_RULES),
    (reports.kpi_for_logged_requests, reports_sql.KPI_FOR_LOGGED_REQUESTS),
    (reports.service_links_by_month, reports_sql.SERVICE_LINKS_BY_MONTH),
    (requests.report_request_audit, reports_sql.REPORT_REQUEST_AUDIT),
    (requests.throttle_hits, requests_sql.THROTTLE_HITS),
    (requests.throttle_default_limits, requests_sql.THROTTLE_DEFAULT_LIMITS),
    (requests.throttle_daily_limit, requests_sql.THROTTLE_DAILY_LIMIT),
    (requests.throttle_rejections_by_client, requests_sql.THROTTLE_REJECTIONS_BY_CLIENT),
    (analysis.nightly_occupancy, analysis_sql.NIGHTLY_OCCUPANCY),
    (analysis.guest_return_cohorts, analysis_sql.GUEST_RETURN_COHORTS),
    (analysis.service_pairs, analysis_sql.SERVICE_PAIRS),
    (analysis.service_revenue_restated, analysis_sql.SERVICE_REVENUE_RESTATED),
    (analysis.date_range_check, analysis_sql.DATE_RANGE_CHECK),
    (analysis.guest_value_ranking, analysis_sql.GUEST_VALUE_RANKING),
    (analysis.service_rollup_changes, analysis_sql.SERVICE_ROLLUP_CHANGES),
    (analysis.requests_without_login, analysis_sql.REQUESTS_WITHOUT_LOGIN),
]

# Jobs that write many day partitions: checked on the small odd tables only.
STORE_CASES = [
    (tables.daily_service_rollup, tables_sql.DAILY_SERVICE_ROLLUP),
    (tables.daily_service_rollup_refresh, tables_sql.DAILY_SERVICE_ROLLUP),
    (streams.service_rollup_stream, tables_sql.DAILY_SERVICE_ROLLUP),
    (streams.throttle_stream, requests_sql.THROTTLE_STREAM),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES + STORE_CASES, ids=[c[0].__name__ for c in CASES + STORE_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
