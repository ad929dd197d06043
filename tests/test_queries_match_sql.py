"""Compare each query's result with its equivalent DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake.queries import (
    analysis,
    analysis_sql,
    cleaning,
    cleaning_sql,
    extraction,
    extraction_sql,
    loading,
    loading_sql,
    merging,
    merging_sql,
    reporting,
    reporting_sql,
    streams,
)
from tests.helpers import LARGE_SCALE_CONF, assert_matches_sql, configured

SQL_BY_QUERY = {
    loading.initial_load: loading_sql.INITIAL_LOAD,
    loading.load_new_files: loading_sql.LOAD_NEW_FILES,
    loading.load_in_stages: loading_sql.LOAD_NEW_FILES,
    loading.load_with_journal: loading_sql.LOAD_JOURNAL,
    loading.resume_stopped_load: loading_sql.RESUME_STOPPED_LOAD,
    loading.startup_to_reports: loading_sql.STARTUP_TO_REPORTS,
    loading.load_extracted_orders: loading_sql.LOAD_EXTRACTED_ORDERS,
    loading.land_daily_uploads: loading_sql.LAND_DAILY_UPLOADS,
    loading.load_landed_uploads: loading_sql.LOAD_LANDED_UPLOADS,
    loading.scheduled_upload_load: loading_sql.SCHEDULED_UPLOAD_LOAD,
    extraction.extract_orders: extraction_sql.EXTRACT_ORDERS,
    extraction.bad_lines: extraction_sql.BAD_LINES,
    extraction.file_profile: extraction_sql.FILE_PROFILE,
    extraction.schema_drift: extraction_sql.SCHEMA_DRIFT,
    extraction.file_quality_summary: extraction_sql.FILE_QUALITY_SUMMARY,
    extraction.padding_repair_effect: extraction_sql.PADDING_REPAIR_EFFECT,
    extraction.resent_files: extraction_sql.RESENT_FILES,
    extraction.pending_files: extraction_sql.PENDING_FILES,
    extraction.ledger_audit: extraction_sql.LEDGER_AUDIT,
    extraction.reconcile_loaded_files: extraction_sql.RECONCILE_LOADED_FILES,
    extraction.load_run_totals: extraction_sql.LOAD_RUN_TOTALS,
    cleaning.clean_orders: cleaning_sql.CLEAN_ORDERS,
    cleaning.clean_ids: cleaning_sql.CLEAN_IDS,
    cleaning.clean_numbers: cleaning_sql.CLEAN_NUMBERS,
    cleaning.clean_dates: cleaning_sql.CLEAN_DATES,
    cleaning.rejected_orders: cleaning_sql.REJECTED_ORDERS,
    cleaning.column_quality_profile: cleaning_sql.COLUMN_QUALITY_PROFILE,
    cleaning.imputation_impact: cleaning_sql.IMPUTATION_IMPACT,
    merging.upsert_orders: merging_sql.UPSERT_ORDERS,
    merging.upsert_by_month: merging_sql.UPSERT_BY_MONTH,
    merging.refresh_customer_totals: merging_sql.REFRESH_CUSTOMER_TOTALS,
    merging.latest_per_order: merging_sql.LATEST_PER_ORDER,
    merging.upsert_audit: merging_sql.UPSERT_AUDIT,
    merging.order_version_history: merging_sql.ORDER_VERSION_HISTORY,
    merging.orders_as_of: merging_sql.ORDERS_AS_OF,
    merging.monthly_revenue_restatement: merging_sql.MONTHLY_REVENUE_RESTATEMENT,
    merging.cross_file_conflicts: merging_sql.CROSS_FILE_CONFLICTS,
    merging.late_order_profile: merging_sql.LATE_ORDER_PROFILE,
    merging.linked_customer_ids: merging_sql.LINKED_CUSTOMER_IDS,
    reporting.top_customers_by_revenue: reporting_sql.TOP_CUSTOMERS_BY_REVENUE,
    reporting.top_products_by_quantity: reporting_sql.TOP_PRODUCTS_BY_QUANTITY,
    reporting.top_products_by_revenue: reporting_sql.TOP_PRODUCTS_BY_REVENUE,
    reporting.top_customers_by_quantity: reporting_sql.TOP_CUSTOMERS_BY_QUANTITY,
    reporting.monthly_revenue: reporting_sql.MONTHLY_REVENUE,
    reporting.report_bundle: reporting_sql.REPORT_BUNDLE,
    reporting.dashboard_series: reporting_sql.DASHBOARD_SERIES,
    reporting.top_product_share: reporting_sql.TOP_PRODUCT_SHARE,
    reporting.monthly_top_rankings: reporting_sql.MONTHLY_TOP_RANKINGS,
    analysis.customer_totals: analysis_sql.CUSTOMER_TOTALS,
    analysis.customer_revenue_concentration: analysis_sql.CUSTOMER_REVENUE_CONCENTRATION,
    analysis.customer_rfm_scores: analysis_sql.CUSTOMER_RFM_SCORES,
    analysis.cohort_retention: analysis_sql.COHORT_RETENTION,
    analysis.product_totals: analysis_sql.PRODUCT_TOTALS,
    analysis.product_monthly_series: analysis_sql.PRODUCT_MONTHLY_SERIES,
    analysis.product_movers: analysis_sql.PRODUCT_MOVERS,
    analysis.products_bought_together: analysis_sql.PRODUCTS_BOUGHT_TOGETHER,
    analysis.monthly_revenue_growth: analysis_sql.MONTHLY_REVENUE_GROWTH,
    analysis.daily_revenue_alerts: analysis_sql.DAILY_REVENUE_ALERTS,
    analysis.duplicate_orders: analysis_sql.DUPLICATE_ORDERS,
    analysis.price_outliers: analysis_sql.PRICE_OUTLIERS,
    analysis.recover_zero_prices: analysis_sql.RECOVER_ZERO_PRICES,
    streams.stream_load_files: loading_sql.LOADED_ORDERS_WITH_SOURCE,
    streams.stream_clean_orders: cleaning_sql.KEPT_AND_REJECTED_ROWS,
    streams.stream_quality_counts: cleaning_sql.QUALITY_COUNTS,
    streams.stream_upsert_orders: merging_sql.UPSERT_ORDERS,
    streams.upsert_with_quarantine: loading_sql.STORED_AND_QUARANTINED_ROWS,
    streams.stream_monthly_revenue: merging_sql.MONTHLY_REVENUE_AFTER_UPSERT,
    streams.stream_top_rankings: merging_sql.RANKINGS_AFTER_UPSERT,
}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Compare each selected query with its SQL on one dataset and return the completed futures.

    Tables this small leave most cores idle, so queries run concurrently. The edge-case dataset
    uses the large-scale config, which salts every join and splits every group.
    """
    tables_dir = request.getfixturevalue(request.param)
    items = (item for item in request.session.items if item.module is request.module)
    selected_queries = dict.fromkeys(item.callspec.params["query"] for item in items)

    def compare(query):
        assert_matches_sql(query(spark, tables_dir), tables_dir, SQL_BY_QUERY[query])

    config = LARGE_SCALE_CONF if request.param == "odd_dir" else {}
    with configured(spark, config), ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
