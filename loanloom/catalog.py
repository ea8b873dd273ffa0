"""Registry of reports and streams that can be run by name."""

from loanloom.branch_files import column_types, conforming, records
from loanloom.customers import history, linking, profiles, segments
from loanloom.features import behaviour, coverage, distributions, labels, point_in_time
from loanloom.models import default_risk, early_warning, scorecard
from loanloom.plans import quarantine, rehearsals, variants
from loanloom.portfolio import borrowers, loan_histories, panel, stages
from loanloom.quality import cleaning, deliveries, duplicates, tables
from loanloom.streaming import features, ingest, monitors

# Reports on the medallion layers. They read a built mart or derive the layers from a deliveries folder.
LAYER_REPORTS = (
    variants.silver_loans_decimal,
    tables.table_shape,
    tables.row_count_audit,
    tables.null_profile,
    tables.numeric_summary,
    tables.numeric_outliers,
    tables.approx_customer_counts,
    tables.approx_amount_quantiles,
    cleaning.cleaning_loss,
    cleaning.customer_id_merges,
    duplicates.duplicate_key_count,
    duplicates.duplicate_key_profile,
    duplicates.conflicting_duplicates,
    labels.label_counts,
    labels.class_balance,
    labels.label_vs_arrears,
    coverage.feature_coverage,
    coverage.unmatched_labels,
    distributions.label_rate_by_category,
    distributions.label_rate_by_decile,
    distributions.feature_correlations,
    distributions.feature_drift,
    distributions.information_value,
    labels.arrears_labels,
    point_in_time.point_in_time_features,
    behaviour.borrower_behaviour_features,
    panel.loan_month_panel,
    loan_histories.loan_panel_gaps,
    loan_histories.loan_ledger_breaks,
    loan_histories.arrears_spells,
    loan_histories.loan_year_summary,
    stages.arrears_by_stage,
    stages.vintage_curves,
    stages.roll_rates,
    stages.arrears_forecast,
    borrowers.borrower_monthly_view,
    borrowers.top_overdue_customers,
    borrowers.arrears_by_segment,
    profiles.customer_profile_merge,
    history.attribute_history,
    linking.linked_customers,
    segments.clickstream_segments,
    default_risk.default_risk_scores,
    default_risk.default_score_reasons,
    default_risk.default_model_backtest,
    scorecard.default_scorecard_fit,
    early_warning.next_month_arrears_scores,
)

# Reports on data that the mart doesn't retain. They require a deliveries folder.
DELIVERY_REPORTS = (
    deliveries.parse_snapshot_dates,
    deliveries.snapshot_calendar,
    deliveries.late_arrival_profile,
    deliveries.approx_hot_customers,
    cleaning.clean_text,
    cleaning.parse_numbers,
    labels.conflicting_labels,
    quarantine.rejected_rows,
    variants.silver_standalone,
    rehearsals.snapshot_rerun,
    rehearsals.late_rows_refresh,
    rehearsals.snapshot_rollback,
    records.csv_records,
    column_types.csv_column_types,
    conforming.conform_headers,
    conforming.clean_any_schema,
)

REPORTS = {report.__name__: report for report in (*LAYER_REPORTS, *DELIVERY_REPORTS)}

# Each callable takes (streams, mart, months).
STREAMS = {
    "bronze": ingest.start_bronze_ingest,
    "silver_loans": ingest.start_silver_loans,
    "silver_clickstream": features.start_silver_features,
    "feature_store": features.start_feature_store,
    "feed_health": lambda streams, mart, _months: monitors.start_feed_health(
        streams, mart
    ),
    "arrears_watchlist": monitors.start_arrears_watchlist,
}
