"""Every job by name, with the columns that identify its rows."""

from __future__ import annotations

from payrisk.jobs import explore, models, sampling, streams, warehouse

JOBS = {
    "ingest_payments": warehouse.ingest_payments,
    "ingest_clients": warehouse.ingest_clients,
    "dim_clients": warehouse.dim_clients,
    "dim_payments": warehouse.dim_payments,
    "dim_payments_w_clients": warehouse.dim_payments_w_clients,
    "fct_payments": warehouse.fct_payments,
    "fct_payments_as_written": warehouse.fct_payments_as_written,
    "client_totals": warehouse.client_totals,
    "fct_clients_risks": warehouse.fct_clients_risks,
    "fct_clients_risks_approx": warehouse.fct_clients_risks_approx,
    "build_star_schema": warehouse.build_star_schema,
    "refresh_warehouse": warehouse.refresh_warehouse,
    "analysis_table": warehouse.analysis_table,
    "read_analysis_table": warehouse.read_analysis_table,
    "client_risk_profiles": warehouse.client_risk_profiles,
    "risk_tiers_fixed_edges": warehouse.risk_tiers_fixed_edges,
    "validate_payments": explore.validate_payments,
    "validate_clients": explore.validate_clients,
    "column_profile": explore.column_profile,
    "payment_client_coverage": explore.payment_client_coverage,
    "duplicate_counts": explore.duplicate_counts,
    "duplicate_clients": explore.duplicate_clients,
    "payments_of_duplicate_clients": explore.payments_of_duplicate_clients,
    "payment_date_range": explore.payment_date_range,
    "describe_age_clients": explore.describe_age_clients,
    "describe_age_transactions": explore.describe_age_transactions,
    "default_overview": explore.default_overview,
    "entity_type_counts": explore.entity_type_counts,
    "risk_level_counts": explore.risk_level_counts,
    "history_means_by_code": explore.history_means_by_code,
    "type_by_code_crosstab": explore.type_by_code_crosstab,
    "clients_per_type": explore.clients_per_type,
    "avg_default_by_type": explore.avg_default_by_type,
    "defaults_per_client_by_type": explore.defaults_per_client_by_type,
    "default_rate_by_age": explore.default_rate_by_age,
    "default_rate_by_type_age": explore.default_rate_by_type_age,
    "default_rate_pivot": explore.default_rate_pivot,
    "monthly_defaults_by_type": explore.monthly_defaults_by_type,
    "top_default_ages": explore.top_default_ages,
    "median_defaulted_by_type": explore.median_defaulted_by_type,
    "client_month_defaults": explore.client_month_defaults,
    "client_history_rollup": explore.client_history_rollup,
    "contract_default_rates": explore.contract_default_rates,
    "chi_square_type_code": explore.chi_square_type_code,
    "t_test_age": explore.t_test_age,
    "attribute_correlation": explore.attribute_correlation,
    "transaction_correlation": explore.transaction_correlation,
    "age_box_summary": explore.age_box_summary,
    "history_box_summary": explore.history_box_summary,
    "age_histogram": explore.age_histogram,
    "default_time_histogram": explore.default_time_histogram,
    "log_score_histogram": explore.log_score_histogram,
    "age_density_curve": explore.age_density_curve,
    "default_time_density": explore.default_time_density,
    "attribute_features": explore.attribute_features,
    "transaction_features": explore.transaction_features,
    "zscore_scaled_features": explore.zscore_scaled_features,
    "classification_metrics": explore.classification_metrics,
    "average_precision": explore.average_precision,
    "random_split": sampling.random_split,
    "stratified_split": sampling.stratified_split,
    "stratified_folds": sampling.stratified_folds,
    "undersample_majority": sampling.undersample_majority,
    "undersample_majority_approx": sampling.undersample_majority_approx,
    "oversample_minority": sampling.oversample_minority,
    "random_forest": models.random_forest,
    "boosted_trees": models.boosted_trees,
    "logistic_regression": models.logistic_regression,
    "feature_importance": models.feature_importance,
    "stacking_classifier": models.stacking_classifier,
    "knn_classifier": models.knn_classifier,
    "predict_defaults": models.predict_defaults,
    "grid_search_knn": models.grid_search_knn,
    "grid_search_forest": models.grid_search_forest,
    "grid_search_boosting": models.grid_search_boosting,
    "random_search_forest": models.random_search_forest,
    "random_search_boosting": models.random_search_boosting,
    "attribute_model_comparison": models.attribute_model_comparison,
    "transaction_model_comparison": models.transaction_model_comparison,
    "smote_oversample": models.smote_oversample,
    "stream_payment_ingest": streams.stream_payment_ingest,
    "stream_delivery_upsert": streams.stream_delivery_upsert,
    "stream_client_totals": streams.stream_client_totals,
    "risky_client_alerts": streams.risky_client_alerts,
    "stream_monthly_defaults_by_type": streams.stream_monthly_defaults_by_type,
    "walk_forward_test": models.walk_forward_test,
    "feature_drift": models.feature_drift,
    "warning_threshold": models.warning_threshold,
    "score_new_clients": models.score_new_clients,
}

KEYS = {
    "ingest_payments": ["transaction_id"],
    "ingest_clients": ["client_id"],
    "dim_clients": ["client_id"],
    "dim_payments": ["transaction_id"],
    "dim_payments_w_clients": ["transaction_id"],
    "fct_payments": ["transaction_id"],
    "fct_payments_as_written": ["transaction_id"],
    "client_totals": ["client_id"],
    "fct_clients_risks": ["client_id"],
    "fct_clients_risks_approx": ["client_id"],
    "build_star_schema": ["relation"],
    "refresh_warehouse": ["relation"],
    "analysis_table": ["transaction_id"],
    "read_analysis_table": ["transaction_id"],
    "client_risk_profiles": ["client_id"],
    "risk_tiers_fixed_edges": ["client_id"],
    "validate_payments": ["transaction_id"],
    "validate_clients": ["source_line"],
    "column_profile": ["table_name", "column_name"],
    "payment_client_coverage": [],
    "duplicate_counts": ["check_name"],
    "duplicate_clients": ["source_line"],
    "payments_of_duplicate_clients": ["transaction_id"],
    "payment_date_range": [],
    "describe_age_clients": [],
    "describe_age_transactions": [],
    "default_overview": [],
    "entity_type_counts": ["entity_type"],
    "risk_level_counts": ["risk_level"],
    "history_means_by_code": ["payment_code"],
    "type_by_code_crosstab": ["entity_type", "payment_code"],
    "clients_per_type": ["entity_type"],
    "avg_default_by_type": ["entity_type"],
    "defaults_per_client_by_type": ["entity_type"],
    "default_rate_by_age": ["entity_age"],
    "default_rate_by_type_age": ["entity_type", "entity_age"],
    "monthly_defaults_by_type": ["entity_type", "month"],
    "top_default_ages": ["rank"],
    "median_defaulted_by_type": ["entity_type"],
    "client_month_defaults": ["client_id", "month"],
    "contract_default_rates": ["contract_id"],
    "client_history_rollup": ["client_id"],
    "chi_square_type_code": [],
    "t_test_age": [],
    "attribute_correlation": ["column_a", "column_b"],
    "transaction_correlation": ["column_a", "column_b"],
    "age_box_summary": ["payment_code"],
    "history_box_summary": ["column_name", "payment_code"],
    "age_histogram": ["population", "bin"],
    "default_time_histogram": ["bin"],
    "log_score_histogram": ["bin"],
    "age_density_curve": ["population", "point"],
    "default_time_density": ["point"],
    "attribute_features": ["transaction_id"],
    "transaction_features": ["transaction_id"],
    "zscore_scaled_features": ["transaction_id"],
    "classification_metrics": [],
    "average_precision": [],
    "random_split": ["transaction_id"],
    "stratified_split": ["transaction_id"],
    "stratified_folds": ["transaction_id"],
    "undersample_majority": ["transaction_id"],
    "undersample_majority_approx": ["transaction_id"],
    "oversample_minority": ["transaction_id", "copy"],
    "random_forest": ["transaction_id"],
    "boosted_trees": ["transaction_id"],
    "logistic_regression": ["term"],
    "feature_importance": ["feature"],
    "stacking_classifier": ["transaction_id"],
    "knn_classifier": ["transaction_id"],
    "predict_defaults": ["transaction_id"],
    "grid_search_knn": ["n_neighbors", "weights", "metric"],
    "grid_search_forest": ["n_estimators", "max_depth", "max_features", "min_samples_split", "min_samples_leaf"],
    "grid_search_boosting": ["n_estimators", "learning_rate", "max_depth"],
    "random_search_forest": ["n_estimators", "max_depth", "max_features", "min_samples_split", "min_samples_leaf"],
    "random_search_boosting": ["n_estimators", "learning_rate", "max_depth"],
    "attribute_model_comparison": ["model"],
    "transaction_model_comparison": ["model"],
    "smote_oversample": [],
    "stream_payment_ingest": ["transaction_id"],
    "stream_delivery_upsert": ["transaction_id"],
    "stream_client_totals": ["client_id"],
    "risky_client_alerts": ["transaction_id"],
    "stream_monthly_defaults_by_type": ["entity_type", "month_start"],
    "walk_forward_test": ["month"],
    "feature_drift": ["feature"],
    "warning_threshold": ["threshold_percent"],
    "score_new_clients": ["client_id"],
}
