"""Names of the tables that the jobs publish in a warehouse."""

DIM_USERS = "dim_users"
FACT_USER_DAY = "fact_user_day"
FACT_ORDERS_DAY = "fact_orders_day"
CUSTOMER_SNAPSHOT = "customer_snapshot"
FEATURES_TRAINING = "features_training"

CHURN_MODEL = "churn_model"
CHAMPION_MODEL = "champion_model"
CHALLENGER_MODEL = "challenger_model"
PROMOTION = "promotion"
HOLDOUT_METRICS = "holdout_metrics"
PREDICTIONS = "predictions"

TOP_DRIVERS = "top_drivers"
GLOBAL_IMPORTANCE = "global_importance"
SHAP_GLOBAL = "shap_global"
SHAP_TOP_FEATURES = "shap_top_features"
UPLIFT_EFFECTS = "uplift_effects"
DASHBOARD_KPIS = "dashboard_kpis"

CURRENT_USERS = "current_users"
DELIVERED_FILES = "delivered_files"
LATEST_DELIVERIES = "latest_deliveries"
REJECTED_RECORDS = "rejected_records"
QUARANTINED_USERS = "set_aside_users"
