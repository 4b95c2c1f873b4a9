"""Domain constants shared by all jobs: category values, feature names and default settings."""

from datetime import date, timedelta

# Values that the source systems are expected to send.
EVENT_TYPES = (
    "view",
    "search",
    "add_to_cart",
    "checkout",
    "subscription_renewal",
    "support_ticket",
)
CHANNELS = ("web", "mobile_app", "email", "paid_ads", "sales_rep", "support")
PROMO_TYPES = ("discount", "email_reengage", "push")
FUNNEL_STAGES = EVENT_TYPES[:4]

# Count columns for each of EVENT_TYPES, in the daily facts and in the snapshot.
DAILY_COUNTS = (
    "views",
    "searches",
    "add_to_cart",
    "checkouts",
    "renewals",
    "support_tickets",
)
RECENT_COUNTS = ("v30", "s30", "atc30", "co30", "ren30", "sup30")

# Model inputs, in snapshot column order.
SEGMENT_COLUMNS = ("region", "plan_at_signup", "acq_channel")
NUMERIC_FEATURES = (
    *RECENT_COUNTS,
    "eng30",
    "rev90",
    "days_since_order",
    "tenure_days",
    "inactivity_days",
    "campaign_exposures",
    "discount_hits",
)
MODEL_COLUMNS = (*SEGMENT_COLUMNS, *NUMERIC_FEATURES)
# Exposure defines the treatment, so exclude it from the uplift models to avoid leakage.
NUMERIC_COVARIATES = tuple(
    name for name in NUMERIC_FEATURES if name != "campaign_exposures"
)

# Quintile bucket labels, in ascending order.
BUCKETS = ("Very Low", "Low", "Medium", "High", "Very High")
HIGH_RISK_BUCKETS = ("High", "Very High")

# Lookback windows for the activity and revenue features, in days before the snapshot date.
ACTIVITY_LOOKBACK_DAYS = 30
REVENUE_LOOKBACK_DAYS = 90

# Churn rule: inactivity threshold, exempt plan and default inactivity for users with no events.
CHURN_INACTIVITY_DAYS = 45
CHURN_EXEMPT_PLAN = "enterprise"
DEFAULT_INACTIVITY_DAYS = 180

# Session inactivity timeout, and order attribution windows for promotions and touchpoints.
SESSION_GAP = timedelta(minutes=30)
PROMOTION_WINDOW = timedelta(days=7)
ATTRIBUTION_WINDOW = timedelta(days=30)

# Defaults for the predefined queries; the underlying jobs take these as arguments.
SNAPSHOT_DATE = date(2024, 6, 29)
DELIVERY_DATE = date(2024, 7, 4)
FIRST_INCREMENTAL_LOAD = date(2024, 6, 28)
HISTORY_DATES = (date(2024, 3, 31), date(2024, 4, 30), date(2024, 5, 30), SNAPSHOT_DATE)
FORWARD_DATES = (date(2024, 3, 31), date(2024, 5, 15))
HAZARD_WEEKS = (date(2024, 2, 10), date(2024, 6, 22))
HAZARD_TEST_START_DATE = date(2024, 6, 1)
SEED = 42
