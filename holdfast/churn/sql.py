"""What scoring with the model in service returns, in DuckDB SQL. The tests compare the two."""

from holdfast.features.sql import CUSTOMER_SNAPSHOT, SNAPSHOT_BACKFILL
from holdfast.vocabulary import NUMERIC_FEATURES, SEGMENT_COLUMNS

# Whether the snapshot row in scope takes the ``below`` branch of ``node``.
LEFT_BRANCH_CONDITION = f"""
coalesce(
    CASE node.feature
        {" ".join(f"WHEN 'num__{name}' THEN {name}::DOUBLE" for name in NUMERIC_FEATURES)}
        {" ".join(f"WHEN 'cat__{name}_' || {name} THEN 1" for name in SEGMENT_COLUMNS)}
        ELSE 0
    END < node.split_at,
    node.missing = node.below
)
"""

TREE_NODES = """
SELECT tree_id, (generate_subscripts(nodes, 1) - 1)::INT AS place, unnest(nodes) AS node
FROM model_trees
"""


def build_scoring_sql(rows: str) -> str:
    """Snapshot rows with ``churn_proba``, found by walking every tree from its root."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT row_number() OVER () AS input, * FROM ({rows})),
    tree_nodes AS MATERIALIZED ({TREE_NODES}),
    walk AS (
        SELECT input, tree_id, 0 AS place FROM inputs, model_trees
        UNION ALL
        SELECT input, tree_id, if({LEFT_BRANCH_CONDITION}, node.below, node.above)
        FROM walk JOIN tree_nodes USING (tree_id, place) JOIN inputs USING (input)
        WHERE node.feature IS NOT NULL
    ), margins AS (
        SELECT input, sum(node.leaf_value) AS margin
        FROM walk JOIN tree_nodes USING (tree_id, place) GROUP BY input
    )
    SELECT inputs.* EXCLUDE (input), 1 / (1 + exp(-coalesce(margin, 0))) AS churn_proba
    FROM inputs LEFT JOIN margins USING (input)
    """


def build_bucket_edges_sql(scores: str) -> str:
    """The interpolated 0th, 20th ... 100th percentile of a relation's ``churn_proba``."""
    return f"""
    SELECT percent, sorted[spot // 100 + 1]
        + (sorted[(spot + 99) // 100 + 1] - sorted[spot // 100 + 1]) * (spot % 100 / 100) AS edge
    FROM (
        SELECT *, percent * (len(sorted) - 1) AS spot
        FROM (SELECT list_sort(list(churn_proba)) AS sorted FROM {scores}),
            unnest([0, 20, 40, 60, 80, 100]) percents("percent")
    ) WHERE sorted IS NOT NULL
    """


def build_risk_bucket_sql(score: str, population: str) -> str:
    """The name of a score's bucket under the quintile edges of a relation's ``churn_proba``."""
    return f"""
    ['Very Low', 'Low', 'Medium', 'High', 'Very High'][1 + (
        SELECT count(*) FROM ({build_bucket_edges_sql(population)})
        WHERE percent BETWEEN 20 AND 80 AND edge < {score})]
    """


def build_risk_scores_sql(rows: str) -> str:
    """Snapshot rows with ``churn_proba`` and ``risk_bucket``."""
    return f"""
    WITH scores AS MATERIALIZED ({build_scoring_sql(rows)})
    SELECT *, {build_risk_bucket_sql("own.churn_proba", "scores")} AS risk_bucket FROM scores own
    """


def _build_curve_sql(groups: str) -> str:
    """Per dimension, segment and distinct score, the labelled users at and above it."""
    return f"""
    SELECT dimension, segment, churn_proba,
        count(*) FILTER (is_churn = 1) AS churners, count(*) FILTER (is_churn = 0) AS stayers,
        (sum(churners) OVER downwards)::BIGINT AS hits,
        (sum(stayers) OVER downwards)::BIGINT AS false_alarms
    FROM (SELECT {groups}, churn_proba, is_churn FROM ({LABELLED_SCORES}))
    GROUP BY dimension, segment, churn_proba
    WINDOW downwards AS (PARTITION BY dimension, segment ORDER BY churn_proba DESC)
    """


CUSTOMER_RISK = build_risk_scores_sql(CUSTOMER_SNAPSHOT)

NIGHTLY_SCORE = f"SELECT user_id, churn_proba, risk_bucket FROM ({CUSTOMER_RISK})"

RISK_BUCKET_EDGES = f"""
WITH scores AS MATERIALIZED ({build_scoring_sql(CUSTOMER_SNAPSHOT)})
SELECT *, (SELECT count(*) FROM scores WHERE churn_proba <= edge) AS users_at_or_below
FROM ({build_bucket_edges_sql("scores")})
"""

RISK_MIGRATION = f"""
WITH scores AS MATERIALIZED (
    {build_scoring_sql(f"SELECT * FROM ({SNAPSHOT_BACKFILL}) WHERE snapshot_date >= '2024-05-30'")}
), earlier AS (SELECT * FROM scores WHERE snapshot_date = '2024-05-30'),
moves AS (
    SELECT was.churn_proba AS risk_before, now.churn_proba AS risk_after,
        if(was.user_id IS NULL, 'New', {build_risk_bucket_sql("was.churn_proba", "earlier")}) AS from_bucket,
        {build_risk_bucket_sql("now.churn_proba", "earlier")} AS to_bucket
    FROM scores now LEFT JOIN earlier was USING (user_id) WHERE now.snapshot_date = '2024-06-29'
)
SELECT from_bucket, to_bucket, count(*) AS customers,
    avg(risk_before) AS avg_risk_before, avg(risk_after) AS avg_risk_after
FROM moves GROUP BY ALL
"""

LABELLED_SCORES = f"""
SELECT * FROM ({build_scoring_sql(CUSTOMER_SNAPSHOT)}) JOIN raw_labels USING (user_id) WHERE is_churn IN (0, 1)
"""

_OVERALL_CURVE = _build_curve_sql("'all' AS dimension, 'all' AS segment")
_SEGMENT_CURVES = _build_curve_sql(
    f"unnest({list(SEGMENT_COLUMNS)}) AS dimension,"
    f" unnest([{', '.join(SEGMENT_COLUMNS)}]) AS segment"
)
_RANKING_METRICS = """
    sum(stayers * (hits - churners / 2)) / nullif(sum(churners) * sum(stayers), 0) AS roc_auc,
    sum(churners * hits / (hits + false_alarms)) / nullif(sum(churners), 0) AS average_precision,
    coalesce(2 * sum(churners) FILTER (churn_proba >= 0.5)
        / (sum(churners) + sum(churners + stayers) FILTER (churn_proba >= 0.5)), 0) AS f1
"""

DEPLOYED_MODEL_METRICS = f"""
SELECT coalesce(sum(churners + stayers), 0)::BIGINT AS users, {_RANKING_METRICS},
    coalesce(sum(stayers) FILTER (churn_proba < 0.5), 0)::BIGINT AS true_negatives,
    coalesce(sum(stayers) FILTER (churn_proba >= 0.5), 0)::BIGINT AS false_positives,
    coalesce(sum(churners) FILTER (churn_proba < 0.5), 0)::BIGINT AS false_negatives,
    coalesce(sum(churners) FILTER (churn_proba >= 0.5), 0)::BIGINT AS true_positives
FROM ({_OVERALL_CURVE})
"""

METRICS_BY_SEGMENT = f"""
SELECT dimension, segment, sum(churners + stayers)::BIGINT AS users,
    sum(churners)::BIGINT AS churners, {_RANKING_METRICS}
FROM ({_SEGMENT_CURVES}) GROUP BY dimension, segment
"""

CONFUSION_MATRIX = f"""
SELECT is_churn, count(*) FILTER (churn_proba < 0.5) AS predicted_to_stay,
    count(*) FILTER (churn_proba >= 0.5) AS predicted_to_churn
FROM (VALUES (0), (1)) classes(is_churn) LEFT JOIN ({LABELLED_SCORES}) USING (is_churn) GROUP BY ALL
"""

THRESHOLD_CURVE = f"""
SELECT row_number() OVER (ORDER BY churn_proba DESC) AS score_rank, churn_proba AS threshold,
    hits AS true_positives, false_alarms AS false_positives,
    hits / (hits + false_alarms) AS precision, hits / nullif(max(hits) OVER (), 0) AS recall,
    false_alarms / nullif(max(false_alarms) OVER (), 0) AS false_positive_rate
FROM ({_OVERALL_CURVE})
"""

CALIBRATION_TABLE = f"""
SELECT least(floor(10 * churn_proba), 9)::INT AS band, count(*) AS users,
    sum(is_churn)::BIGINT AS churners, avg(churn_proba) AS mean_proba, avg(is_churn) AS churn_rate,
    avg((churn_proba - is_churn) ** 2) AS brier,
    -avg(ln(if(is_churn = 1, limited, 1 - limited))) AS log_loss
FROM (SELECT *, least(greatest(churn_proba, 1e-15), 1 - 1e-15) AS limited FROM ({LABELLED_SCORES}))
GROUP BY band
"""
