"""Test uplift estimates against reference least squares, known synthetic effects and sampling theory."""

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from holdfast.features.encoding import Encoder
from holdfast.functions.sampling import user_uniform
from holdfast.runtime import materialize
from holdfast.uplift import queries
from holdfast.uplift.effects import publish_effects
from holdfast.uplift.forests import ForestSettings, forest_scores
from holdfast.uplift.refutation import refute
from holdfast.uplift.sql import DOUBLY_ROBUST_SCORES, SEGMENT_UPLIFT
from holdfast.uplift.study import study_users
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    index_by_user,
    run_sql,
    run_sql_to_pandas,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=15)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic users with a treatment effect of 0.3 on the free plan and 0 on the pro plan.

    Inactivity confounds the effect: long-inactive users are treated more and retained less often.
    """
    is_free_plan = user_uniform(1, "plan") < 0.5
    inactive = (F.col("inactivity_days") > 50).cast("int")
    treated = (user_uniform(1, "arm") < 0.25 + 0.5 * inactive).cast("int")
    retained = user_uniform(
        1, "outcome"
    ) < 0.6 - 0.4 * inactive + 0.3 * treated * is_free_plan.cast("int")
    users = (
        spark.range(12_000)
        .toDF("user_id")
        .withColumn("inactivity_days", user_uniform(1) * 100)
    )
    columns = {
        "region": F.lit("EU"),
        "plan_at_signup": F.when(is_free_plan, "free").otherwise("pro"),
        "acq_channel": F.lit(None).cast("string"),
        "campaign_exposures": treated,
        "is_churn": F.when(F.col("user_id") >= 100, 1 - retained.cast("int")),
    }
    return materialize(users.withColumns(columns))


def test_learner_recovers_true_effect_despite_confounding(planted, table):
    effects = index_by_user(
        publish_effects(planted, table, SMALL_FOREST_SETTINGS, ["inactivity_days"])
    )
    uplift_by_plan = effects.uplift.groupby(
        index_by_user(planted).plan_at_signup
    ).mean()
    assert uplift_by_plan.to_dict() == pytest.approx(
        {"free": 0.3, "pro": 0.0}, abs=0.04
    )
    assert effects.uplift.notna().sum() == 12_000
    assert effects.uplift_bucket.tolist() == brute_force.assign_quintile_buckets(
        effects.uplift
    )


def test_true_effect_passes_refutation_and_placebo_has_no_effect(planted):
    study_df = study_users(planted)
    results = refute(
        study_df, Encoder.fit(study_df, ["inactivity_days"]), SMALL_FOREST_SETTINGS
    ).toPandas()
    uplift = results.set_index("scenario").refitted_uplift
    assert results.passed.all()
    assert uplift[["original", "random_confounder"]].tolist() == pytest.approx(
        [0.15] * 2, abs=0.03
    )
    assert uplift["placebo_treatment"] == pytest.approx(0, abs=0.03)
    assert 0 < uplift["hidden_confounder"] != uplift["original"]


def test_forest_predictions_are_out_of_fold(planted):
    study_df = study_users(planted.where("user_id < 2000"))
    encoder = Encoder.fit(study_df, ["inactivity_days"])
    flipped_df = study_df.withColumns(
        {
            column: F.expr(f"if(fold = 0, 1 - {column}, {column})")
            for column in ("treatment", "retained")
        }
    )
    prediction_cols = ("user_id", "propensity", "retain_treated", "retain_control")
    before, after = (
        forest_scores(df, encoder, SMALL_FOREST_SETTINGS)
        .where("fold = 0")
        .select(*prediction_cols)
        for df in (study_df, flipped_df)
    )
    assert_same_rows(after, before.toArrow())


def test_uplift_on_large_input_is_independent_of_parallelism(
    planted, warehouse, monkeypatch
):
    replicated_df = planted.withColumn(
        "user_id", F.expr("explode(sequence(user_id * 3, user_id * 3 + 2))")
    )

    def estimate_effects(parallelism: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        df = materialize(replicated_df.repartition(parallelism))
        target = warehouse.table(f"on_{parallelism}")
        return publish_effects(
            df, target, ForestSettings(trees=3), ["inactivity_days"]
        ).toArrow()

    assert_same_rows(estimate_effects(2), estimate_effects(4))


def test_fold_with_single_treatment_arm_raises_clear_error(planted, table):
    imbalanced_df = planted.where("user_id % 2 = 0 OR campaign_exposures = 0")
    with pytest.raises(
        ValueError, match="every fold needs treated and untreated users"
    ):
        publish_effects(
            imbalanced_df, table, SMALL_FOREST_SETTINGS, ["inactivity_days"]
        )


def test_forests_predict_held_out_treatment_and_retention(spark, medium_dir):
    users = index_by_user(queries.uplift_nuisance_models(spark, medium_dir))
    predicted_retention = users.retain_treated.where(
        users.treatment == 1, users.retain_control
    )
    assert (
        users.notna().all(axis=None) and users.propensity.between(0, 1, "neither").all()
    )
    assert users.propensity.mean() == pytest.approx(users.treatment.mean(), abs=0.04)
    assert (
        (users.propensity - users.treatment) ** 2
    ).mean() < 0.9 * users.treatment.var()
    assert (
        (predicted_retention - users.retained) ** 2
    ).mean() < 0.8 * users.retained.var()
    stratified_estimate = run_sql_to_pandas(
        medium_dir, DOUBLY_ROBUST_SCORES
    ).dr_score.mean()
    assert users.dr_score.mean() == pytest.approx(stratified_estimate, abs=0.04)


def test_linear_uplift_matches_least_squares(spark, data_dir):
    effects = brute_force.fit_linear_uplift(data_dir)
    expected = run_sql(
        data_dir, "SELECT user_id, uplift, uplift_bucket FROM fit", fit=effects
    )
    assert_same_rows(queries.linear_uplift(spark, data_dir), expected, atol=1e-7)


def test_gain_curve_counts_are_cumulative_by_decile(spark, data_dir):
    gain_curve_sql = """
        SELECT decile::INT AS decile, count(*) AS users, count(*) FILTER (treatment = 1) AS treated,
            count(*) FILTER (treatment = 0) AS control,
            count(*) FILTER (treatment = 1 AND retained = 1) AS treated_retained,
            count(*) FILTER (treatment = 0 AND retained = 1) AS control_retained,
            treated_retained - control_retained * treated / nullif(control, 0) AS gain
        FROM (SELECT *, row_number() OVER (ORDER BY uplift DESC, user_id) AS place FROM fit)
        JOIN range(1, 11) tenths(decile) ON place <= ceil(decile * (SELECT count(*) FROM fit) / 10)
        GROUP BY decile
    """
    expected = run_sql(
        data_dir, gain_curve_sql, fit=brute_force.fit_linear_uplift(data_dir)
    )
    assert_same_rows(queries.uplift_gain_curve(spark, data_dir), expected)


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, medium_dir
):
    intervals = queries.uplift_bootstrap_interval(spark, medium_dir).toArrow()
    assert_same_rows(queries.uplift_bootstrap_interval(spark, medium_dir), intervals)
    plan_uplift_sql = (
        f"SELECT * FROM ({SEGMENT_UPLIFT}) WHERE dimension = 'plan_at_signup'"
    )
    expected = {
        row["segment"]: row for row in run_sql(medium_dir, plan_uplift_sql).to_pylist()
    }
    assert intervals.num_rows == len(expected)
    for plan, num_users, mean, low, high in (
        row.values() for row in intervals.to_pylist()
    ):
        assert num_users == expected[plan]["treated"] + expected[plan]["control"]
        assert low <= high and mean == pytest.approx(expected[plan]["avg_uplift"])
        if num_users >= 200:
            z_scores = [
                (bound - mean) / expected[plan]["std_error"] for bound in (low, high)
            ]
            assert z_scores == pytest.approx([-1.96, 1.96], abs=0.6)
