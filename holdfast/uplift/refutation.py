"""Refutation tests that refit the uplift estimator under modified assumptions."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.features.encoding import Encoder, Feature
from holdfast.functions.sampling import user_uniform
from holdfast.operators.frames import create_small_dataframe
from holdfast.runtime import map_concurrently
from holdfast.uplift.forests import ForestSettings, forest_scores
from holdfast.uplift.study import mean_effect

# A refit passes if its estimate is within this many standard errors of the expected value.
MAX_STD_ERRORS = 3.0
_REFUTATION_SCHEMA = (
    "scenario string, users bigint, original_uplift double, expected_uplift double,"
    " refitted_uplift double, std_error double, passed boolean"
)


def refute(
    df: DataFrame,
    encoder: Encoder,
    settings: ForestSettings = ForestSettings(),
    confounding_rate: float = 0.1,
) -> DataFrame:
    """Return the original mean uplift and the estimates from three refutation scenarios.

    - ``placebo_treatment`` assigns treatment at random; the effect should be zero.
    - ``random_confounder`` adds a random noise covariate; the effect should be unchanged.
    - ``hidden_confounder`` overwrites treatment and retention with an unobserved binary variable,
      each for users sampled independently at ``confounding_rate``; a robust effect keeps its sign.
    """

    def uniform(salt: str) -> Column:
        return user_uniform(settings.seed, salt)

    def confound(column: str) -> Column:
        latent = (uniform("hidden") < 0.5).cast("int")
        return F.when(uniform(f"sway {column}") < confounding_rate, latent).otherwise(
            F.col(column)
        )

    treatment_rate = df.agg(F.avg("treatment")).first()[0]
    placebo_df = df.withColumn(
        "treatment", (uniform("placebo") < treatment_rate).cast("int")
    )
    noisy_df = df.withColumn("noise", uniform("noise"))
    confounded_df = df.withColumns(
        {name: confound(name) for name in ("treatment", "retained")}
    )
    scenarios = {
        "original": (df, encoder),
        "placebo_treatment": (placebo_df, encoder),
        "random_confounder": (noisy_df, Encoder((*encoder.features, Feature("noise")))),
        "hidden_confounder": (confounded_df, encoder),
    }

    def refit(scenario: str) -> Row:
        scores_df = forest_scores(*scenarios[scenario], settings)
        return scores_df.agg(F.count("*").alias("users"), *mean_effect()).first()

    fits = dict(zip(scenarios, map_concurrently(df.sparkSession, refit, scenarios)))
    original_uplift = fits["original"].avg_uplift
    rows = [
        _evaluate_scenario(scenario, fit, original_uplift)
        for scenario, fit in fits.items()
    ]
    return create_small_dataframe(df.sparkSession, rows, _REFUTATION_SCHEMA)


def _evaluate_scenario(scenario: str, fit: Row, original_uplift: float) -> tuple:
    expected = 0.0 if scenario == "placebo_treatment" else original_uplift
    if scenario == "hidden_confounder":
        passed = fit.avg_uplift * original_uplift > 0
    else:
        passed = abs(fit.avg_uplift - expected) <= MAX_STD_ERRORS * fit.std_error
    return (
        scenario,
        fit.users,
        original_uplift,
        expected,
        fit.avg_uplift,
        fit.std_error,
        passed,
    )
