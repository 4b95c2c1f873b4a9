"""Encode snapshot columns as named numeric model features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import typed_literal, sql_double, sql_text, variance
from holdfast.operators.design import Design
from holdfast.operators.frames import (
    unpivot_numeric_columns,
    union_all,
    add_placeholder_rows,
)
from holdfast.operators.ranking import with_row_number
from holdfast.operators.skew import skew_safe_left_join
from holdfast.runtime import materialize
from holdfast.sources.schemas import SchemaError
from holdfast.sources.tables import Table
from holdfast.vocabulary import NUMERIC_FEATURES, SEGMENT_COLUMNS


@dataclass(frozen=True)
class Feature:
    """An indicator for ``column == level``, or a standardised numeric column if no level is set."""

    column: str
    level: str | None = None
    mean: float | None = 0.0
    deviation: float = 1.0

    @classmethod
    def from_name(cls, name: str) -> "Feature":
        """Parse ``num__COLUMN`` or ``cat__COLUMN_LEVEL`` into an unscaled feature."""
        if name.startswith("num__"):
            return cls(name.removeprefix("num__"))
        for column in SEGMENT_COLUMNS:
            if name.startswith(f"cat__{column}_"):
                return cls(column, name.removeprefix(f"cat__{column}_"))
        raise SchemaError(f"model feature {name!r} refers to no snapshot column")

    @property
    def is_indicator(self) -> bool:
        return self.level is not None

    @property
    def name(self) -> str:
        return (
            f"cat__{self.column}_{self.level}"
            if self.is_indicator
            else f"num__{self.column}"
        )

    @property
    def sql(self) -> str:
        """SQL for the feature as a double. Nulls propagate, except in indicators, which give 0."""
        if self.is_indicator:
            return f"double(`{self.column}` <=> {sql_text(self.level)})"
        return f"(double(`{self.column}`) - {sql_double(self.mean)}) / {sql_double(self.deviation)}"


@dataclass(frozen=True)
class Encoder:
    """Fitted features in position order: one-hot indicators by column, then numeric features.

    The encoder is part of the model and is sent to tasks along with the weights or trees. It
    stores each level once, so rows only need one index per categorical column.
    """

    features: tuple[Feature, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = SEGMENT_COLUMNS,
    ) -> "Encoder":
        return cls.of(_fit_feature_encoding(df, numeric, categorical))

    @classmethod
    def of(cls, features: DataFrame) -> "Encoder":
        """Build an encoder from a feature table in the format written by ``publish_features``."""
        rows = sorted(
            features.collect(), key=lambda row: (row.column_number, row.level)
        )
        return cls(
            tuple(
                Feature(row.column, row.level, row.mean, row.deviation) for row in rows
            )
        )

    @cached_property
    def indicators(self) -> dict[str, list[Feature]]:
        """One-hot indicator features, grouped by categorical column."""
        by_column = {}
        for feature in self.features:
            if feature.is_indicator:
                by_column.setdefault(feature.column, []).append(feature)
        return by_column

    @property
    def numbers(self) -> list[Feature]:
        return [feature for feature in self.features if not feature.is_indicator]

    @property
    def design(self) -> Design:
        """The sparse representation of ``indicators`` and ``numbers`` that tasks read."""
        levels = {
            name: [feature.level for feature in features]
            for name, features in self.indicators.items()
        }
        return Design(levels, [feature.sql for feature in self.numbers])


def publish_features(
    df: DataFrame,
    target: Table,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Fit an encoding and write one row per feature, regardless of categorical cardinality."""
    encoding_df = materialize(_fit_feature_encoding(df, numeric, categorical))
    numbered_df = with_row_number(encoding_df, ["column_number", "level"], "position")
    return target.replace(
        numbered_df.withColumn("position", F.expr("int(position - 1)"))
    ).read()


def encode_long(users: DataFrame, features: DataFrame) -> DataFrame:
    """Apply a stored encoding, giving one row per user and numeric feature or active indicator."""
    columns = features.selectExpr("column", "level IS NOT NULL").distinct().collect()
    struct_template = (
        "struct('{}' AS column, string({}) AS level, double({}) AS x, {} AS is_number)"
    )
    structs_sql = ", ".join(
        (
            struct_template.format(name, name, 1, False)
            if is_categorical
            else struct_template.format(name, "NULL", name, True)
        )
        for name, is_categorical in columns
    )
    name_sql = "if(level IS NULL, 'num__' || column, 'cat__' || column || '_' || level) AS feature"
    long_df = (
        users.selectExpr("user_id", f"inline(array({structs_sql}))")
        .filter("is_number OR level IS NOT NULL")
        .selectExpr("user_id", name_sql, "x")
    )
    return (
        skew_safe_left_join(
            long_df,
            features.selectExpr(name_sql, "position", "mean", "deviation"),
            "feature",
        )
        .filter("position IS NOT NULL")
        .selectExpr("user_id", "position", "feature", "(x - mean) / deviation AS value")
    )


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the mean of each column's non-null values, or None if it has none."""
    return dict(
        zip(columns, df.selectExpr(*[f"avg({name})" for name in columns]).first())
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and replace nulls with each column's fill value."""
    cast_df = df.withColumns({name: F.expr(f"double({name})") for name in fill_values})
    return cast_df.fillna(
        {name: value for name, value in fill_values.items() if value is not None}
    )


def fill_with_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with the column mean. All-null columns remain null."""
    return fill_nulls(df, compute_column_means(df, columns))


def _fit_feature_encoding(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Compute categorical levels and each numeric column's mean and population stddev (1 if 0)."""
    value = F.col("value")
    stddev = F.when(variance(value) > 0, F.stddev_pop(value)).otherwise(1.0)
    numeric_stats = (
        add_placeholder_rows(
            unpivot_numeric_columns(df, numeric), "feature string", zip(numeric)
        )
        .groupBy(F.col("feature").alias("column"))
        .agg(F.avg(value).alias("mean"), stddev.alias("deviation"))
    )
    levels = df.unpivot([], list(categorical), "column", "level").dropna().distinct()
    column_order = typed_literal([*categorical, *numeric], "array<string>")
    return union_all(
        [levels.selectExpr("*", "0D AS mean", "1D AS deviation"), numeric_stats]
    ).withColumn("column_number", F.array_position(column_order, F.col("column")))
