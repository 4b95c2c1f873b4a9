"""Sparse model inputs whose size per row does not grow with categorical cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import double_array_expr
from holdfast.operators.arrays import to_matrix


@dataclass(frozen=True)
class Design:
    """Design matrix layout: one-hot categorical ``levels``, then ``numbers`` as SQL expressions.

    One-hot vectors are never materialized: each row stores one level index per categorical column.
    """

    levels: Mapping[str, Sequence[str]]
    numbers: Sequence[str] = ()

    @classmethod
    def of_levels(cls, df: DataFrame, columns: Sequence[str]) -> "Design":
        """Build a design from the distinct non-null values of the categorical columns."""
        levels = {name: [] for name in columns}
        distinct_levels = (
            df.unpivot([], list(columns), "column", "level").dropna().distinct()
        )
        for name, level in sorted(distinct_levels.collect()):
            levels[name].append(level)
        return cls(levels)

    @property
    def level_counts(self) -> list[int]:
        return [len(levels) for levels in self.levels.values()]

    def inputs(self) -> Column:
        """Pack a row's categorical and numeric features into one struct."""
        categoricals = [F.col(name).cast("string") for name in self.levels]
        return F.struct(*categoricals, double_array_expr(self.numbers))

    def read(self, inputs: pa.StructArray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each categorical column's codes and a (columns, rows) matrix of numeric features.

        A null or unseen category gets the code after its column's last level. Numeric nulls become
        NaN.
        """
        *categoricals, numerics = inputs.flatten()
        codes = [
            pc.index_in(column, pa.array(levels, column.type))
            .fill_null(len(levels))
            .to_numpy()
            for column, levels in zip(categoricals, self.levels.values())
        ]
        return codes, np.ascontiguousarray(to_matrix(numerics, len(self.numbers)).T)
