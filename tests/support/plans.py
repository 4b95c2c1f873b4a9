"""Looking at physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(frame: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as printed:
        frame.explain(mode)
    return printed.getvalue()


def assert_distributed(frame: DataFrame, *earlier_plans: str) -> None:
    """No join of all pairs, no row-at-a-time Python and no sort of everything in one task."""
    for plan in (get_physical_plan(frame), *earlier_plans):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), plan
        assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan), plan
