"""Column expressions for customer segmentation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.vocabulary import HIGH_RISK_BUCKETS, SEGMENT_COLUMNS


def is_high_risk() -> Column:
    return F.col("risk_bucket").isin(*HIGH_RISK_BUCKETS)


def explode_segments(with_total: bool = False) -> Column:
    """Explode each user into ``(dimension, segment)`` rows, optionally adding ``('all', null)``."""
    segments = {name: F.col(name) for name in SEGMENT_COLUMNS}
    if with_total:
        segments["all"] = F.lit(None).cast("string")
    pairs = [
        F.struct(F.lit(name).alias("dimension"), value.alias("segment"))
        for name, value in segments.items()
    ]
    return F.inline(F.array(*pairs))
