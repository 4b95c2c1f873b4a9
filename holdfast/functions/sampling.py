"""Hash-based sampling per user, deterministic across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_hash(seed: int, *salts: str | Column) -> Column:
    """Return a 64-bit hash of ``user_id``. It is collision-free, so it orders users without ties."""
    return F.xxhash64(F.lit(seed), *map(F.lit, salts), F.col("user_id").cast("long"))


def user_uniform(seed: int, *salts: str | Column) -> Column:
    """Return a uniform value in [0, 1), independent across users and salts."""
    return F.shiftrightunsigned(user_hash(seed, *salts), 11) / float(1 << 53)
