"""Mix sources to target weights using pivotal sampling (Deville and Tillé, Biometrika 1998).

Every document in a source has the same fractional expected copy count. Rounding each independently
would add random error to the source's total. Instead, documents pool their fractional word
allocations in pairs, and one is rounded up or down with probabilities that preserve both expected
values. The other carries the remainder to the next pair. Each bounded-size leaf passes one document
up a reduction tree, so a source of any size is spread across tasks and its total is preserved.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import (
    typed_literal,
    double_array_literal,
    value_or_null,
    sum_or_zero,
)
from holdfast.llm.batches import Columns, rows_to_columns, map_groups, iter_rows
from holdfast.llm.documents import make_unique_column_name, sanitize_text
from holdfast.llm.storage import Store, write_scratch_table, working_tables
from holdfast.operators.arrays import Batches
from holdfast.operators.frames import union_all
from holdfast.operators.ordered import with_preceding_aggregates
from holdfast.operators.skew import skew_safe_left_join, repeat_rows
from holdfast.vocabulary import SEED

Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 512

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_UNIT_TYPE = (
    "struct<doc_id: long, source: string, size: long, source_size: long, target: double,"
    " repeats: long, whole: long>"
)
_CANDIDATE_SCHEMA = f"unit {_SAMPLING_UNIT_TYPE}, origin long, node long, words long, due double, is_settled boolean"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = SEED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute per-document copy counts that bring each ``source`` to its target word count.

    The budget is ``share`` of all words, allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources up
    to their caps. ``weights`` is either a mapping from source to weight, defaulting to 0, or a list
    cycled over the sources in code point order. Null counts as a source and sorts last.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words), ``copies`` and ``source``. Each source's final pivot document is rounded to
    the nearest whole copy, so the source misses its target by at most half that document's size.
    The result is independent of row order and partitioning. Texts without words get no copies. Rows
    with the same id, source and size are rounded together.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    with working_tables(docs.sparkSession, "mixing") as store:
        units = docs.select(_sampling_unit_key().alias("row")).groupBy("row").count()
        units = store(
            units.select("row.*", "count", _null_safe_source_key(F.col("row.source")))
        )
        sources = units.groupBy("origin", "source").agg(
            F.sum(F.expr("size * count")).alias("source_size"),
            F.count("*").alias("n_units"),
        )
        sources = _with_targets(
            store(_with_weights(store(sources), weights)), share, max_epochs
        )
        max_units = sources.agg(F.max("n_units")).first()[0] or 0
        candidates = _build_sampling_candidates(
            skew_safe_left_join(units, sources.drop("source"), "origin"), seed, fan_in
        )
        rounded = _run_pivotal_sampling(
            candidates, ceil(max_units / fan_in), seed, fan_in, store
        )
        copies = F.expr("unit.whole + int(due > words / 2)").alias("copies")
        plan = repeat_rows(
            rounded.select("unit.*", copies), "repeats", "repeat"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        )
        return write_scratch_table(plan, "mix-plan")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = SEED,
) -> DataFrame:
    """Resample ``docs``, repeating each row by its copy count from ``plan_mix``."""
    key_col = make_unique_column_name(docs, "key")
    copies_col = make_unique_column_name(docs, "copies")
    sampled = plan_mix(docs, weights, share, max_epochs, seed).filter("copies > 0")
    sampled = sampled.select(F.struct("doc_id", "source", "size"), "copies").toDF(
        key_col, copies_col
    )
    return (
        docs.withColumn(key_col, _sampling_unit_key())
        .join(sampled.distinct(), key_col)
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _sampling_unit_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )


def _null_safe_source_key(source: Column) -> Column:
    """Hash the source into a join key that is non-null even for a null source."""
    return F.xxhash64(source).alias("origin")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        lookup = F.try_element_at(
            typed_literal(named_weights, "map<string, double>"), "source"
        )
        weight = F.when(F.col("source").isNull(), weights.get(None, 0.0)).otherwise(
            lookup
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    numbered = with_preceding_aggregates(
        sources.withColumn("is_null", F.col("source").isNull()),
        keys=[],
        order=["is_null", "source"],
        totals={"number": F.lit(1)},
    )
    weight = F.get(
        double_array_literal(weights), (F.col("number") % len(weights)).cast("int")
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(value_or_null(is_capped, "source_size")),
            sum_or_zero(value_or_null(~is_capped, "weight").cast("decimal(38, 18)")),
        ).first()
        next_rate = (share * total_words - max_epochs * capped_words) / float(
            uncapped_weight or "inf"
        )
        if next_rate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_rate


def _build_sampling_candidates(units: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Compute each unit's leaf node, whole copy count and fractional word allocation (``due``)."""
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    words = F.col("size") * F.col("count")
    leaf = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "size"), F.ceil(F.col("n_units") / fan_in)
    )
    unit = F.struct(
        "doc_id", "source", "size", "source_size", "target", "count", F.floor(rate)
    )
    return units.select(
        unit.cast(_SAMPLING_UNIT_TYPE).alias("unit"),
        "origin",
        leaf.alias("node"),
        words.alias("words"),
        ((rate - F.floor(rate)) * words).alias("due"),
    )


def _run_pivotal_sampling(
    candidates: DataFrame, n_nodes: int, seed: int, fan_in: int, store: Store
) -> DataFrame:
    """Apply pivotal rounding up the tree until each source has at most one unrounded unit."""
    finalized = []
    while True:
        bits = F.xxhash64(
            F.lit(seed), F.lit(len(finalized)), "origin", "unit.doc_id", "unit.size"
        )
        draw = F.shiftrightunsigned(bits, 11) / 2.0**53
        candidates = candidates.withColumns(
            {"group": F.xxhash64("origin", "node"), "lot": draw}
        )
        # Process long documents first, so that the remaining pivot tends to be short.
        level = store(
            map_groups(
                candidates,
                "group",
                _run_pivotal_round,
                _CANDIDATE_SCHEMA,
                [F.desc("words"), "unit"],
            )
        )
        if n_nodes <= 1:
            return union_all([*finalized, level])
        finalized.append(level.filter("is_settled"))
        candidates = level.filter("NOT is_settled").withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )
        n_nodes = ceil(n_nodes / fan_in)


def _run_pivotal_round(_: int, batches: Batches) -> Iterator[Columns]:
    names = ("unit", "origin", "node", "words", "due", "lot")
    columns = rows_to_columns(list(iter_rows(batches, *names)), *names)
    columns["due"], pivot = pivotal_rounding(
        columns["words"], columns["due"], columns.pop("lot")
    )
    yield columns | {"is_settled": [i != pivot for i in range(len(columns["due"]))]}


def pivotal_rounding(
    sizes: Sequence[int], amounts: Sequence[float], draws: Sequence[float]
) -> tuple[list[float], int]:
    """Round all amounts but one to 0 or the item's size; return them and the unrounded index.

    The total is preserved, as is each item's expected amount if ``draws`` are uniform on [0, 1).
    """
    amounts, pivot = list(amounts), 0
    for i in range(1, len(amounts)):
        pair_total = amounts[pivot] + amounts[i]
        upper = min(pair_total, sizes[pivot])
        lower = max(pair_total - sizes[i], 0)
        pivot_selected = draws[i] * (upper - lower) < amounts[pivot] - lower
        recipient, donor = (pivot, i) if pivot_selected else (i, pivot)
        amounts[recipient] = min(pair_total, sizes[recipient])
        amounts[donor] = pair_total - amounts[recipient]
        pivot = donor if amounts[recipient] == sizes[recipient] else recipient
    return amounts, pivot
