"""URL filtering using allow/block rules and a tree of path templates learned per host."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import typed_literal
from holdfast.llm.storage import Store, write_scratch_table, working_tables
from holdfast.operators.skew import skew_safe_left_join

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Variable parts of a path segment: a UUID, a long hexadecimal id or a number.
_VARIABLE_PATTERN = (
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}|[0-9]+"
)
_RULES_SCHEMA = "array<struct<host: string, path: string, verdict: string>>"


class Rule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Thresholds for merging tree branches and blocking templates."""

    # A branch is merged into a wildcard unless its rate of unwanted pages differs from its parent's
    # by more than min_z standard errors and by at least min_difference.
    min_z: float = 3.0
    min_difference: float = 0.1
    # Purity is the fraction of unwanted pages, smoothed with a pseudo-count of wanted pages.
    smoothing: float = 2.0
    min_purity: float = 0.8
    # Segments beyond this depth collapse into a single ** wildcard.
    max_depth: int = 8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    unwanted: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to its host's templates.

    Path templates are learned from the labelled pages: those for which ``unwanted``, a condition on
    the columns of ``pages``, is not null, and those that match a rule. Ids in a segment become
    ``{id}``. Then, from the root down, branches that do not differ significantly from their parent
    are merged into ``*`` along with their subtrees. A template is blocked if its smoothed purity is
    high enough, so one without labels is allowed.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path; null if
    none matches), ``verdict``, ``template`` and ``purity``. A null url, or one without ``://``, has
    an empty host and path. Ties in rule length go to the first rule. Rows are not deduplicated.
    """
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.select(
        "page_id",
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        F.lit(unwanted).cast("boolean").alias("unwanted"),
    ).withColumns(
        {"rule": _longest_matching_rule(rules), "shape": _shape(settings.max_depth)}
    )
    label = F.coalesce("unwanted", F.col("rule.verdict") == "block")

    with working_tables(pages.sparkSession, "urls") as store:
        parsed = store(parsed)
        shapes = parsed.groupBy("shape").agg(
            F.count(label).alias("labelled"), F.count_if(label).alias("unwanted")
        )
        templates = _learn_templates(store(shapes), settings, store)
        learned_verdict = F.when(
            F.col("purity") >= settings.min_purity, "block"
        ).otherwise("allow")
        verdicts = skew_safe_left_join(parsed, templates, "shape").select(
            "page_id",
            "host",
            "path",
            F.concat("rule.host", "rule.path").alias("rule"),
            F.coalesce("rule.verdict", learned_verdict).alias("verdict"),
            "template",
            "purity",
        )
        return write_scratch_table(verdicts, "url-verdicts")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def matches(rule: Column) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & F.col("path").startswith(rule["path"])

    ranked = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.get(
        F.filter(
            typed_literal([rule._asdict() for rule in ranked], _RULES_SCHEMA), matches
        ),
        0,
    )


def _shape(max_depth: int) -> Column:
    """Normalise a URL to its host and non-empty path segments, with ids replaced by ``{id}``."""
    segments = F.array_remove(
        F.split(F.regexp_replace("path", _VARIABLE_PATTERN, "{id}"), "/"), ""
    )
    wildcard_suffix = F.when(F.size(segments) > max_depth, "**")
    return F.concat_ws("/", "host", F.slice(segments, 1, max_depth), wildcard_suffix)


def _sum_label_counts(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("labelled", "unwanted")]
    )


def _learn_templates(
    shapes: DataFrame, settings: TreeSettings, store: Store
) -> DataFrame:
    """Return each shape's ``template`` and ``purity``, building all host trees level by level."""
    segments = F.split("shape", "/")
    max_segments = shapes.agg(F.max(F.size(segments))).first()[0] or 0
    shapes = shapes.withColumn("template", segments[0])
    for depth in range(1, max_segments):
        branch = F.concat("template", F.lit("/"), F.get(segments, depth))
        shapes = shapes.withColumn("branch", branch)
        labelled = shapes.filter("branch IS NOT NULL AND labelled > 0")
        significant = _find_significant_branches(
            store(_sum_label_counts(labelled, "template", "branch")), settings
        )
        wildcard = F.when(
            F.col("branch").isNotNull(), F.concat("template", F.lit("/*"))
        )
        template = F.coalesce("stands_alone", wildcard, "template").alias("template")
        shapes = skew_safe_left_join(shapes, significant, "branch").select(
            "shape", "labelled", "unwanted", template
        )
        shapes = store(shapes)
    purity = F.try_divide("unwanted", F.col("labelled") + settings.smoothing)
    purities = _sum_label_counts(shapes, "template").select(
        "template", purity.alias("purity")
    )
    return skew_safe_left_join(shapes.select("shape", "template"), purities, "template")


def _find_significant_branches(
    branches: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return the branches that differ from their siblings in a two-proportion z-test."""
    parent_stats = _sum_label_counts(branches, "template").selectExpr(
        "template", "labelled AS at_node", "unwanted / labelled AS share"
    )
    difference = F.expr("abs(unwanted / labelled - share)")
    std_error = F.expr("sqrt(share * (1 - share) * (1 / labelled - 1 / at_node))")
    return (
        skew_safe_left_join(branches, parent_stats, "template")
        .filter(
            (difference > settings.min_z * std_error)
            & (difference >= settings.min_difference)
        )
        .selectExpr("branch", "branch AS stands_alone")
    )
