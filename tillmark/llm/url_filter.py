"""Classify URLs with explicit rules and per-host path templates, using only SQL functions.

A host's paths form a tree of segments, which is generalized into templates in three steps:

1. Variable patterns are replaced with placeholders: ``{n}`` for numbers and ``{id}`` for long ids.
2. Segments that are rare for the host at their depth are replaced with the wildcard ``*``.
3. Sibling branches whose bad-page rates do not differ significantly are merged into ``{a,...}``.

A template is blocked if nearly all of its labelled pages are bad. Its bad-page rate is smoothed
toward the host's rate, and the host's toward a prior, so a few labels cannot trigger a block. All
depths are processed at once, and pages are pre-aggregated by normalized path (``form``) before any
shuffle, so neither deep paths nor very large hosts add passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    nvl,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmark.functions.text import ascii_lower
from tillmark.llm.expressions import scan
from tillmark.operators.joins import skew_join
from tillmark.sources.scratch import drop_scratch_tables, materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LONG_ID_PATTERN = r"[0-9A-Fa-f][0-9A-Fa-f-]{15,}"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` the prefix ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and classifying path templates.

    Attributes:
        min_pages: Minimum page count, per host and depth, below which a segment becomes a wildcard.
        max_z_score: Maximum standard errors between a branch and the siblings it is merged with.
        prior_share: Prior bad-page rate for a host with no labels.
        prior_weight: Weight, in labelled pages, of the prior rate and the host rate in smoothing.
        min_purity: Smoothed bad-page rate at or above which a template is blocked.
    """

    min_pages: int = 5
    max_z_score: float = 1.96
    prior_share: float = 0.1
    prior_weight: float = 2.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest rule matching a page's ``url`` sets both its verdict and its label; ties go to the
    first rule listed. Unmatched pages are labelled by ``is_bad``, a predicate on ``pages`` that is
    null when unknown, and are blocked if their template is blocked.

    A URL that is null or lacks ``://`` gets an empty host and path. Duplicate rows are preserved
    and each is counted. Empty input returns no rows.
    """
    host, path = (
        regexp_extract(nvl("url", lit("")), _HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    normalized_path = regexp_replace(
        regexp_replace("path", _LONG_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    urls = (
        pages.select("page_id", ascii_lower(host), path, is_bad.cast("boolean"))
        .toDF("page_id", "host", "path", "is_bad")
        .withColumns({"fit": _match_longest_rule(rules), "form": normalized_path})
        .withColumn("is_bad", expr("coalesce(fit.verdict = 'block', is_bad)"))
        .withColumn("form_id", expr("unhex(md5(host || form))"))
    )
    templates = _learn_templates(urls, settings)
    template_verdict = when(col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("fit.verdict", template_verdict).alias("verdict")
    scored_urls = skew_join(urls.drop("form", "is_bad"), templates, ["form_id"])
    return scored_urls.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def contains_any_word(url: Column, words: Sequence[str]) -> Column:
    """Return whether ``url`` contains any of the lowercase ``words``, delimited by non-letters."""
    return arrays_overlap(split(ascii_lower(url), "[^a-z]+"), lit(list(words)))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None)).cast("struct<rule: string, verdict: string>")


def _learn_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return a materialized table with the ``template`` and its ``purity`` for each ``form_id``."""
    counts = F.count("*"), F.count("is_bad"), count_if("is_bad")
    paths = materialize(
        urls.groupBy("form_id", "host", "form")
        .agg(*(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)))
        .select(
            "form_id", "host", *_COUNT_COLUMNS, split("form", "/").alias("segments")
        )
    )
    generalized = materialize(_generalize_rare_segments(paths, settings.min_pages))
    branches = materialize(_aggregate_labelled_branches(generalized))
    merged = _merge_similar_branches(generalized, branches, settings.max_z_score)
    merged = materialize(merged.withColumn("template", array_join("segments", "/")))

    def smoothed_bad_rate(prior: Column | float) -> Column:
        weight = settings.prior_weight
        return (F.sum("bad") + prior * weight) / (F.sum("labelled") + weight)

    host_purities = paths.groupBy("host").agg(
        smoothed_bad_rate(settings.prior_share).alias("host_purity")
    )
    template_purities = (
        skew_join(merged, host_purities, ["host"], right_bound=paths)
        .groupBy("host", "template")
        .agg(smoothed_bad_rate(F.max("host_purity")).alias("purity"))
    )
    scored_paths = skew_join(
        merged, template_purities, ["host", "template"], right_bound=merged
    )
    templates = materialize(scored_paths.select("form_id", "template", "purity"))
    drop_scratch_tables(paths, generalized, branches, merged)
    return templates


def _explode_segments(paths: DataFrame) -> DataFrame:
    """Return one row per segment, with its ``depth`` and a hash of its path prefix as ``parent``."""
    hashes = transform("segments", lambda segment, depth: xxhash64(depth, segment))
    prefix_hashes = scan(
        array_prepend(hashes, 0), lambda left, right: left.bitwiseXOR(right)
    )
    parents = F.slice(prefix_hashes, 1, size("segments"))
    nodes = arrays_zip(col("segments").alias("segment"), parents.alias("parent"))
    exploded = paths.select(
        "form_id", "host", *_COUNT_COLUMNS, posexplode(nodes).alias("depth", "step")
    )
    return exploded.select("*", "step.*").drop("step")


def _collect_segments(exploded: DataFrame, segment: Column) -> DataFrame:
    sorted_segments = sort_array(
        collect_list(struct("depth", segment.alias("segment")))
    )
    return exploded.groupBy("form_id", "host", *_COUNT_COLUMNS).agg(
        sorted_segments["segment"].alias("segments")
    )


def _generalize_rare_segments(paths: DataFrame, min_pages: int) -> DataFrame:
    exploded = _explode_segments(paths)
    join_keys = ["host", "depth", "segment"]
    frequent_segments = (
        exploded.groupBy(*join_keys)
        .agg(F.sum("pages").alias("seen"))
        .where(f"seen >= {min_pages}")
    )
    joined = skew_join(
        exploded, frequent_segments, join_keys, "left", right_bound=exploded
    )
    return _collect_segments(
        joined, expr("if(seen IS NULL AND depth > 0, '*', segment)")
    )


def _aggregate_labelled_branches(paths: DataFrame) -> DataFrame:
    sums = F.sum("labelled").alias("trials"), F.sum("bad").alias("hits")
    branches = _explode_segments(paths).groupBy("host", "parent", "segment").agg(*sums)
    return branches.where("trials > 0").withColumn(
        "leans_bad", expr("2 * hits > trials")
    )


def _merge_similar_branches(
    paths: DataFrame, branches: DataFrame, max_z_score: float
) -> DataFrame:
    """Group sibling branches by majority label and merge those close to their group's pooled rate.

    Branches with no labelled pages are never merged.
    """
    sibling_keys = ["host", "parent", "leans_bad"]
    sibling_groups = branches.groupBy(*sibling_keys).agg(
        expr("sum(hits) / sum(trials) AS rate"),
        expr("if(count(*) > 1, '{' || min(segment) || ',...}', NULL) AS merged"),
    )
    similar_branches = (
        skew_join(
            branches,
            sibling_groups.where("merged IS NOT NULL"),
            sibling_keys,
            right_bound=branches,
        )
        .where(
            f"abs(hits - trials * rate) <= {max_z_score} * sqrt(trials * rate * (1 - rate))"
        )
        .select("host", "parent", "segment", "merged")
    )
    join_keys = ["host", "parent", "segment"]
    joined = skew_join(
        _explode_segments(paths),
        similar_branches,
        join_keys,
        "left",
        right_bound=branches,
    )
    return _collect_segments(joined, coalesce("merged", "segment"))
