"""Finding credentials in text by known patterns and by randomness, with SQL functions only.

A token is reported as ``random`` if the test battery cannot tell it from random digits of its
encoding. The shorter it is, the more easily ordinary text passes too, so the bar is set per
*stratum*: an encoding and a band of lengths. Each document lends one stratum a *decoy*, some of its
letters run together, which shows how random ordinary text looks there. The Benjamini-Hochberg
procedure then gives the loosest bar that keeps the expected share of false finds within a rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillmark.functions.columns import bind_once
from tillmark.functions.text import ascii_lower, ascii_upper
from tillmark.llm.expressions import REDACTED, find_match_spans, redact_spans
from tillmark.llm.randomness import (
    ALPHABETS,
    get_alphabet,
    infer_encoding,
    non_randomness_score,
)

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# A value assigned to a name that suggests a secret, a cloud access key id, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_MIN_ASSIGNED_LENGTH = 6

# The shortest token of each band.
LENGTH_BUCKETS = (16, 24, 32, 48, 64)
_TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{LENGTH_BUCKETS[0]},}}"
_WORDS_OR_NUMBER_PATTERN = r"\A(?:[A-Z]?[a-z+/_-]*|[A-Z+/_-]*|[0-9+/_-]*)\z"
_DECOY_PASSAGE_LENGTH = 2 * LENGTH_BUCKETS[-1]
_NUM_STRATA = len(LENGTH_BUCKETS) * len(ALPHABETS)

# About one random token in a thousand is this surprising; no band's bar is looser.
_MAX_NON_RANDOMNESS_SCORE = 30


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of ``kind``, ``start`` and ``end`` for every row.

    Spans count code points, may overlap, and are ordered by start and then as in ``KINDS``. That of
    an assignment begins at its name. Texts of any length are searched whole; a null or empty one
    has no spans. Repeated rows stay repeated, and an empty table gives no rows.
    """
    bars = calibrate_score_thresholds(docs, false_discovery_rate)
    return docs.select("doc_id", find_secret_spans(col("text"), bars).alias("spans"))


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, replacement: str = REDACTED
) -> DataFrame:
    """Replace the spans of :func:`find_secrets` in ``text``. All rows stay, and null stays null."""
    spans = find_secret_spans(
        col("text"), calibrate_score_thresholds(docs, false_discovery_rate)
    )
    return docs.withColumn("text", redact_spans(col("text"), spans, replacement))


def calibrate_score_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> list[int]:
    """Return per stratum the surprise below which a token of ``docs`` counts as random.

    All documents are read, and equal tokens count once. A stratum without decoys, as in a handful
    of short texts, is judged by the battery alone.
    """
    text = col("text")
    token = col("token")
    stratum = col("stratum")
    candidates = transform(
        F.filter(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), _is_encoded),
        lambda found: _make_calibration_sample(
            found, _assign_stratum(found), is_decoy=False
        ),
    )
    # A decoy that its encoding cannot spell has a null surprise, and so is above every bar.
    level = least(
        floor(non_randomness_score(token, stratum % len(ALPHABETS))),
        lit(_MAX_NON_RANDOMNESS_SCORE),
    )
    histogram = (
        docs.select(inline(array_append(candidates, _generate_decoy(text))))
        .dropna()
        .distinct()
        .groupBy("stratum", (level + 1).alias("bar"))
        .agg(
            expr("count_if(is_decoy) AS decoys"),
            expr("count_if(NOT is_decoy) AS tokens"),
        )
    )

    def share_below_bar(name: str) -> Column:
        own = Window.partitionBy("stratum")
        return F.sum(name).over(own.orderBy("bar")) / greatest(
            F.sum(name).over(own), lit(1)
        )

    p_value = share_below_bar("decoys")
    discovered = share_below_bar("tokens")
    passed = histogram.withColumn("holds", p_value <= false_discovery_rate * discovered)
    bars = dict(passed.groupBy("stratum").agg(expr("max(if(holds, bar, 0))")).collect())
    return [
        min(bars.get(number, _MAX_NON_RANDOMNESS_SCORE), _MAX_NON_RANDOMNESS_SCORE)
        for number in range(_NUM_STRATA)
    ]


def find_secret_spans(text: Column, bars: Sequence[int]) -> Column:
    """Return the ordered spans of one text, given the result of :func:`surprise_bars`."""

    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def is_random(token: Column) -> Column:
        def is_below_bar(stratum: Column) -> Column:
            return (
                non_randomness_score(token, stratum % len(ALPHABETS))
                < lit(list(bars))[stratum]
            )

        return _is_encoded(token) & bind_once(_assign_stratum(token), is_below_bar)

    # A plain search is far cheaper than a pattern, and rules out most texts.
    with_assignment = when(text.contains("=") | text.contains(":"), text)
    spans = concat(
        find_match_spans(
            with_assignment, _ASSIGNMENT_PATTERN, "assign", has_long_value
        ),
        find_match_spans(
            when(text.contains("AKIA"), text), _ACCESS_KEY_PATTERN, "access"
        ),
        find_match_spans(text, _HEX_PATTERN, "hex"),
        find_match_spans(text, _TOKEN_PATTERN, "random", is_random),
    )

    def order(left: Column, right: Column) -> Column:
        first, second = (
            array_position(lit(list(SECRET_KINDS)), one["kind"])
            for one in (left, right)
        )
        by_start = nullif(left["start"] - right["start"], lit(0))
        return coalesce(by_start, (first - second).cast("int"))

    return array_sort(spans, order)


def _is_encoded(token: Column) -> Column:
    return ~token.rlike(_WORDS_OR_NUMBER_PATTERN)


def _assign_stratum(token: Column) -> Column:
    band = sum(
        (F.length(token) >= shortest).cast("int") for shortest in LENGTH_BUCKETS[1:]
    )
    return band * len(ALPHABETS) + infer_encoding(token)


def _make_calibration_sample(token: Column, stratum: Column, is_decoy: bool) -> Column:
    marker = lit(is_decoy).alias("is_decoy")
    return struct(token.alias("token"), stratum.alias("stratum"), marker)


def _generate_decoy(text: Column) -> Column:
    """Run together a passage's letters, in the case and to the least length of a stratum.

    The text's hash picks the passage and the stratum. With too few letters the token is null.
    """

    def drawn(draw: Column) -> Column:
        start = 1 + pmod(draw, greatest(F.length(text) - _DECOY_PASSAGE_LENGTH, lit(1)))
        passage = substring(text, start.cast("int"), _DECOY_PASSAGE_LENGTH)
        letters = regexp_replace(passage, rf"\A\S*|{_TOKEN_PATTERN}|[^A-Za-z]", "")
        stratum = pmod(F.hash(draw), lit(_NUM_STRATA))
        alphabet = get_alphabet(stratum % len(ALPHABETS))
        cased = (
            when(~alphabet.contains("A"), ascii_lower(letters))
            .when(~alphabet.contains("a"), ascii_upper(letters))
            .otherwise(letters)
        )
        length = lit(list(LENGTH_BUCKETS))[(stratum / len(ALPHABETS)).cast("int")]
        token = bind_once(
            cased, lambda run: when(F.length(run) >= length, F.left(run, length))
        )
        return _make_calibration_sample(token, stratum, is_decoy=True)

    return bind_once(xxhash64(text), drawn)
