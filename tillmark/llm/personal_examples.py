"""Weakly supervised training data for the PII tagger, for corpora without annotations.

There are two sources of labels. Sampled corpus passages are labelled with the regex patterns.
Surrogates (synthetic values of every PII kind, plus similar-looking hard negatives) are inserted
between corpus words to cover the formats and contexts that the patterns miss.
"""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    regexp_instr,
    regexp_replace,
    substring,
    xxhash64,
)

from tillmark.llm.personal_features import NAME_CUES, STREET_WORDS
from tillmark.llm.personal_patterns import Span, luhn_check_digit, find_pattern_spans


class Example(NamedTuple):
    """A short text with all of its personal data."""

    text: str
    spans: list[Span]


# Each entry is (kind, value formats, prefix phrases); a kind of None marks negative examples.
# Placeholders: '#' is a digit, '^' an uppercase letter, '%' a hex digit, '=' a check digit, {o} a
# number up to 255, {n} a number up to 9999, {w} a lowercase word, {W} a capitalized word, and {S} a
# street word.
_SURROGATE_TEMPLATES = (
    (
        "email",
        "{w}@{w}.{w}|{w}.{w}@{w}.{w}.{w}|{w}_{n}@{w}-{w}.{w}|{W}.{W}@{w}#.{w}|{w}(at){w}.{w}"
        "|{w} [at] {w} [dot] {w}|{w}.{w}[at]{w}[dot]{w}|{w}.{n} (at) {w} (dot) {w}",
        "||email:|write to|contact",
    ),
    ("ip", "{o}.{o}.{o}.{o}|%%%%:%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%%", "||host|IP|from"),
    (
        "card",
        "###############=|#### #### #### ###=|####-####-####-###=|#### ###### ####="
        "|################|#### #### #### ####",
        "|||card|card number|visa",
    ),
    (
        "phone",
        "+# (###) ###-####|+## ### #######|+###########|+## # ## ## ####|(###) ###-####"
        "|###-###-####|###.###.####|0### #######|0# ## ## ## ##",
        "||call|phone:|Tel.|fax",
    ),
    (
        "national_id",
        "###-##-####|########^|^^ ## ## ## ^",
        "||SSN|ID:|insurance number",
    ),
    (
        "address",
        "{n} {W} {S}|{n} {W} {W} {S}|{n} {S} {W}|{S} {W} {n}|{W} {S} {n}",
        "||at|address:",
    ),
    (
        "name",
        "{W}|{W} {W}|{W} {W}|{W} ^. {W}|{W} {W}-{W}",
        "|".join([*NAME_CUES, "Mr.|Dr.|Name:"]),
    ),
    (
        None,
        "#|##|{n}|19##|20##-##-##|##/##/####|##.##.####|##:##|#.#|#.##.#|{n}.##|#,###,###|{n}-{n}"
        f"|({{n}})|{{w}}{{n}}|{{W}} {{n}}|{{n}} {{W}}|# ## ### #|@{{w}}|{'%' * 40}",
        "|||version|page|in|about",
    ),
    (
        None,
        "^#|^#^|^^#|^^-##|#{w}|{W} #|{W} {W} #|{W} {W} #.#|{W} # {w} ^#|{n} {W} {W}|{W} ({n})",
        "|||the|of",
    ),
    (
        None,
        "################|##########|###-#######|{n}.{n}.9##.{n}",
        "order|invoice|serial|build",
    ),
)
_PLACEHOLDER_CHOICES = {
    "#": digits,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "{S}": STREET_WORDS,
}
_PLACEHOLDER = re.compile(r"[#^%]|\{\w\}")
_LONG_NUMBER = re.compile(r"\b[0-9](?:[ ().-]{0,2}[0-9]){6,}\b")
_CUE_WORD = re.compile(rf"\b(?:{'|'.join(NAME_CUES + STREET_WORDS)})\b")
_PASSAGE_CHARS = 120


def build_weakly_labelled_examples(
    docs: DataFrame, sample_size: int = 200, surrogate_count: int = 900
) -> list[Example]:
    """Return up to ``sample_size`` labelled passages containing digits, plus surrogate examples."""
    rng = Random(0)
    tokenized_passages = [
        passage.split() for passage in _sample_passages(docs, r"\S", sample_size)
    ]
    words = [
        word
        for passage in tokenized_passages
        for word in passage
        if not re.search(r"[\d@]", word)
    ]
    digit_passages = _sample_passages(docs, "[0-9]", sample_size)
    labelled = filter(None, map(_label_with_patterns, digit_passages))
    return [
        *labelled,
        *(_generate_surrogate(rng, words) for _ in range(surrogate_count)),
    ]


def _sample_passages(docs: DataFrame, pattern: str, count: int) -> list[str]:
    """Sample up to ``count`` distinct, word-aligned passages around ``pattern`` matches by hash."""
    match_position = regexp_instr("text", lit(pattern))
    passage = substring(
        "text", greatest(match_position - _PASSAGE_CHARS // 2, lit(1)), _PASSAGE_CHARS
    )
    trimmed = regexp_replace(passage, r"\A\S*\s*|\s\S*\z", "").alias("passage")
    passages = docs.where(col("text").rlike(pattern)).select(trimmed).distinct()
    return [
        row[0] for row in passages.orderBy(xxhash64("passage")).limit(count).collect()
    ]


def _label_with_patterns(passage: str) -> Example | None:
    """Label a passage, unless it may hold personal data that the patterns do not know."""
    spans = sorted(find_pattern_spans(passage), key=lambda span: span.start)
    gaps = list(
        zip(
            [0, *(span.end for span in spans)],
            [*(s.start for s in spans), len(passage)],
        )
    )
    unmatched_text = "\n".join(passage[start:end] for start, end in gaps)
    has_overlap = any(start > end for start, end in gaps)
    is_ambiguous = (
        has_overlap
        or _LONG_NUMBER.search(unmatched_text)
        or _CUE_WORD.search(unmatched_text)
    )
    return None if is_ambiguous else Example(passage, spans)


def _generate_surrogate(rng: Random, words: list[str]) -> Example:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] in _PLACEHOLDER_CHOICES:
            return rng.choice(_PLACEHOLDER_CHOICES[placeholder[0]])
        if upper_bound := {"{o}": 256, "{n}": 10 ** rng.randint(1, 4)}.get(
            placeholder[0]
        ):
            return str(rng.randrange(upper_bound))
        word = "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        return word.title() if placeholder[0] == "{W}" else word

    kind, formats, prefixes = rng.choice(_SURROGATE_TEMPLATES)
    value = _PLACEHOLDER.sub(fill_placeholder, rng.choice(formats.split("|")))
    value = value.replace("=", luhn_check_digit(re.sub(r"\D", "", value)))
    index = rng.randrange(len(words) + 1)
    left_words = [
        *words[max(0, index - rng.randint(0, 3)) : index],
        rng.choice(prefixes.split("|")),
    ]
    left = "".join(f"{word} " for word in left_words if word)
    right = rng.choice(["", "", ".", ",", "!"]) + " ".join(
        ["", *words[index : index + index % 4]]
    )
    spans = [Span(kind, len(left), len(left) + len(value))] if kind else []
    return Example(left + value + right, spans)
