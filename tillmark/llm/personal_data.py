"""Finding personal data with patterns and a semi-Markov conditional random field.

The patterns' spans always stand. The field scores whole candidate spans by their shape, checksums
and context, picks the best division of each passage, and so adds what the patterns miss: disguised
email addresses, local phone numbers, mistyped card numbers, identity numbers, addresses and names.

    tagger = fit_tagger(weak_examples(docs))
    find_personal_data(docs, tagger)
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillmark.llm.batches import make_text_udf
from tillmark.llm.expressions import REDACTED, redact_spans
from tillmark.llm.personal_examples import Example
from tillmark.llm.personal_features import build_lattice, passages
from tillmark.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tillmark.llm.semi_markov import Candidates, Entity, SemiMarkovModel, train

PII_KINDS = (*PATTERN_KINDS, "national_id", "address", "name")
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def fit_tagger(examples: Iterable[Example]) -> SemiMarkovModel:
    """Train the CRF, skipping any passage with a labelled span that is not a candidate."""
    return train(
        [
            sample
            for example in examples
            for sample in _build_training_lattices(example)
        ],
        len(PII_KINDS),
    )


def find_personal_data(docs: DataFrame, tagger: SemiMarkovModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of ``kind``, ``start``, ``end`` and ``by_pattern`` per row.

    Offsets are in code points, and spans are sorted in ``PII_KINDS`` order, then by start. CRF
    spans fully covered by pattern matches are dropped. Texts are never truncated; a null or empty
    text has no spans. Duplicate rows are preserved, and empty input returns no rows.
    """
    return docs.select("doc_id", _spans_column(tagger).alias("spans"))


def redact_personal_data(
    docs: DataFrame, tagger: SemiMarkovModel, replacement: str = REDACTED
) -> DataFrame:
    """Redact the spans found by :func:`find_personal_data` in ``text``, preserving nulls."""
    return docs.withColumn(
        "text", redact_spans(col("text"), _spans_column(tagger), replacement)
    )


def predict_spans(text: str, tagger: SemiMarkovModel) -> Iterator[Span]:
    """Yield the spans that the CRF predicts for ``text``, from left to right."""
    for passage in passages(text):
        for start_token, end_token, label in tagger.decode(build_lattice(passage)):
            yield Span(
                PII_KINDS[label - 1],
                passage.starts[start_token],
                passage.end(end_token - 1),
            )


def _spans_column(tagger: SemiMarkovModel) -> Column:
    def find_batch_spans(texts: pa.Array) -> list[list[tuple]]:
        return [_find_all_spans(text, tagger) for text in texts.to_pylist()]

    return make_text_udf(find_batch_spans, _SPANS_TYPE)("text")


def _find_all_spans(text: str, tagger: SemiMarkovModel) -> list[tuple]:
    spans, is_covered = [], bytearray(len(text))
    for kind, start, end in find_pattern_spans(text):
        spans.append((kind, start, end, True))
        is_covered[start:end] = b"\1" * (end - start)
    for kind, start, end in predict_spans(text, tagger):
        if 0 in is_covered[start:end]:
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))


def _build_training_lattices(
    example: Example,
) -> Iterator[tuple[list[Candidates], list[Entity]]]:
    for passage in passages(example.text):
        lattice = list(build_lattice(passage))
        token_ranges = {
            (passage.starts[first], passage.end(last)): (first, last + 1)
            for last, candidates in enumerate(lattice)
            for first in candidates
        }
        start, end = passage.starts[0], passage.end(-1)
        gold_spans = [
            span for span in example.spans if start < span.end and span.start < end
        ]
        if all(span[1:] in token_ranges for span in gold_spans):
            yield lattice, [
                Entity(*token_ranges[s[1:]], PII_KINDS.index(s.kind) + 1)
                for s in gold_spans
            ]
