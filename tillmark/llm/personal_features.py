"""Which spans of a text could be personal data, and the features of each as a whole.

A candidate has a bounded number of tokens, lies on one line and holds an *anchor*: a digit, an at
sign in some spelling, or a capital after a form of address. Everything out of reach of an anchor is
outside any entity, so the passages around anchors can be decoded one by one with the same result.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from tillmark.llm.personal_patterns import is_card_number, is_ip_address
from tillmark.llm.semi_markov import Candidates

MAX_ENTITY_TOKENS = 20
_MAX_ENTITY_CHARS, _MAX_ENTITY_SPACES = 64, 4
_CONTEXT_TOKENS, _CONTEXT_CHARS = 3, 24
_CONTEXT_WINDOW_WORDS = _MAX_ENTITY_SPACES + 1 + _CONTEXT_TOKENS

# Honorifics and phrases that precede a name, in English, German, French and Spanish.
NAME_CUES = (
    *("Mr", "Mrs", "Ms", "Dr", "Prof", "Dear", "name is", "Name"),
    *("Herr", "Frau", "Monsieur", "Madame", "Mme", "Sr", "Sra", "me llamo"),
)
# Street types, in the same languages.
STREET_WORDS = (
    "Street",
    "Road",
    "Avenue",
    "Lane",
    "Drive",
    "Straße",
    "Weg",
    "rue",
    "Calle",
)
_SYMBOL_ANCHOR = re.compile(r"[0-9@\[(](?:(?<=[0-9@])|(?i:at)[\])])")
_NAME_ANCHOR = re.compile(rf"(?:{'|'.join(NAME_CUES)})[.:]? (?=[A-ZÀ-Þ])")
_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_SHAPE_TRANSLATION = str.maketrans(
    ascii_lowercase + ascii_uppercase + digits, "a" * 26 + "A" * 26 + "9" * 10
)
_LETTERS = re.compile(r"(A)A*|[^\W\d_A]+")
_DIGITS = re.compile("9+")
_OBFUSCATED_SEPARATOR = re.compile(r" ?[\[(](at|dot)[\])] ?", re.IGNORECASE)
_EMAIL_PATTERN = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
_IPV6_PATTERN = re.compile(r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}", re.IGNORECASE)


class Passage(NamedTuple):
    """The tokens around a cluster of anchors in ``text``, with the indices of the anchor tokens."""

    text: str
    tokens: list[str]
    starts: list[int]
    anchors: frozenset[int]

    def end(self, token_index: int) -> int:
        return self.starts[token_index] + len(self.tokens[token_index])


def passages(text: str) -> Iterator[Passage]:
    """Yield every region of ``text`` that could contain an entity or its context."""
    anchors = [match.start() for match in _SYMBOL_ANCHOR.finditer(text)]
    anchors += [match.end() for match in _NAME_ANCHOR.finditer(text)]
    radius = _MAX_ENTITY_CHARS + _CONTEXT_CHARS
    clusters: list[list[int]] = []
    for anchor in sorted(anchors):
        if not clusters or anchor > clusters[-1][-1] + 2 * radius:
            clusters.append([])
        clusters[-1].append(anchor)
    for cluster in clusters:
        left_words = text[max(0, cluster[0] - radius) : cluster[0]].split(" ")[
            -_CONTEXT_WINDOW_WORDS:
        ]
        right_words = text[cluster[-1] : cluster[-1] + radius].split(" ")[
            :_CONTEXT_WINDOW_WORDS
        ]
        start = cluster[0] - len(" ".join(left_words))
        end = cluster[-1] + len(" ".join(right_words))
        token_matches = list(_TOKEN.finditer(text, start, end))
        starts = [token.start() for token in token_matches]
        anchor_indices = frozenset(
            bisect_right(starts, anchor) - 1 for anchor in cluster
        )
        yield Passage(
            text, [token[0] for token in token_matches], starts, anchor_indices
        )


def build_lattice(passage: Passage) -> Iterator[Candidates]:
    """For each token, yield the candidate spans that end at it."""
    text, tokens, starts, anchors = passage
    active_starts: dict[int, list[str]] = {}
    last_anchor = -1
    for last, token in enumerate(tokens):
        end = passage.end(last)
        active_starts.pop(last - MAX_ENTITY_TOKENS, None)
        if token == "\n":
            active_starts.clear()
        elif token.isalnum() or token in "+(":
            active_starts[last] = []
        if last in anchors:
            last_anchor = last

        candidates = {}
        if token.isalnum():
            for first, start_features in active_starts.items():
                if first > last_anchor:
                    break
                if end - starts[first] > _MAX_ENTITY_CHARS:
                    continue
                if (span := text[starts[first] : end]).count(" ") <= _MAX_ENTITY_SPACES:
                    if not start_features:
                        start_features += _start_features(passage, first)
                    candidates[first] = start_features + _span_features(span)
        end_features = _end_features(passage, last) if candidates else []
        yield {first: features + end_features for first, features in candidates.items()}


def _span_features(span: str) -> list[str]:
    shape = _word_shape(span)
    digit_count = shape.count("9")
    space_count = span.count(" ")
    has_letters = "a" in shape.lower()
    features = [
        "span",
        f"shape={shape}",
        f"outline={_DIGITS.sub('9', shape)}",
        f"digits={digit_count},letters={has_letters}",
        f"spaces={space_count},letters={has_letters}",
        f"plain_words={sum(word.strip('.,;:!?') == 'a' for word in shape.split())}",
        f"street_word={any(word in STREET_WORDS for word in span.split())}",
        f"ipv6_form={bool(_IPV6_PATTERN.fullmatch(span))}",
    ]
    if has_letters:
        deobfuscated = _OBFUSCATED_SEPARATOR.sub(
            lambda match: "@" if match[1].lower() == "at" else ".", span
        )
        features.append(f"email_form={bool(_EMAIL_PATTERN.fullmatch(deobfuscated))}")
    else:
        features += (
            f"valid_card={is_card_number(span)}",
            f"valid_ip={is_ip_address(span)}",
        )
    return features


def _start_features(passage: Passage, first: int) -> list[str]:
    left_context = [
        _normalize_token(token)
        for token in passage.tokens[max(0, first - _CONTEXT_TOKENS) : first]
    ]
    start = passage.starts[first]
    return [
        f"first={_normalize_token(passage.tokens[first])}",
        f"first_shape={_word_shape(passage.tokens[first])}",
        f"left={_word_shape(passage.text[max(0, start - 2) : start])}",
        f"previous={left_context[-1:]}",
        *(f"before={word}" for word in left_context if word.isalpha()),
    ]


def _end_features(passage: Passage, last: int) -> list[str]:
    end = passage.end(last)
    return [
        f"last={_normalize_token(passage.tokens[last])}",
        f"last_shape={_word_shape(passage.tokens[last])}",
        f"right={_word_shape(passage.text[end : end + 2])}",
    ]


def _normalize_token(token: str) -> str:
    return "9" * min(len(token), 20) if token.isdigit() else token.lower()


def _word_shape(text: str) -> str:
    """Map each uppercase run to ``A``, each run of other letters to ``a``, each digit to ``9``."""
    return _LETTERS.sub(
        lambda match: match[1] or "a", text.translate(_SHAPE_TRANSLATION)
    )
