"""A strict fallback parser for the rare JSON objects that exceed the limits of Spark's parser."""

import json
import re
import sys

from pyspark.sql.types import VariantVal

MAX_NESTING_DEPTH = 100
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}]', re.DOTALL)
_BIGINT_DIGITS = 19


def parse_oversize_json(text: str) -> dict[str, bytes] | None:
    """Return the variant value and metadata for ``text``, or None if it is not valid JSON.

    The entire text is validated. Values nested deeper than ``MAX_NESTING_DEPTH`` are then replaced
    with empty arrays, and numbers that do not fit a 64-bit integer become the nearest double.
    """
    try:
        normalized = json.dumps(_parse_with_depth_limit(text), ensure_ascii=False)
        variant = VariantVal.parseJson(normalized.encode(errors="replace").decode())
    except ValueError:
        return None
    return {"value": variant.value, "metadata": variant.metadata}


def _parse_with_depth_limit(text: str):
    """Parse every ``MAX_NESTING_DEPTH`` levels of nesting separately to avoid a stack overflow."""
    fragment_stack: list[list[str]] = [[]]
    depth = offset = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            if depth and depth % MAX_NESTING_DEPTH == 0:
                fragment_stack[-1].append(text[offset : token.start()] + "[]")
                fragment_stack.append([])
                offset = token.start()
            depth += 1
        elif token[0] in "]}" and depth:
            depth -= 1
            if depth and depth % MAX_NESTING_DEPTH == 0:
                _load("".join(fragment_stack.pop()) + text[offset : token.end()])
                offset = token.end()
    if depth:
        raise ValueError("a bracket is never closed")
    return _load("".join(fragment_stack.pop()) + text[offset:])


def _load(text: str):
    return json.loads(
        text,
        parse_int=_parse_integer,
        parse_float=_parse_double,
        parse_constant=_reject_constant,
    )


def _parse_integer(written: str) -> int | float:
    fits_bigint = (
        len(written.lstrip("-")) <= _BIGINT_DIGITS and -(2**63) <= int(written) < 2**63
    )
    return int(written) if fits_bigint else _parse_double(written)


def _parse_double(written: str) -> float:
    return max(-sys.float_info.max, min(float(written), sys.float_info.max))


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")
