"""URL query string parsing."""

import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

_INVALID_PERCENT_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def query_parameters(url: str) -> Iterator[tuple[str, str | None]]:
    """Yield decoded (name, value) pairs in order; the value is None if there is no ``=``."""
    query = url.partition("#")[0].partition("?")[2]
    for param in query.split("&"):
        if param:
            name, separator, value = param.partition("=")
            yield _url_decode(name), _url_decode(value) if separator else None


def _url_decode(text: str) -> str:
    """Decode form encoding once; return text with a malformed escape or invalid UTF-8 unchanged."""
    if "%" not in text:
        return text.replace("+", " ")
    if _INVALID_PERCENT_ESCAPE.search(text):
        return text
    try:
        return unquote_plus(text, errors="strict")
    except UnicodeDecodeError:
        return text
