"""Turning documents into pieces of token ids."""

import struct
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from tokenizers import Tokenizer

from tillmark.llm.batches import slices_by_count, make_text_udf

_ID_BYTES = 4
_REMEMBERED_WORDS = 500_000
_TRAILING_PUNCTUATION = b".,;:!?#$%&*"


class _WordTokenCache(dict[bytes, bytes]):
    """The packed ids of each word, encoded when it is first met."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize

    def encode(self, text: bytes) -> bytes:
        return _pack_token_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION).lower()
        if stem != word and stem[-1:].isalpha() and b"<" not in word:
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isalpha():
            # Small ASCII letters need no normalizing or splitting and go straight to the model.
            ids = _pack_token_ids([token.id for token in self.tokenize(word.decode())])
        else:
            ids = self.encode(word)
        if len(self) < _REMEMBERED_WORDS:
            self[word] = ids
        return ids


@dataclass
class TextEncoder:
    """A tokenizer of the ``tokenizers`` library that travels with the task.

    Attributes:
        definition: The content of its JSON file.
        end_id: The id that closes every document.
        by_word: Promises that the tokenizer lower-cases, drops white space, hands each run of
            letters to its model alone and has no special token without a ``<``. A task then encodes
            each different word once, which is several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "TextEncoder":
        """Read the definition here, so that executors need not see the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, text: bytes) -> bytes:
        """Return the packed ids of a UTF-8 text, closed by ``end_id``."""
        words = self._words
        parts = (
            map(words.__getitem__, text.split())
            if self.by_word
            else [words.encode(text)]
        )
        return b"".join(parts) + _pack_token_ids([self.end_id])

    @cached_property
    def _words(self) -> _WordTokenCache:
        return _WordTokenCache(Tokenizer.from_str(self.definition))


def tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, max_length: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for all of every document.

    Only a document of over ``max_length`` tokens is cut, and only its last piece may be shorter.
    ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text is the end id alone.
    Repeated rows give repeated pieces, and an empty table gives none.
    """

    def pieces(texts: pa.Array) -> list[list[bytes]]:
        return [
            [ids[run] for run in slices_by_count(len(ids), max_length * _ID_BYTES)]
            for ids in map(encoder.encode, texts.cast(pa.binary()).to_pylist())
        ]

    cut = make_text_udf(pieces, "array<binary>")
    return docs.select(
        "doc_id", posexplode(cut("text")).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"length(ids) div {_ID_BYTES} AS length",
        "ids",
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
