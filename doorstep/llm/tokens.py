"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs about a hundred times a text's size in memory. Long texts are therefore encoded
in overlapping chunks, and adjacent encodings are spliced where they align.

Tokenizers first split a text into words, from left to right, and encode each word independently.
The left chunk is thus correct except for its last few words, and the right chunk is correct from
any word boundary it shares with the full text. A *splice point* is such a boundary, a safe distance
from the left chunk's end, after which both encodings agree for two more words. If an overlap
contains no splice point, it is doubled.
"""

from __future__ import annotations

import os
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cached_property, partial
from itertools import accumulate, chain
from pathlib import Path
from typing import NamedTuple, Protocol

import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from doorstep.llm.batches import TextFunction, map_texts

_MIN_MATCHING_WORDS = 2
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64

# The byte-level pre-tokenization pattern, and the Unicode mapping for non-printable bytes.
_BYTE_LEVEL_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_TO_UNICODE = {
    byte: 256 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class EncodedChunk(Protocol):
    """The token ids of a chunk and their character offsets."""

    ids: list[int]

    def start_of(self, token_idx: int) -> int:
        """Return the start offset of the token, or failing that, of its word."""

    def opens_word(self, token_idx: int) -> bool:
        """Return whether the token starts a word. Not defined for the first token."""


class Vocabulary(Protocol):
    margin: int
    """The number of trailing characters that may be mistokenized, e.g. a partial special token."""

    def encode(self, text: str) -> EncodedChunk: ...


class _LibraryEncoding(NamedTuple):
    ids: list[int]
    start_of: Callable[[int], int]
    opens_word: Callable[[int], bool]


class _WordEncoding:
    """The encoding of a word sequence. Offsets are computed lazily, when searching for a splice point."""

    def __init__(self, words: list[str], tokens: list[tuple[int, ...]]) -> None:
        self._words, self._tokens = words, tokens
        self.ids = list(chain.from_iterable(tokens))

    @cached_property
    def _first_tokens(self) -> list[int]:
        return list(accumulate(map(len, self._tokens), initial=0))

    @cached_property
    def _first_chars(self) -> list[int]:
        return list(accumulate(map(len, self._words), initial=0))

    def _word_of(self, token_idx: int) -> int:
        return bisect_right(self._first_tokens, token_idx) - 1

    def start_of(self, token_idx: int) -> int:
        return self._first_chars[self._word_of(token_idx)]

    def opens_word(self, token_idx: int) -> bool:
        return self._first_tokens[self._word_of(token_idx)] == token_idx


class _WordTokenCache(dict):
    """Caches a byte-level model's token ids by word. The cache is cleared when full.

    A word with a character newer than Python's Unicode tables raises ``KeyError``: the library may
    classify that character differently, and so split the text elsewhere.
    """

    def __init__(self, model: Model, size: int) -> None:
        self._model, self._ids = model, list(range(size))

    def __missing__(self, word: str) -> tuple[int, ...]:
        if not word.isprintable() and "Cn" in map(unicodedata.category, word):
            raise KeyError(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        ids = tuple(
            [self._ids[token.id] for token in self._model.tokenize(byte_level_word)]
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class JsonVocabulary:
    """A tokenizer loaded from a ``tokenizers`` ``.json`` file.

    The library spends most of its time tracking byte offsets. For a plain byte-level tokenizer,
    the underlying model is therefore called directly and the result is cached per word.
    """

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.margin = max(map(len, self._special), default=0)
        splitter = tokenizer.pre_tokenizer
        is_plain = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        size = max(tokenizer.get_vocab().values()) + 1
        self._words = (
            _WordTokenCache(tokenizer.model, size)
            if is_plain and tokenizer.normalizer is None
            else None
        )

    def encode(self, text: str) -> EncodedChunk:
        if self._words is not None and not any(map(text.__contains__, self._special)):
            words = _BYTE_LEVEL_WORD.findall(text)
            with suppress(KeyError):
                return _WordEncoding(words, list(map(self._words.__getitem__, words)))
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return _LibraryEncoding(
            encoding.ids,
            lambda i: encoding.token_to_chars(i)[0],
            lambda i: encoding.token_to_word(i) != encoding.token_to_word(i - 1),
        )


class SentencePieceVocabulary:
    """A tokenizer loaded from a ``sentencepiece`` ``.model`` file. Pieces must not span words."""

    margin = 16

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, text: str) -> EncodedChunk:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        return _LibraryEncoding(
            encoding["ids"],
            lambda i: offsets[i][0],
            lambda i: pieces[i].startswith("▁") and not pieces[i - 1].endswith("▁"),
        )


def load_vocabulary(path: str) -> Callable[[], Vocabulary]:
    """Read a tokenizer file on the driver and return a factory for tasks to call.

    Relative paths are resolved against ``TOKENIZER_DIR``.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    classes_by_suffix = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
    if file.suffix not in classes_by_suffix:
        raise ValueError(
            f"{file} is neither a tokenizers .json nor a sentencepiece .model"
        )
    return partial(classes_by_suffix[file.suffix], file.read_bytes())


def _find_word_starts(
    chunk: EncodedChunk, shift: int, start: int, end: int
) -> dict[int, int]:
    """Map the character offset (plus ``shift``) of each word in a range to its first token index."""
    first, stop = (
        bisect_left(range(len(chunk.ids)), pos, key=chunk.start_of)
        for pos in (start, end)
    )
    return {
        chunk.start_of(i) + shift: i
        for i in range(max(1, first), stop)
        if chunk.opens_word(i)
    }


def _find_splice_point(
    left: EncodedChunk, consumed: int, right: EncodedChunk, shift: int, width: int
) -> tuple[int, int] | None:
    """Return the left and right token indices of a splice point, or ``None`` if there is none.

    Searches the first ``width`` characters of ``right``, which starts at offset ``shift`` in ``left``.
    """
    left_starts = _find_word_starts(left, 0, shift, shift + width)
    right_starts = _find_word_starts(right, shift, 0, width)
    common = [
        (i, right_starts[pos])
        for pos, i in left_starts.items()
        if pos in right_starts and i >= consumed
    ]
    for (left_start, right_start), (left_end, right_end) in reversed(
        list(zip(common, common[_MIN_MATCHING_WORDS:]))
    ):
        if left.ids[left_start:left_end] == right.ids[right_start:right_end]:
            return left_start, right_start
    return None


def encode_in_chunks(
    vocabulary: Vocabulary, text: str, chunk_chars: int, overlap: int
) -> Iterator[list[int]]:
    """Yield the same token ids as encoding the whole text, roughly one chunk at a time."""
    start, end = 0, chunk_chars + overlap
    left, consumed = vocabulary.encode(text[:end]), 0
    width = overlap
    while end < len(text):
        next_start = end - width
        next_end = end + chunk_chars
        right = vocabulary.encode(text[next_start:next_end])
        if splice_point := _find_splice_point(
            left, consumed, right, next_start - start, width - vocabulary.margin
        ):
            yield left.ids[consumed : splice_point[0]]
            start = next_start
            end = next_end
            left = right
            consumed = splice_point[1]
            width = overlap
        else:
            end, width = end + width, 2 * width
            left = vocabulary.encode(text[start:end])
    yield left.ids[consumed:]


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = 16_384, overlap: int = 128
) -> DataFrame:
    """Add ``n_tokens``, the token count that the tokenizer's library would return for the whole text.

    No special tokens are added, and special strings in a text get the library's default handling.
    Null and empty texts count as 0. Every row is counted independently, including duplicates and
    rows with a null id. An existing ``n_tokens`` column is replaced, and empty input gives empty
    output. Words are never split, so a very long word increases the size of its chunk.
    """
    if not 1 <= overlap <= chunk_chars:
        raise ValueError("overlap must be between 1 and chunk_chars")
    vocabulary_factory = load_vocabulary(tokenizer)

    def make_token_counter() -> TextFunction:
        vocabulary = vocabulary_factory()

        def count(text: str) -> int:
            return sum(
                map(len, encode_in_chunks(vocabulary, text, chunk_chars, overlap))
            )

        return lambda texts: [count(text.decode(errors="replace")) for text in texts]

    return docs.withColumn("n_tokens", map_texts("text", make_token_counter, "long"))
