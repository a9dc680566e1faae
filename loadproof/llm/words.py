"""Word and character tokenization within a task. Each distinct word is processed once per chunk."""

import unicodedata
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadproof.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    reduce_segments,
    slice_by_budget,
)

# Amount of text a task processes at a time, which bounds its memory use.
CHUNK_BYTES = 3 << 20

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words hashed per batch, sized so that intermediate values fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14

# Unicode classifies these as punctuation, but they are rare in ordinary prose.
_MARKUP_CHARS = "#%&*/@\\_{}"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary entry, over the words of each text."""
        return reduce_segments(word_values[self.codes], self.offsets)


class CharClass(IntEnum):
    """Character classes. Letters from caseless scripts are treated as lowercase."""

    LOWER, UPPER, MARK, DIGIT, PUNCTUATION, SYMBOL = range(6)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that group the texts into chunks of about `CHUNK_BYTES`, without splitting any text."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace (U+0009 to U+000D and space), dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string's bytes."""
    data, offsets = to_byte_buffer(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash sorted, non-overlapping byte spans like `hash_strings`. Hashing is vectorized for spans up to 16 bytes."""
    uint64_windows = np.ndarray(
        len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
    )
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _HASH_BATCH_SIZE):
        batch_starts, batch_sizes, batch_hashes = (
            values[i : i + _HASH_BATCH_SIZE] for values in (starts, sizes, hashes)
        )
        low, high = (
            uint64_windows[batch_starts + offset]
            & _LOW_BYTE_MASKS.take(batch_sizes - offset, mode="clip")
            for offset in (0, 8)
        )
        batch_hashes[:] = mix64(
            mix64(mix64(low + GOLDEN_RATIO_64) + high) + batch_sizes.view(np.uint64)
        )
    long_indices = np.flatnonzero(sizes > 16)
    bounds = np.column_stack(
        [starts[long_indices], starts[long_indices] + sizes[long_indices]]
    )
    spans = from_byte_buffer(data, np.append(bounds, len(data))).take(
        2 * np.arange(len(long_indices))
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans.to_numpy(zero_copy_only=False)), np.uint64
    )
    return hashes


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offset of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings and the offset of each string."""
    utf32_bytes = to_byte_buffer(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the `CharClass` of each code point."""
    table = np.bincount(code_points)
    present = np.flatnonzero(table)
    table[present] = [_classify_char(chr(code_point)) for code_point in present]
    return table.astype(np.uint8)[code_points]


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CharClass.UPPER
    class_by_category = {
        "L": CharClass.LOWER,
        "M": CharClass.MARK,
        "N": CharClass.DIGIT,
        "P": CharClass.PUNCTUATION,
    }
    return (
        CharClass.SYMBOL
        if character in _MARKUP_CHARS
        else class_by_category.get(category[0], CharClass.SYMBOL)
    )


def character_ngrams(
    words: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash of every character n-gram, for each length in ascending order.

    Words are padded with a space on each side to mark their boundaries. The padding is not emitted as a unigram.
    """
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("", words, "", " ")
    )
    word_ids = sizes_to_segment_ids(np.diff(offsets)).astype(np.int32)
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for length in range(1, lengths.stop):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + code_points[length - 1 :]
        if length in lengths:
            start_word_ids = word_ids[: len(hashes)]
            within_word = (
                start_word_ids == word_ids[length - 1 :]
                if length > 1
                else code_points != SPACE
            )
            yield start_word_ids[within_word], hashes[within_word]
