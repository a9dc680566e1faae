"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are stored as little-endian unsigned 32-bit integers in binary values, which Spark shuffles and slices cheaply.
"""

import re
import string
from codecs import charmap_decode
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from loadproof.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from loadproof.llm.words import (
    SPACE,
    to_byte_buffer,
    iter_chunk_slices,
    from_byte_buffer,
)

ID_BYTES = 4

# Each task clears its cache of encoded segments once the estimated size exceeds this limit.
_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120

# This byte never occurs in valid UTF-8, so it can serve as an end-of-text sentinel segment.
_END_BYTE = 0xFF

# Matches a UTF-8 word of letters from A to ÿ, with an optional leading space.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])+")

# UTF-8 lead byte of the two-byte characters from À to ÿ.
_ACCENTED_LEAD_BYTE = 0xC3

# Byte lookup table of punctuation that cannot follow a letter inside a special token such as <|end_of_text|>.
_IS_WORD_TERMINATOR = bytes(
    chr(byte) in string.punctuation and chr(byte) not in "|/_>" for byte in range(256)
)


class TextEncoder:
    """A caching encoder that produces the same ids as the tokenizer but encodes each distinct word only once.

    A byte-level tokenizer never merges across the start of a word, or from a letter into punctuation, so texts
    can be split at those boundaries into segments, most of which repeat. With any other tokenizer, each text is
    a single segment.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._alphabet = _build_byte_alphabet()
        self._by_words = _is_plain_byte_level(self._tokenizer)
        self._end = {bytes([_END_BYTE]): pack("<I", eos_id)}
        self._memo, self._memo_bytes = dict(self._end), 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, followed by the EOS id."""
        if self._memo_bytes > _CACHE_BYTES:
            self._memo, self._memo_bytes = dict(self._end), 0
        data, offsets = to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], _END_BYTE)
        offsets = offsets + np.arange(len(offsets))
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = is_boundary[offsets[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = from_byte_buffer(data, boundaries).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [
                self._memo.get(segment) or self._learn(segment)
                for segment in distinct_segments
            ],
            pa.large_binary(),
        )
        ids, id_offsets = to_byte_buffer(encoded.take(segments.indices))
        return from_byte_buffer(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def _learn(self, segment: bytes) -> bytes:
        if self._by_words and _LATIN_WORD.fullmatch(segment):
            # A single Latin word needs no pre-tokenization, so pass it directly to the BPE model.
            ids = [
                token.id
                for token in self._model.tokenize(
                    charmap_decode(segment, "strict", self._alphabet)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(segment.decode(), add_special_tokens=False).ids
        self._memo[segment] = packed = pack(f"<{len(ids)}I", *ids)
        self._memo_bytes += _CACHE_ENTRY_BYTES + len(segment) + len(packed)
        return packed


def tokenize(
    texts: DataFrame, tokenizer_file: str, eos_id: int, window_size: int
) -> DataFrame:
    """Encode each row's ``text``, append ``eos_id``, and split the result into full windows plus a remainder.

    Each piece keeps its source ``id`` and holds ``length`` token ``ids``, beginning at index ``start`` of a document
    with ``doc_tokens`` tokens. This bounds the row size regardless of text length. The tokenizer file is read only
    on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json, eos_id)
            for chunk in iter_chunk_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["id"][chunk],
                    encoder.encode(batch["text"][chunk]),
                    window_size,
                )

    return texts.mapInArrow(
        encode_batches, "id long, doc_tokens long, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, window_size: int
) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(encoded)
    token_counts = np.diff(offsets) // ID_BYTES
    piece_counts = -(-token_counts // window_size)
    doc_indices = sizes_to_segment_ids(piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window_size
    lengths = np.minimum(window_size, token_counts[doc_indices] - starts)
    ids = from_byte_buffer(data, sizes_to_offsets(lengths) * ID_BYTES).cast(pa.binary())
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "doc_tokens": token_counts[doc_indices],
            "start": starts,
            "length": lengths,
            "ids": ids,
        }
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[|/\w]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
    )


def _build_byte_alphabet() -> str:
    """Build the byte-to-character table: printable bytes map to themselves, the rest sequentially from U+0100."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if chr(byte) in alphabet else next(substitutes)) for byte in range(256)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a byte-level tokenizer always splits, regardless of wider context.

    Boundaries occur before a space or line feed that follows a visible character, before a space that precedes a
    visible character, after a line feed between two visible characters, and between a letter and punctuation.
    Only ASCII and À to ÿ are considered.
    """
    is_visible = (data > SPACE) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    lead_indices = np.flatnonzero(data == _ACCENTED_LEAD_BYTE)
    is_visible[lead_indices] = is_visible[lead_indices + 1] = True
    is_letter[lead_indices + 1] = ~np.isin(data[lead_indices + 1], list("×÷".encode()))
    is_space = data == SPACE
    is_line_feed = data == ord("\n")
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_WORD_TERMINATOR), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | is_line_feed)[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    return is_boundary
