"""Vectorized word tokenization for batches of texts, without allocating a Python object per token."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from statloom.llm.arrays import mix64, lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWERCASE_TABLE = bytes(range(256)).lower()
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_LENGTH_SALTS = mix64(np.arange(17))


@dataclass(frozen=True)
class TokenizedTexts:
    """A flat array of tokens from a batch of texts, with ASCII letters lowercased unless ``keep_case`` is set.

    The tokens of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.
    """

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        keep_case: bool = False,
    ) -> TokenizedTexts:
        """Tokenize ``texts`` on runs of ``separators``, which must be ASCII and include the space character."""
        joined = b" ".join([b"", *texts, b""])
        token_mask = np.frombuffer(
            joined.translate(bytes(code not in separators for code in range(256))), bool
        )
        edges = np.flatnonzero(token_mask[1:] != token_mask[:-1]).reshape(-1, 2)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        token_bytes = joined.translate(
            None if keep_case else _LOWERCASE_TABLE, separators
        )
        values = split_at_offsets(
            token_bytes, lengths_to_offsets(edges[:, 1] - edges[:, 0])
        )
        return cls(
            values, np.searchsorted(edges[:, 0], text_starts), edges, text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def byte_range(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token spans to start and end byte offsets within their source texts."""
        base = self.text_starts[self.text_of(starts)]
        return self.edges[starts, 0] - base, self.edges[ends - 1, 1] - base

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens, returning the token ids and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_strings(self.values)


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` at the given offsets without copying it."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Strings up to 16 bytes are mixed as two uint64s; longer ones use XXH3."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    padded = b"".join([data or b"", bytes(8)])
    # View the buffer as overlapping uint64 windows, one per byte offset.
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    hashes = mix64(
        (windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip"))
        ^ _LENGTH_SALTS.take(lengths, mode="clip")
    )
    over_8_bytes = np.flatnonzero(lengths > 8)
    tails = windows[starts[over_8_bytes] + 8] & _PREFIX_MASKS.take(
        lengths[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = mix64(hashes[over_8_bytes] ^ tails)
    over_16_bytes = np.flatnonzero(lengths > 16)
    hashes[over_16_bytes] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.take(over_16_bytes).to_numpy(False)),
        np.uint64,
    )
    return hashes
