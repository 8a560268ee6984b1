"""Memory-bounded tokenization that produces exactly the same ids as encoding each text in one call.

A tokenizer needs about 100 times the memory of its input, so large texts are encoded in overlapping
chunks, which are spliced where their tokens provably align. Tokenizers are loaded from ``tokenizers``
library files and run without adding special tokens, truncating or padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Encoding, Tokenizer

from statloom.llm.arrays import lengths_to_offsets, concat_ranges
from statloom.llm.words import split_at_offsets

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
MAX_CACHE_BYTES = 64 << 20
BYTES_PER_CALL = 1 << 18
WORDS_PER_CALL = 500
_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
)
# Cases where a word's tokens could depend on its neighbours: contractions, digits, accents and repeated whitespace.
_PROBE_TEXT = (
    "It's  2024, isn't it?\n\n  Café 3.14\t(x)\r\nend. \n'll    a.\nB of the,'s e.g..."
)


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load the tokenizer file ``name`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word, provided this gives the same ids on a probe text.

    By default the cache lasts for one task. Workers keep their copy of a broadcast between tasks, so
    passing a broadcast of an empty list as ``memory`` lets each worker reuse its cache for a whole stage.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
        memory: Broadcast | None = None,
    ):
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        if tokenizer.truncation or tokenizer.padding:
            tokenizer = Tokenizer.from_str(tokenizer.to_str())
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._margin = 4 + max(map(len, special_tokens), default=0)
        self._memory, self._own_memory = None, []
        probe = "  ".join([_PROBE_TEXT, *special_tokens, "end"])
        self._words_stand_alone = (
            self._by_words([probe.encode()])[0].tolist() == self._encode(probe).ids
        )
        self._memory = memory

    def counts(self, texts: Sequence[bytes]) -> list[int]:
        """Count the tokens in each text, without holding all the ids of a multi-chunk text in memory at once."""
        short_counts = map(
            len, self.ids([text for text in texts if len(text) <= self.chunk_chars])
        )
        return [
            (
                next(short_counts)
                if len(text) <= self.chunk_chars
                else sum(map(len, self.spliced(text)))
            )
            for text in texts
        ]

    def ids(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return (
            self._by_words(texts)
            if self._words_stand_alone
            else [self._whole(text) for text in texts]
        )

    def spliced(self, text: bytes) -> Iterator[list[int]]:
        """Yield the token ids of a text, one chunk at a time.

        The tokenizer splits its input into words from left to right and encodes each word independently. A chunk
        that shares a word start with the full text therefore matches its encoding from there until shortly
        before the chunk ends. The first chunk is valid from the beginning, and each later one is spliced in at
        a word start that it shares with the valid part of the previous chunk. If the overlap contains none, the
        previous chunk is extended to double the overlap.
        """
        chars = text.decode(errors="replace")
        start = 0
        end = self.chunk_chars
        overlap = self.overlap_chars
        first_token = 0
        valid_from, chunk = 0, self._encode(chars[:end])
        while end < len(chars):
            next_start = end - overlap
            next_end = end + self.chunk_chars
            next_chunk = self._encode(chars[next_start:next_end])
            splice_point = self._seam(
                chunk, next_chunk, next_start - start, overlap, valid_from
            )
            if splice_point is None:
                end, overlap = end + overlap, 2 * overlap
                chunk = self._encode(chars[start:end])
                continue
            yield chunk.ids[first_token : splice_point[0]]
            start = next_start
            end = next_end
            overlap = self.overlap_chars
            chunk = next_chunk
            _, first_token, valid_from = splice_point
        yield chunk.ids[first_token:]

    def _seam(
        self, left: Encoding, right: Encoding, shift: int, overlap: int, valid_from: int
    ) -> tuple[int, int, int] | None:
        """Find a splice point: a complete word that both chunks encode identically.

        Return the index of its first token in each chunk and its character offset in the right chunk, or None.
        A chunk boundary may have split a special token within the margin and changed the preceding word or two.
        """
        low = max(self._margin, valid_from - shift)
        high = overlap - self._margin
        left_starts = _word_starts(
            left, reversed(range(len(left))), low + shift, high + shift
        )
        right_starts = _word_starts(right, range(len(right)), low, high)
        for start, next_start in reversed(list(pairwise(sorted(left_starts)[:-1]))):
            if start - shift in right_starts and next_start - shift in right_starts:
                left_ids = left.ids[left_starts[start] : left_starts[next_start]]
                if (
                    left_ids
                    == right.ids[
                        right_starts[start - shift] : right_starts[next_start - shift]
                    ]
                ):
                    return (
                        left_starts[start],
                        right_starts[start - shift],
                        start - shift,
                    )
        return None

    def _by_words(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, encoding each distinct word once with its leading whitespace."""
        joined = b"".join(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _word_ends(joined)
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        words = split_at_offsets(joined, offsets).dictionary_encode()
        encoded = self._recall(words.dictionary)
        token_offsets = encoded.offsets.to_numpy()
        word_indices = words.indices.to_numpy()
        lengths = np.diff(token_offsets)[word_indices]
        ids = encoded.values.to_numpy()[
            concat_ranges(token_offsets[word_indices], lengths)
        ]
        return [
            ids[start:end]
            for start, end in pairwise(
                lengths_to_offsets(lengths)[np.searchsorted(offsets, text_starts)]
            )
        ]

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        cache = self._memory.value if self._memory else self._own_memory
        if sum(batch.nbytes for batch in cache) > MAX_CACHE_BYTES:
            cache.clear()
        cache_table = pa.Table.from_batches(cache, _CACHE_SCHEMA)
        positions = pc.index_in(cache_table["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)

        encoded = list(
            map(
                self._encode_words,
                batched(words.take(misses).to_pylist(), WORDS_PER_CALL),
            )
        )
        ids, lengths = map(
            np.concatenate, zip((np.empty(0, "<u4"), np.empty(0, int)), *encoded)
        )
        new_ids = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids)
        cache.append(
            pa.record_batch([words.take(misses), new_ids], schema=_CACHE_SCHEMA)
        )
        all_ids = pa.concat_arrays(
            [*cache_table["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        if sum(map(len, words)) > BYTES_PER_CALL:
            ids_per_word = list(map(self._whole, words))
            return np.concatenate(ids_per_word), np.array(list(map(len, ids_per_word)))
        decoded_words = [word.decode(errors="replace") for word in words]
        encoding = self.tokenizer.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _whole(self, text: bytes) -> np.ndarray:
        return np.concatenate([np.array(ids, "<u4") for ids in self.spliced(text)])

    def _encode(self, chars: str) -> Encoding:
        return self.tokenizer.encode(chars, add_special_tokens=False)


def _word_starts(
    encoding: Encoding, tokens: Iterator[int], low: int, high: int
) -> dict[int, int]:
    """Map each word start offset in ``[low, high]`` to its first token, scanning ``tokens`` until out of range."""
    starts: dict[int, int] = {}
    for token in tokens:
        offset = encoding.token_to_chars(token)[0]
        if not low <= offset <= high:
            if starts:
                break
        elif token and encoding.token_to_word(token) != encoding.token_to_word(
            token - 1
        ):
            # One character can be normalised into two words; only the first of them starts at its offset.
            if encoding.token_to_chars(token - 1)[1] <= offset:
                starts[offset] = token
    return starts


def _word_ends(data: bytes) -> np.ndarray:
    """Return a mask of unambiguous word ends: before whitespace, or between a letter and a period or comma."""
    codes = np.frombuffer(b"  " + data + b" ", np.uint8)
    prev2 = codes[:-2]
    prev = codes[1:-1]
    curr = codes[2:]
    # UTF-8 lead bytes C3 to DF start code points U+00C0 to U+07FF, none of which is whitespace.
    after_non_space = ((prev > 0x20) & (prev < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    after_letter = (prev | 0x20) - ord("a") < 26
    return after_non_space & (
        (curr == ord(" ")) | (curr == ord("\n"))
    ) | after_letter & ((curr == ord(".")) | (curr == ord(",")))
