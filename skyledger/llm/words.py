"""Tokenise batches of texts into words and shingles, each identified by a 64-bit hash."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    to_contiguous_array,
    ranges,
    run_start_mask,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

# Intermediate arrays are about 30 times the size of the text, so small batches help them fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``TEXT_BATCH_BYTES`` of text. Individual texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(cumulative_bytes // TEXT_BATCH_BYTES)),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)


def _polynomial_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of every sliding window of ``length`` values by recursive doubling."""
    if length == 1:
        return hashes
    half = length // 2
    half_hashes = _polynomial_hashes(hashes, half)
    window_hashes = (
        half_hashes[:-half] * pow(GOLDEN_RATIO_64, half, 1 << 64) + half_hashes[half:]
    )
    return (
        window_hashes[:-1] * GOLDEN_RATIO_64 + hashes[length - 1 :]
        if length % 2
        else window_hashes
    )


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete n-gram of ``length`` tokens."""
    return mix64(_polynomial_hashes(hashes, length))


class TokenBatch:
    """A batch of texts split into tokens on separator bytes, with A-Z lower-cased. A null text has no tokens.

    ``raw`` holds the texts' UTF-8 bytes with a newline after each; ``text_starts`` and ``starts`` are offsets into it.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        binary_texts = (
            to_contiguous_array(texts).cast(pa.large_binary()).fill_null(empty)
        )
        _, offsets, content = pc.binary_join_element_wise(
            binary_texts, empty, newline
        ).buffers()
        self.text_starts = np.frombuffer(offsets, np.int64, len(binary_texts) + 1)
        self.raw = np.frombuffer(content, np.uint8, self.text_starts[-1])

        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        normalised_bytes = self.raw.tobytes().translate(translation_table) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(normalised_bytes, np.uint8) != ord(" "), prepend=False
            )
        )
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._eight_bytes = np.ndarray(
            len(normalised_bytes) - 7, "<u8", normalised_bytes, strides=1
        )
        self.hashes = Ragged(
            self._word_hashes(), np.searchsorted(self.starts, self.text_starts)
        )

    @classmethod
    def normalised(cls, texts: pa.Array | pa.ChunkedArray) -> TokenBatch:
        """Tokenise with Unicode lower-casing, splitting on both whitespace and ASCII punctuation."""
        return cls(pc.utf8_lower(texts), WHITESPACE + PUNCTUATION)

    def _word_hashes(self) -> np.ndarray:
        prefixes = (
            self._eight_bytes[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix64(prefixes + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_tokens = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_tokens] - 1) // 8
        token_idx = np.repeat(long_tokens, chunk_counts)
        offsets = 8 * ranges(np.ones_like(chunk_counts), chunk_counts)
        chunks = (
            self._eight_bytes[self.starts[token_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[token_idx] - offsets, 8)]
        )
        chunk_hashes = mix64(chunks ^ mix64(offsets.view(np.uint64)))
        hashes[long_tokens] += np.add.reduceat(
            chunk_hashes, np.cumsum(chunk_counts) - chunk_counts
        )
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ``length``-byte prefix hashes of tokens at least that long (``length`` <= 8)."""
        positions = np.flatnonzero(self.lengths >= length)
        return positions, mix64(
            self._eight_bytes[self.starts[positions]] & _LOW_BYTE_MASKS[length]
        )

    def words_left(self) -> np.ndarray:
        """Return the number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.hashes.bounds[1:], self.hashes.sizes) - np.arange(
            len(self.starts)
        )

    def shingle_sets(self, length: int) -> Ragged:
        """Return the sorted, distinct hashes of each text's ``length``-token shingles.

        A shorter text yields a single shingle, and an empty text yields none.
        """
        tokens = self.hashes
        shingles = np.zeros_like(tokens.values)
        full_ngrams = ngram_hashes(tokens.values, length)
        shingles[: len(full_ngrams)] = full_ngrams
        is_valid = self.words_left() >= length
        for size in range(1, length):
            short_rows = np.flatnonzero(tokens.sizes == size)
            shingles[tokens.bounds[short_rows]] = ngram_hashes(
                tokens.take(short_rows).values, size
            )[::size]
            is_valid[tokens.bounds[short_rows]] = True
        return Ragged(shingles, tokens.bounds).keep(is_valid).distinct()


def hash_in_batches(
    texts: pa.ChunkedArray, hash_fn: Callable[[TokenBatch], Ragged]
) -> Ragged:
    """Compute ``hash_fn(TokenBatch(texts))``, holding only one batch's intermediate arrays in memory at a time."""
    results = [
        hash_fn(TokenBatch(batch["text"]))
        for batch in split_text_batches(pa.table({"text": texts}).to_batches())
    ]
    return Ragged.from_rows(
        [result[row] for result in results for row in range(len(result))], np.uint64
    )
