"""Tokenize batches of texts into words and word n-grams, represented as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_SPACE, _TAB, _CARRIAGE_RETURN = 0x20, 0x09, 0x0D


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last range."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``target_bytes`` of text, not counting each slice's last row."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        _, first_rows, row_counts = np.unique(
            starts // target_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, first_rows, row_counts)


class TokenizedBatch:
    """A batch of texts split into words on ASCII whitespace. Words are indexed across the whole batch.

    ``bytes`` holds the concatenated texts, each beginning at its ``text_offsets`` entry and followed by a space.
    ``starts`` and ``ends`` are word offsets into it. Text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.text_offsets = lengths_to_offsets(
            pc.binary_length(padded_texts).to_numpy()
        )
        self.bytes = np.frombuffer(
            padded_texts.buffers()[2], np.uint8, self.text_offsets[-1]
        )
        self._in_word = (self.bytes != _SPACE) & (
            (self.bytes < _TAB) | (self.bytes > _CARRIAGE_RETURN)
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self._in_word, prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return (self.bounds[1:][self.text_of] - np.arange(len(self))).astype(np.int32)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        byte_offsets = np.repeat(
            self.starts - 8 * chunk_offsets[:-1], chunk_counts
        ) + 8 * np.arange(chunk_offsets[-1])
        bytes_left = (np.repeat(self.ends, chunk_counts) - byte_offsets).astype(
            np.uint64
        )
        uint64_view = np.ndarray(
            len(self.bytes), "<u8", np.pad(self.bytes, (0, 8)), strides=(1,)
        )
        chunks = uint64_view[byte_offsets] << (64 - 8 * np.minimum(bytes_left, 8))
        return mix64(
            np.add.reduceat(
                mix64(chunks + bytes_left * GOLDEN_RATIO_64), chunk_offsets[:-1]
            )
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at the end of its text."""
        padded = np.pad(self.hashes, (0, width))
        rolling_hashes = np.zeros(len(self), np.uint64)
        for shift in range(width):
            rolling_hashes *= _FIRST_MULTIPLIER
            np.add(
                rolling_hashes,
                padded[shift : shift + len(self)],
                out=rolling_hashes,
                where=self.remaining > shift,
            )
        return mix64(rolling_hashes)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each given word range, joined by single spaces."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        joined = np.where(self._in_word, self.bytes, np.uint8(_SPACE))[
            keep_mask
        ].tobytes()
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return (
            joined[lo : hi - 1]
            for lo, hi in zip(
                offsets[starts].tolist(), offsets[starts + lengths].tolist()
            )
        )


class NGrams:
    """The n-grams of ``width`` words in a batch. With ``keep_short``, a shorter non-empty text counts as one n-gram.

    ``keys`` holds the distinct hashes in ascending order. The n-gram at word ``positions[i]`` is ``keys[key_at[i]]``.
    """

    def __init__(self, words: TokenizedBatch, width: int, keep_short: bool) -> None:
        self.words = words
        is_ngram_start = words.remaining >= width
        if keep_short:
            is_ngram_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        self.positions = np.flatnonzero(is_ngram_start)
        self.keys, self.key_at = np.unique(
            words.window_hashes(width)[self.positions], return_inverse=True
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, key index and count of each distinct n-gram per text, ordered by text."""
        stride = max(len(self.keys), 1)
        flat_indices, counts = np.unique(
            self.words.text_of[self.positions] * stride + self.key_at,
            return_counts=True,
        )
        return *np.divmod(flat_indices, stride), counts
