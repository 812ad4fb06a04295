"""Character n-gram extraction for batches of texts, and scoring with models stored as sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chargeatlas.llm.words import GOLDEN_RATIO_64, lengths_to_offsets

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 65536
_WINDOWS_PER_SLICE = 1 << 20
_MARK, _LETTER = 1, 2
_KINDS_BY_UNICODE_CATEGORY = {"M": _MARK, "L": _LETTER}


class NormalisedTexts:
    """Texts normalised to lowercase words of Unicode letters and marks, each followed by a space.

    Every remaining character is a prediction target. ``lengths`` holds the number of targets per text, and
    ``has_letter`` flags the texts that contain at least one letter.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        padded = [
            f"{' ' * (order - 1)}{(text or '').lower()} " for text in texts.to_pylist()
        ]
        starts = lengths_to_offsets(np.array([len(text) for text in padded]))[:-1]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        kind_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
        kind_lookup[unique_code_points] = [
            _KINDS_BY_UNICODE_CATEGORY.get(unicodedata.category(chr(cp))[0], 0)
            for cp in unique_code_points
        ]
        kinds = kind_lookup[code_points]
        is_predicted = (kinds | np.roll(kinds, 1)) > 0
        keep_mask = is_predicted.copy()
        keep_mask[starts[:, None] + np.arange(order - 1)] = True

        self.lengths = np.add.reduceat(is_predicted, starts, dtype=np.int64)
        self.has_letter = np.maximum.reduceat(kinds, starts) == _LETTER
        normalised = np.where(kinds > 0, code_points, np.uint32(ord(" ")))[keep_mask]
        self._windows = sliding_window_view(np.pad(normalised, (order - 1, 0)), order)
        self._is_predicted = is_predicted[keep_mask]
        self._text_of = np.repeat(
            np.arange(len(padded), dtype=np.int32), self.lengths + order - 1
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the distinct n-grams and each character's text index and n-gram index, in slices of bounded size."""
        for start in range(0, len(self._windows), _WINDOWS_PER_SLICE):
            chunk = slice(start, start + _WINDOWS_PER_SLICE)
            target_positions = np.flatnonzero(self._is_predicted[chunk])
            encoded = pa.array(
                hash_ngrams(self._windows[chunk])[target_positions]
            ).dictionary_encode()
            ngram_indices = encoded.indices.to_numpy()
            ngram_positions = np.empty(len(encoded.dictionary), np.int64)
            ngram_positions[ngram_indices] = target_positions
            yield self._windows[chunk][ngram_positions], self._text_of[chunk][
                target_positions
            ], ngram_indices


def decode_ngrams(ngrams: np.ndarray) -> pa.Array:
    """Decode each row of code points to a string."""
    return pa.array(
        np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}").ravel().tolist(),
        pa.string(),
    )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points."""
    hashes = np.full(len(ngrams), GOLDEN_RATIO_64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    return hashes


@dataclass(frozen=True)
class HashArray:
    """A lookup table backed by sorted hash keys and queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        # Append the maximum hash as a sentinel so that every search returns a valid index.
        unique_keys, key_indices = np.unique(
            np.append(keys, ~np.uint64(0)), return_inverse=True
        )
        return cls(unique_keys, np.bincount(key_indices, np.append(values, 0)))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and their sum per context. The remaining mass is the backoff weight."""

    probabilities: HashArray
    spent: HashArray

    @classmethod
    def of(
        cls, ngrams: Sequence[str], probabilities: np.ndarray, order: int
    ) -> CharacterModel:
        code_points = np.array(ngrams, f"<U{order}").view(np.uint32).reshape(-1, order)
        lengths = np.count_nonzero(code_points, axis=1)
        keys, contexts = np.zeros((2, len(code_points)), np.uint64)
        for length in range(1, order + 1):
            mask = lengths == length
            keys[mask] = hash_ngrams(code_points[mask, :length])
            contexts[mask] = hash_ngrams(code_points[mask, : length - 1])
        return cls(
            HashArray.of_sums(keys, probabilities),
            HashArray.of_sums(contexts, probabilities),
        )


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of each n-gram's last character given its context."""
    hashes_by_order = [
        [
            np.unique(hash_ngrams(part), return_inverse=True)
            for part in (ngrams[:, -length:], ngrams[:, -length:-1])
        ]
        for length in range(1, ngrams.shape[1] + 1)
    ]
    for model in models:
        probability = 1 / ALPHABET_SIZE
        for (keys, key_indices), (contexts, context_indices) in hashes_by_order:
            backoff_weight = 1 - model.spent.find(contexts)[context_indices]
            probability = (
                model.probabilities.find(keys)[key_indices]
                + backoff_weight * probability
            )
        yield -np.log2(probability)
