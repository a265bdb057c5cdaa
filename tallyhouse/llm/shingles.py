"""Word shingle sets and their partitioning into segments for the similarity join.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words, and a text without words yields none.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import lengths_to_offsets, splitmix64


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles, for exact comparison."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices.to_numpy()]

    def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
        shingles = word_hashes[: max(len(word_hashes) - length + 1, 0)]
        for offset in range(1, length):
            shingles = (
                splitmix64(shingles) + word_hashes[offset : offset + len(shingles)]
            )
        return splitmix64(shingles)

    ngram_hashes = hash_ngrams(hashes, width)
    for start, stop in pairwise(
        lengths_to_offsets(is_word.to_numpy(False))[tokens.offsets.to_numpy()].tolist()
    ):
        if stop - start < width:
            yield hash_ngrams(hashes[start:stop], stop - start)
        else:
            sorted_hashes = np.sort(ngram_hashes[start : stop - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


class Placement(NamedTuple):
    """A set's segment layout in one size band. A match in that band differs by at most ``differences`` shingles."""

    band: int
    is_guest: bool
    n_segments: int
    differences: int

    def segments(self, hashes: np.ndarray) -> np.ndarray:
        """Assign each shingle to a segment by range-partitioning its hash."""
        return ((hashes >> 32) * self.n_segments >> 32).astype(np.int64)

    def signatures(self, hashes: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Hash each segment's subset. The hash is additive, so deleting a shingle subtracts its hash."""
        sums = splitmix64(
            np.arange(self.n_segments, dtype=np.uint64) + (self.band + 1 << 32)
        )
        np.add.at(sums, segments, hashes)
        return sums


class SizeBands:
    """Set size ranges, wide enough that similar sets fall in the same or adjacent bands.

    A pair is compared in the smaller set's band. If the larger set is from the next band, it is marked ``is_guest``.
    """

    def __init__(self, threshold: Fraction):
        self.numerator, self.denominator = threshold.as_integer_ratio()
        self.floors = [1]
        while self.floors[-1] < 2**32:
            self.floors.append(
                math.ceil(self.floors[-1] * max(Fraction(3, 2), 1 / threshold))
            )

    def _differences(self, smaller_size: int) -> int:
        return smaller_size * (self.denominator - self.numerator) // self.numerator

    def placements(self, size: int) -> Iterator[Placement]:
        """Yield placements for a set's primary band, and the band below if it can hold a match. Empty sets have none."""
        primary_band = bisect_right(self.floors, size) - 1
        for band in (primary_band, primary_band - 1):
            max_size = self.floors[band + 1] - 1
            if band >= 0 and max_size * self.denominator >= size * self.numerator:
                # Extra segments let a set skip those that it shares with dissimilar sets.
                min_segments = self._differences(max_size) + 1
                yield Placement(
                    band,
                    band != primary_band,
                    min_segments + min_segments // 8 + 2,
                    self._differences(min(size, max_size)),
                )
