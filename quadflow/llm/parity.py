"""Parity sketches of shingle sets, which provide two bounds for filtering candidates in a similarity join.

Each shingle flips the bits selected by its hash, so shared shingles cancel out when two sketches are compared. Every
difference between the sketches comes from a shingle in the symmetric difference of the sets, so their Hamming
distance, in bits or in blocks, is a lower bound on its size.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quadflow.llm import ragged
from quadflow.llm.texts import hash_windows, hash_words, mix64, split_words

_BITS_PER_SHINGLE = 4
_SPARE_BLOCKS = 16
_FULL_BLOCK = 15
# Shingling uses more than ten times as much memory as the input text.
_SHINGLED_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Similarity:
    """Match shingle sets whose Jaccard similarity is at least `threshold`. `words` is the shingle size."""

    words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as 64-bit hashes."""
        shingles, offsets = self._shingles(texts)
        return ragged.to_list_array(shingles.view(np.int64), offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each set's `size`, 128-bit `fingerprint` and join `keys`. Matching sets share at least one key."""
        shingles, offsets = self._shingles(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        keys = self._join_keys(shingles, offsets)
        return ragged.to_struct_array(
            size=np.diff(offsets),
            fingerprint=pa.array(fingerprints, pa.binary()),
            keys=keys,
        )

    def merge_linked(
        self, texts: pa.Array, labels: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Compare the first `num_probes` texts with all later ones and merge matching clusters under the lowest label.

        Exact comparison runs only on sets from different clusters that pass the Hamming distance filter.
        """
        shingle_sets = []
        for start, end in ragged.slices(
            pc.binary_length(texts).to_numpy(), _SHINGLED_BYTES
        ):
            shingles, offsets = self._shingles(texts[start:end])
            shingle_sets += np.split(shingles.view(np.int64), offsets[1:-1])
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        sketches = _build_bit_sketches(shingle_sets)
        labels = labels.copy()
        numerator, denominator = self.threshold.as_integer_ratio()
        for probe in range(num_probes):
            others = probe + 1 + np.flatnonzero(labels[probe + 1 :] != labels[probe])
            max_diffs = (
                (sizes[probe] + sizes[others])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            is_candidate = (
                np.bitwise_count(sketches[others] ^ sketches[probe]).sum(axis=1)
                <= max_diffs
            )
            for other, max_diff in zip(others[is_candidate], max_diffs[is_candidate]):
                low, high = sorted((labels[probe], labels[other]))
                if (
                    low != high
                    and len(
                        np.setxor1d(
                            shingle_sets[probe], shingle_sets[other], assume_unique=True
                        )
                    )
                    <= max_diff
                ):
                    labels[labels == high] = low
        return labels

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct shingle hashes per text and their offsets. Short texts are padded to one shingle."""
        words, word_offsets = split_words(pc.ascii_lower(texts))
        word_counts = np.diff(word_offsets)
        starts = ragged.lengths_to_offsets(np.maximum(word_counts, self.words))
        padded = np.zeros(starts[-1], np.uint64)
        padded[ragged.ranges(starts[:-1], word_counts)] = hash_words(words)

        window_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        shingles = hash_windows(padded, self.words)[
            ragged.ranges(starts[:-1], window_counts)
        ]
        offsets = ragged.lengths_to_offsets(window_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx = ragged.changes(shingles, offsets)
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def _join_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build join keys from sketch blocks using the pigeonhole principle.

        Set sizes between consecutive powers of two form a band with a fixed number of 64-bit blocks per sketch. Each
        shingle is XORed into one block. Two sets are joined in the larger set's band, so a set is also sketched for
        every higher band that could contain a match. If two sets differ in at most d shingles, at most d blocks differ,
        so under any shared block ordering the first equal block is among the first d + 1 of each. Blocks with the most
        shingles come first, because unrelated texts are least likely to share them.
        """
        sizes = np.diff(offsets)
        min_band = np.frexp(sizes)[1]
        max_band = np.frexp(sizes + self._most_difference(sizes))[1]
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_idx = np.repeat(np.arange(len(sizes)), band_counts)
        bands = ragged.ranges(min_band, band_counts)
        block_counts = self._most_difference(2**bands) * 5 // 4 + _SPARE_BLOCKS
        block_offsets = ragged.lengths_to_offsets(block_counts)

        # The high bits select the block, so the sorted shingles of each block are contiguous.
        hashes = shingles[ragged.ranges(offsets[set_idx], sizes[set_idx])]
        blocks = (hashes >> 32).view(np.int64) * np.repeat(
            block_counts, sizes[set_idx]
        ) >> 32
        block_sizes = np.bincount(
            blocks + np.repeat(block_offsets[:-1], sizes[set_idx]),
            minlength=block_offsets[-1],
        )
        prefix_xor = np.bitwise_xor.accumulate(np.insert(hashes, 0, 0))[
            ragged.lengths_to_offsets(block_sizes)
        ]
        parities = prefix_xor[1:] ^ prefix_xor[:-1]

        sort_keys = ragged.parent_indices(block_offsets) * (
            _FULL_BLOCK + 1
        ) - np.minimum(block_sizes, _FULL_BLOCK)
        key_counts = self._most_difference(sizes[set_idx]) + 1
        selected_blocks = np.argsort(sort_keys, kind="stable")[
            ragged.ranges(block_offsets[:-1], key_counts)
        ]
        block_ids = selected_blocks + np.repeat(
            (bands << 48) - block_offsets[:-1], key_counts
        )
        keys = (parities[selected_blocks] ^ mix64(block_ids)).view(np.int64)
        return ragged.to_list_array(
            keys,
            ragged.lengths_to_offsets(key_counts)[
                ragged.lengths_to_offsets(band_counts)
            ],
        )

    def _most_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator


def _build_bit_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of 64-bit words per set, flipping one bit for each shingle."""
    num_bits = 64 * (
        1 + _BITS_PER_SHINGLE * sum(map(len, shingle_sets)) // (64 * len(shingle_sets))
    )
    parities = (
        (np.bincount(shingles % num_bits, minlength=num_bits) & 1).astype(bool)
        for shingles in shingle_sets
    )
    return np.stack([np.packbits(parity) for parity in parities]).view(np.uint64)
