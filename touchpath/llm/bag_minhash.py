"""Bags of word shingles, and their BagMinHash signatures (Ertl, "BagMinHash", 2018).

Weights are discretised into levels 1, 2, 3 and so on. Every (shingle, level) pair has a Poisson
process of rate 1 whose points are each assigned to a random slot. A signature slot holds the
earliest point of any level within the bag's weights. Two bags therefore agree in a slot
with a probability of exactly their weighted Jaccard similarity, sum(min) / sum(max).

Levels are not simulated individually. They are grouped into a hierarchy of ranges (0, 1], (1, 2], (2, 4]
and so on, each with one process whose rate is its width, and random bits select a point's level within
its range. A process stops once it passes the bag's largest slot value, so a shingle costs
about one point per bit of its weight rather than one hash per slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchpath.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHashes,
    TokenizedTexts,
    mix64,
    segment_ids,
    concat_ranges,
)

# Bits per shingle hash. The other 16 hold the text index, so one sort orders up to 65,536 texts by text and shingle.
lsh_band_keys = 48


@dataclass(frozen=True)
class Bags:
    """``count`` multisets: bag ``owner[i]`` holds ``element[i]`` with integer ``weight[i]``. Sorted by bag."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_words: int) -> Bags:
        """Build a bag of lowercased word shingles per text. A text with too few words, or none, is one shingle."""
        tokens = TokenizedTexts.of(texts)
        shingle_counts = np.maximum(tokens.counts - shingle_words + 1, 1)
        lengths = np.repeat(np.minimum(tokens.counts, shingle_words), shingle_counts)
        hashes = SpanHashes(tokens.fingerprints(lower=True)).at(
            concat_ranges(tokens.firsts[:-1], shingle_counts), lengths
        )
        keys = segment_ids(shingle_counts).view(
            np.uint64
        ) << lsh_band_keys | hashes >> (64 - lsh_band_keys)
        keys, weights = np.unique(keys, return_counts=True)
        return cls(
            len(texts),
            (keys >> lsh_band_keys).view(np.int64),
            keys & np.uint64(2**lsh_band_keys - 1),
            weights,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.bincount(self.owner, self.weight, self.count).astype(np.int64)

    def units(self) -> np.ndarray:
        """Return one hash per unit of weight, ordered by bag, so that set overlap equals multiset overlap."""
        return mix64(
            np.repeat(self.element, self.weight)
            + concat_ranges(1, self.weight).view(np.uint64) * GOLDEN_GAMMA
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return each bag's signature: the earliest arrival time in each slot."""
        min_times = np.full((self.count, num_slots), np.inf)
        tier_counts = np.frexp(self.weight - 1)[1].astype(np.int64) + 1
        bag_idx, weight, tier = (
            np.repeat(self.owner, tier_counts),
            np.repeat(self.weight, tier_counts),
            concat_ranges(0, tier_counts),
        )
        seed = mix64(
            np.repeat(self.element, tier_counts)
            | (tier + 1).view(np.uint64) << lsh_band_keys
        )
        lower_bound = (1 << tier) >> 1
        width, residual_weight = np.maximum(lower_bound, 1), weight - lower_bound
        last_time, num_drawn = np.zeros(len(seed)), 0
        while len(seed):
            # Small bags need many points from each process, so double the number drawn on each pass.
            draw_idx = np.arange(num_drawn, max(2 * num_drawn, 1), dtype=np.uint64)[
                :, None
            ]
            random_bits = mix64(seed + draw_idx * GOLDEN_GAMMA)
            times = (
                last_time
                - np.cumsum(
                    np.log(((random_bits >> 11).view(np.int64) + 1) / 2**53), axis=0
                )
                / width
            )
            marks = (mix64(random_bits) >> 1).view(np.int64)
            times_within_weight = np.where(
                (marks & (width - 1)) < residual_weight, times, np.inf
            )
            slot_idx = bag_idx * num_slots + ((marks >> 32) * num_slots >> 31)
            np.minimum.at(
                min_times.reshape(-1), slot_idx.ravel(), times_within_weight.ravel()
            )
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_idx])
            bag_idx, seed, width, residual_weight, last_time = (
                array[active]
                for array in (bag_idx, seed, width, residual_weight, times[-1])
            )
            num_drawn += len(draw_idx)
        return min_times


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of consecutive slots. Two bags share it if all slots in that band agree."""
    slot_hashes = mix64(
        signatures.view(np.uint64)
        + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return slot_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2)
