"""NumPy tokenization and hashing helpers for operators that process Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target text size and maximum row count per chunk, to bound task memory.
CHUNK_BYTES = 2 * 2**20
CHUNK_ROWS = 4096

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield the batches in chunks of bounded size. An oversized row gets its own chunk and is never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy(zero_copy_only=False)
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + piece_bytes, side="right"
                )
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, CHUNK_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert consecutive segments of 64-bit values to an Arrow column of type ``array<long>``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.view(np.int64)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the concatenated UTF-8 bytes, with text ``i`` at offset ``text_starts[i]``. ``starts`` and
    ``ends`` are the byte offsets of each word, and ``firsts[i]`` is the index of the first word of text ``i``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        offsets = offsets - offsets[0]
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def fingerprints(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of all bytes of each word, lowercasing ASCII letters first if ``lower`` is set."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        if lower:
            padded |= ((padded >= ord("A")) & (padded <= ord("Z"))).view(
                np.uint8
            ) * np.uint8(0x20)
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(hashes)


class SpanHashes:
    """Polynomial rolling hash that uses prefix sums to hash any span of consecutive words in constant time."""

    def __init__(self, fingerprints: np.ndarray):
        num_words = len(fingerprints)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            fingerprints * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(
            np.full(num_words + 1, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64)))
        )

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each span, which depends on its words and their order but not on its position."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )
