"""Sliding-window search for windows whose SimHash is within a Hamming radius of any indexed fingerprint."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np

from termwatch.llm.pieces import sizes_to_offsets

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


def simhash(hashes: np.ndarray) -> int:
    """Return the SimHash fingerprint: each bit is set if it is set in more than half of the hashes."""
    votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(2 * votes > len(hashes)).view(np.uint64).item()


class CumulativeBitVotes:
    """Prefix sums of SimHash votes for each of the 64 bits: +1 per hash with the bit set, -1 per hash without.

    The counters are bit-sliced: word ``k`` at a position stores binary digit ``k`` of all 64 counters. A window's
    SimHash is the sign of the difference of two prefix sums, which takes a few word operations at any window size.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int) -> None:
        self._digits = np.zeros(
            (max_window_size.bit_length() + 1, len(hashes) + 1), np.uint64
        )
        flips = ~np.zeros(len(hashes), np.uint64)
        for digit in self._digits:
            np.bitwise_xor.accumulate(flips, out=digit[1:])
            flips &= ~(digit[:-1] ^ hashes)
        self._changed = self._digits[:-1] ^ self._digits[1:]
        # The lowest digit always alternates, so its carry depends only on the parity of the window size.
        self._first_carries = ~(self._changed[0] ^ self._digits[0]), ~self._changed[0]
        self._spare = np.empty_like(self._digits[0])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash of every sliding window of ``window_size`` hashes."""
        sign_digit = window_size.bit_length()
        start_sums = self._digits[:, :-window_size]
        end_sums = self._digits[:, window_size:]
        # ``carry`` tracks whether the borrow equals the next digit of ``end_sums``, which saves an operation per digit.
        carry = self._first_carries[window_size % 2][window_size:]
        result = np.empty_like(carry)
        xor_buffer = self._spare[window_size:]
        for digit in range(1, sign_digit):
            carry = np.bitwise_or(
                carry,
                np.bitwise_xor(start_sums[digit], end_sums[digit], xor_buffer),
                result,
            )
            carry ^= self._changed[digit, window_size:]
        return np.invert(np.bitwise_xor(carry, start_sums[sign_digit], result), result)


@cache
def _block_flip_masks(bits: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``bits`` bits of a block."""
    values = np.arange(_BLOCK_VALUES, dtype=np.int32)
    return values[np.bitwise_count(values) <= bits]


def _min_hamming_distances(values: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance from every possible block value to any of ``values``."""
    distances = np.full(_BLOCK_VALUES, 16, np.uint8)
    distances[values] = 0
    for bit in range(16):
        halves = distances.reshape(-1, 2, 1 << bit)
        np.minimum(halves, halves[:, ::-1] + 1, out=halves)
    return distances


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    Fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block. Each fingerprint is
    indexed under all such neighbours of its blocks, so four exact lookups find every match within the radius. A query
    is pruned before lookup if the distances from its blocks to the nearest indexed blocks sum to more than the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        neighbours = fingerprints.view(np.uint16).reshape(
            -1, _NUM_BLOCKS, 1
        ) ^ _block_flip_masks(radius // _NUM_BLOCKS)
        self._nearest = [
            _min_hamming_distances(values)
            for values in fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
        ]
        keys = (
            neighbours * _NUM_BLOCKS + np.arange(_NUM_BLOCKS, dtype=np.int32)[:, None]
        ).ravel()
        self._filed = (np.argsort(keys) // neighbours[0].size).astype(np.int32)
        keys, bucket_sizes = np.unique(keys, return_counts=True)
        # A key bitmap with cumulative popcounts gives a key's rank without a search.
        is_key = np.zeros(_NUM_BLOCKS * _BLOCK_VALUES, bool)
        is_key[keys] = True
        self._key_bits = np.packbits(is_key, bitorder="little").view("<u8")
        self._keys_up_to = np.bitwise_count(self._key_bits).cumsum(dtype=np.int32)
        self._bounds = sizes_to_offsets(bucket_sizes).astype(np.int32)
        self._hits_at_once = max(1, _CANDIDATE_BATCH_SIZE // int(bucket_sizes.max()))

    def possible(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of the queries whose lower-bound distance is within the radius."""
        first, *rest = self._block_distances(queries)
        return (reduce(operator.iadd, rest, first) <= self._radius).nonzero()[0]

    def within_radius(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(query index, fingerprint index)`` pairs within the radius. A pair may appear once per block."""
        blocks = queries.view(np.uint16)
        candidates = self.possible(queries)
        hit_masks = (
            distances <= self._radius // _NUM_BLOCKS
            for distances in self._block_distances(queries[candidates])
        )
        all_hits = np.concatenate(
            [
                candidates[is_hit] * _NUM_BLOCKS + block
                for block, is_hit in enumerate(hit_masks)
            ]
        )
        for batch_start in range(0, len(all_hits), self._hits_at_once):
            hits = all_hits[batch_start : batch_start + self._hits_at_once]
            keys = blocks.take(hits).astype(np.int64) * _NUM_BLOCKS + (
                hits & (_NUM_BLOCKS - 1)
            )
            word, bit = keys >> 6, (keys & 63).view(np.uint64)
            key_ranks = self._keys_up_to.take(word) - np.bitwise_count(
                self._key_bits.take(word) >> bit
            )
            bucket_ends = self._bounds.take(key_ranks + 1)
            bucket_sizes = bucket_ends - self._bounds.take(key_ranks)
            query_indices = (hits // _NUM_BLOCKS).repeat(bucket_sizes)
            stored_indices = self._filed.take(
                (bucket_ends - bucket_sizes.cumsum()).repeat(bucket_sizes)
                + np.arange(len(query_indices))
            )
            is_match = (
                np.bitwise_count(
                    queries.take(query_indices)
                    ^ self._fingerprints.take(stored_indices)
                )
                <= self._radius
            )
            yield from zip(
                query_indices[is_match].tolist(), stored_indices[is_match].tolist()
            )

    def _block_distances(self, queries: np.ndarray) -> list[np.ndarray]:
        blocks = queries.view(np.uint16)
        return [
            table.take(blocks[block::_NUM_BLOCKS], mode="wrap")
            for block, table in enumerate(self._nearest)
        ]
