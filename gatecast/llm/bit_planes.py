"""Bit-sliced Hamming distances: each machine word holds the same bit position of 64 fingerprints."""

import numpy as np

BITS = 64
ALL_LANES = np.uint64(2**BITS - 1)

# Number of bit planes to process before pruning blocks in which every distance exceeds the radius.
PLANES_PER_CHECK = 8

# Visit bits in strided order, because fingerprints in the same bucket share contiguous bit ranges.
PLANE_ORDER = np.arange(BITS, dtype=np.uint64).reshape(PLANES_PER_CHECK, -1).T


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < ends[i]`` whose unsigned fingerprints differ in at most ``radius`` bits.

    Each fingerprint is compared with 64 candidates at a time. Distances accumulate in vertical
    counters, with one word per binary digit, initialized to overflow once the radius is exceeded.
    """
    planes = to_bit_planes(fingerprints)
    probes, blocks, lane_masks = _find_candidate_blocks(ends)
    n_digits = max(1, radius.bit_length())
    bias = 2**n_digits - 1 - radius
    counters = np.array(
        [
            np.full(len(probes), ALL_LANES * np.uint64(bias >> d & 1))
            for d in range(n_digits)
        ]
    )

    for bits in PLANE_ORDER:
        probe_fingerprints = fingerprints[probes]
        differences = [
            planes[bit].take(blocks) ^ -(probe_fingerprints >> bit & 1) for bit in bits
        ]
        for first, second in zip(differences[::2], differences[1::2], strict=True):
            carry, counters[0] = _carry_save_add(counters[0], first, second)
            for digit in counters[1:]:
                carry, digit[:] = digit & carry, digit ^ carry
            lane_masks &= ~carry
        active = np.flatnonzero(lane_masks)
        probes, blocks, lane_masks, counters = (
            probes[active],
            blocks[active],
            lane_masks[active],
            counters[:, active],
        )

    matches, lanes = np.nonzero(unpack_bits(lane_masks))
    return probes[matches], blocks[matches] * BITS + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: lane ``l`` of word ``[p, b]`` is bit ``p`` of fingerprint ``64 * b + l``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.ascontiguousarray(
        np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return a & b | partial_sum & c, partial_sum ^ c


def _find_candidate_blocks(
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe index with every block that contains its candidates and a mask of their lanes."""
    positions = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_block = (positions + 1) // BITS
    n_blocks = (ends[positions] - 1) // BITS - first_block + 1
    probes = np.repeat(positions, n_blocks)
    blocks = np.arange(len(probes)) + np.repeat(
        first_block + n_blocks - np.cumsum(n_blocks), n_blocks
    )
    unused_low_bits = (probes + 1 - blocks * BITS).clip(min=0).astype(np.uint64)
    unused_high_bits = (
        ((blocks + 1) * BITS - ends[probes]).clip(min=0).astype(np.uint64)
    )
    return probes, blocks, ALL_LANES << unused_low_bits & ALL_LANES >> unused_high_bits
