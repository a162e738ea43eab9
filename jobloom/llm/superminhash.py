"""Word shingles and their SuperMinHash signatures (Ertl, "SuperMinHash", 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.arrays import (
    hash64,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    sorted_distinct,
    split_words,
)

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# A signature value packs a rank into the high bits and a random fraction into this many low bits.
_FRACTION_BITS = 40
_UNSET = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, and per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one
    shingle, and a text with no words yields none.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))

    # Zero padding completes a short text's shingle and keeps shingles from crossing text boundaries.
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + shingle_size)
    word_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    word_hashes[ranges(starts[:-1], lengths)] = hash_strings(vocabulary)[codes]
    shingles = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_size):
        shingles = (
            shingles * _ODD_MULTIPLIER
            + word_hashes[position : position + len(shingles)]
        )

    stops = starts[:-1] + np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles_per_text = [
        sorted_distinct(shingles[start:stop]) for start, stop in zip(starts, stops)
    ]
    return np.concatenate(shingles_per_text), lengths_to_offsets(
        [len(hashes) for hashes in shingles_per_text]
    )


def signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int, seed: int = 0
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values for each set.

    The fraction of matching slots in two signatures estimates the sets' Jaccard similarity.

    Each element generates its own permutation of the slots and a random candidate value between
    ``j`` and ``j + 1`` for the slot of rank ``j``; each slot keeps the minimum. Because one element
    rarely supplies the minimum for several slots, the variance is lower than with independent hash
    functions. Each Fisher-Yates step is vectorized across elements. A set exits early once all its
    slots are filled, since later ranks only produce larger values. Large sets need only one step.
    """
    signature_matrix = np.full((len(offsets) - 1, n_slots), _UNSET, np.uint64)
    set_ids = offsets_to_segment_ids(offsets)
    is_incomplete = np.diff(offsets) > 0
    swaps: list[np.ndarray] = []
    while len(elements):
        rank = len(swaps)
        random_bits = hash64(elements, seed * n_slots + rank)
        swap_indices = ((random_bits >> _FRACTION_BITS) * (n_slots - rank)) >> (
            64 - _FRACTION_BITS
        )
        swap_indices = swap_indices.astype(np.int16) + rank
        # Undo the previous swaps in reverse order to find the slot at each swap index.
        slots = swap_indices.copy()
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        swaps.append(swap_indices)
        candidates = (rank << _FRACTION_BITS) | (random_bits & (2**_FRACTION_BITS - 1))
        np.minimum.at(
            signature_matrix.reshape(-1), set_ids * n_slots + slots, candidates
        )

        is_incomplete[is_incomplete] = (signature_matrix[is_incomplete] == _UNSET).any(
            axis=1
        )
        is_active = is_incomplete[set_ids]
        if not is_active.all():
            elements, set_ids, swaps = (
                elements[is_active],
                set_ids[is_active],
                [s[is_active] for s in swaps],
            )
    return signature_matrix


def band_hashes(signature_matrix: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band with its index."""
    bands = signature_matrix.reshape(len(signature_matrix), n_bands, -1)
    hashes = np.tile(hash64(np.arange(n_bands), 0), (len(signature_matrix), 1))
    for row in range(bands.shape[2]):
        hashes = hash64(hashes ^ bands[:, :, row], row)
    return hashes.view(np.int64)
