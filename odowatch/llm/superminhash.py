"""SuperMinHash signatures (Ertl, 2017) and LSH band keys.

Each element assigns the ranks 0, 1, 2, ... to the signature slots using its own random permutation
and adds a random fraction to each. Every slot keeps its minimum value. As with MinHash, two sets
match in a slot with probability equal to their Jaccard similarity. However, an element that is the
minimum in one slot is less likely to be the minimum in another, which reduces the variance (by half
for small sets).
"""

import numpy as np

from odowatch.llm.arrays import GOLDEN_GAMMA, splitmix64

EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each set.

    Each value holds the rank in its high 32 bits and the fraction in its low 32 bits.

    Each iteration assigns one rank for all elements, using one step of a Fisher-Yates shuffle. A
    higher rank cannot replace a lower one, so a set is finished once all its slots are filled.
    Large sets finish after rank 0, before any memory is allocated for their permutations.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    signatures = np.full((len(sets), n_slots), EMPTY_SLOT)

    def hash_elements(rank: int) -> tuple[np.ndarray, np.ndarray]:
        bits = splitmix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64))
        swap_indices = ((bits >> 32) * (n_slots - rank) >> 32).view(np.int64) + rank
        return swap_indices, bits & 0xFFFFFFFF | rank << 32

    def update_signatures(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.ravel(), set_ids * n_slots + slots, values)
        return (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]

    swap_indices, values = hash_elements(0)
    is_active = update_signatures(swap_indices, values)
    elements, set_ids = elements[is_active], set_ids[is_active]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    permutations[offsets + swap_indices[is_active]] = 0
    rank = 1
    while len(elements):
        swap_indices, values = hash_elements(rank)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        is_active = update_signatures(slots, values)
        elements, set_ids, offsets = (
            elements[is_active],
            set_ids[is_active],
            offsets[is_active],
        )
        rank += 1
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal bands and hash each band to a 64-bit key.

    Hashes are seeded by band index so that different bands do not share keys.
    """
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for values in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = splitmix64(keys + values)
    return keys.view(np.int64)
