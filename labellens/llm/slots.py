"""Vectorized hash tables for looking up and grouping fingerprints, much faster than sorting.

Each key maps to a slot by its low bits. Keys displaced by a collision are rehashed into a smaller
overflow table, so results are exact.
"""

from __future__ import annotations

import numpy as np

from labellens.llm.hashing import mix64


def _assign_slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slot table, the index stored in each key's slot, and indices of displaced keys."""
    slots = np.full(2 ** (2 * len(keys)).bit_length(), -1, np.int32)
    slot_idx = keys & (len(slots) - 1)
    slots[slot_idx[::-1]] = np.arange(len(keys) - 1, -1, -1, dtype=np.int32)
    stored_idx = slots.take(slot_idx).astype(np.intp)
    return slots, stored_idx, np.flatnonzero(keys.take(stored_idx) != keys)


def _find_representatives(keys: np.ndarray) -> np.ndarray:
    _, representatives, displaced = _assign_slots(keys)
    if len(displaced):
        representatives[displaced] = displaced[
            _find_representatives(mix64(keys[displaced]))
        ]
    return representatives


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in unspecified order, and the group id of each element."""
    representatives = _find_representatives(keys)
    unique_idx = np.flatnonzero(representatives == np.arange(len(keys)))
    group_ids = np.empty(len(keys), np.intp)
    group_ids[unique_idx] = np.arange(len(unique_idx))
    return unique_idx, group_ids.take(representatives)


class KeyIndex:
    """A hash index from keys to their positions. Lookups are fastest for the earliest keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self._slots, stored_idx, self._displaced = _assign_slots(keys)
        self._keys = np.append(keys, 0)
        self._crowded = np.zeros(len(self._keys), bool)
        self._crowded[stored_idx[self._displaced]] = True
        self._rest = (
            KeyIndex(mix64(keys[self._displaced])) if len(self._displaced) else None
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return a position for each key, or -1 if the key is not in the index."""
        positions = self._slots.take(keys & (len(self._slots) - 1)).astype(np.intp)
        miss_idx = np.flatnonzero(self._keys.take(positions) != keys)
        retry_idx = miss_idx[self._crowded[positions[miss_idx]]]
        positions[miss_idx] = -1
        if len(retry_idx):
            overflow_idx = self._rest.find(mix64(keys[retry_idx]))
            positions[retry_idx] = np.where(
                overflow_idx < 0, -1, self._displaced[overflow_idx]
            )
        return positions
