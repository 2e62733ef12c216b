"""Test that fingerprint lookup and factorization stay exact under hash slot collisions."""

from __future__ import annotations

import numpy as np
import pytest

from labellens.llm.slots import KeyIndex, factorize


@pytest.mark.parametrize("size", [0, 1, 5_000])
@pytest.mark.parametrize("shift", [0, 40], ids=["spread", "one_slot"])
def test_key_lookup_and_factorization_are_exact(size, shift):
    keys = np.random.default_rng(size).integers(-2_000, 2_000, size) << shift
    unique_indices, group_ids = factorize(keys)
    assert sorted(keys[unique_indices]) == sorted(set(keys))
    assert keys[unique_indices][group_ids].tolist() == keys.tolist()

    lookup_keys = np.arange(-3_000, 3_000) << shift
    indices = KeyIndex(keys).find(lookup_keys)
    assert (indices >= 0).tolist() == np.isin(lookup_keys, keys).tolist()
    assert keys[indices[indices >= 0]].tolist() == lookup_keys[indices >= 0].tolist()
