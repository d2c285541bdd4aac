from __future__ import annotations

import numpy as np
import pytest

from shoptide.llm.arrays import HashSet, mix


@pytest.mark.parametrize("size", [0, 1, 5_000])
@pytest.mark.parametrize("spread", [mix, np.asarray], ids=["mixed", "same top bits"])
def test_hash_set_finds_only_stored_keys(size, spread):
    lookup_keys = spread(np.arange(2 * size + 1, dtype=np.uint64))
    hash_set = HashSet(lookup_keys[1::2].repeat(2))

    index_by_key = {
        key: index for index, key in enumerate(sorted(lookup_keys[1::2].tolist()))
    }
    assert hash_set.find(lookup_keys).tolist() == [
        index_by_key.get(key, -1) for key in lookup_keys.tolist()
    ]
