"""Token ids of many known words take little memory in a task."""

from __future__ import annotations

import numpy as np

from rentlens.llm.packing import WordIds


def test_words_are_found_again_and_take_few_bytes():
    rng = np.random.default_rng(3)
    known, expected = WordIds(), {}
    for _ in range(5):
        hashes = np.unique(rng.integers(0, 40_000, 10_000).astype(np.uint64) * np.uint64(1 << 48))
        new = known.missing(hashes)
        assert [h in expected for h in hashes.tolist()] == (~np.isin(np.arange(len(hashes)), new)).tolist()
        found = [tuple(rng.integers(0, 49_000, rng.integers(1, 5)).tolist()) for _ in new]
        known.add(hashes[new], found)
        expected.update(zip(hashes[new].tolist(), found))
    assert known.hashes.tolist() == sorted(expected)
    assert [tuple(known.ids[a:a + n].tolist()) for a, n in zip(known.starts, known.sizes)] == [
        expected[h] for h in sorted(expected)]
    assert sum(x.nbytes for x in (known.hashes, known.starts, known.sizes, known.ids)) < 48 * len(expected)
