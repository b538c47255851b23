"""Packed lists give back their numbers, in few bytes."""

import numpy as np

from featureline.llm.packing import deal, dealt_keys, pack, unpack


def test_numbers_of_any_size_come_back():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**64, 5000, dtype=np.uint64) >> rng.integers(0, 64, 5000, dtype=np.uint64)
    parts = pack(values, np.array([0, 0, 1000, 5000])).to_pylist()
    assert [len(unpack(p)) for p in parts] == [0, 1000, 4000]
    assert (np.concatenate([unpack(p) for p in parts]) == values).all()


def test_keys_come_back_from_their_buckets():
    keys = np.append(np.random.default_rng(4).integers(-2**63, 2**63, 3000), [5, 5, -1, 0])
    for buckets in (1, 7, 300):
        order, bounds, own, packed = deal(keys, buckets)
        assert sorted(order) == list(range(len(keys))) and len(set(own)) == len(own) == len(bounds) - 1
        assert (np.concatenate([dealt_keys(p, b, buckets) for p, b in zip(packed.to_pylist(), own.tolist())]) == keys[order].view(np.uint64)).all()
    assert len(deal(keys[:0], 7)[3]) == 0


def test_close_keys_take_a_byte_each():
    keys = 2**39 + np.arange(0, 100_000, 3)
    assert sum(len(p) for p in deal(keys, 5)[3].to_pylist()) < 1.01 * len(keys)
