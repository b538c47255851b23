"""Vector codes, compared with a plain version that computes every distance."""

import numpy as np

from featureline.llm.vector_codes import codebook_digest, compress, restore
from featureline.session import new_work_dir


def plain_compress(x, parts, entries, rounds):
    x = np.floor(x * 4096).astype(np.int64).reshape(len(x), parts, -1)
    codebooks = x[:entries].copy()

    def nearest():
        distances = ((x[:, None] - codebooks[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        assigned, _ = nearest()
        for part in range(parts):
            for entry in range(len(codebooks)):
                own = x[assigned[:, part] == entry, part]
                if len(own):
                    codebooks[entry, part] = own.sum(axis=0) // len(own)
    assigned, errors = nearest()
    return ["".join(f"{k:02x}" for k in row) for row in assigned], errors.sum(axis=1), codebooks.reshape(len(codebooks), -1)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<double>, label int, code int, error string")


def row(i, vector, label=None):
    return i, vector, label, 0, "own"


def test_equals_a_plain_version(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 0.1, (300, 24))
    x[50:90] = x[3]  # Copies, and with them ties.
    rows = [row(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    odd = [row(900, None), row(901, [None] * 24), row(902, [float("nan")] * 24), row(903, [float("inf")] * 24), row(904, [0.1] * 23)]
    codes, codebooks = compress(vectors(spark, odd + rows[::-1]).repartition(5), new_work_dir(spark, "test"), parts=8, entries=16, rounds=6)
    expected, errors, books = plain_compress(x, 8, 16, 6)
    got = sorted(codes.collect())
    assert [(r.vec_id, r.label, r.code, r.error) for r in got] == [(i, i % 3, c, e) for i, (c, e) in enumerate(zip(expected, errors))]
    assert np.array_equal(codebooks, books)
    restored = restore([r.code for r in got], codebooks)
    assert np.abs(restored - x).mean() < np.abs(x).mean()


def test_few_rows_uneven_parts_and_huge_components(spark):
    rows = [row(1, [0.5, -0.5, 1e30]), row(2, [0.25, 0.0, -1e30]), row(None, [0.5, -0.5, 1e30]), row(2, [0.25, 0.0, -1e30])]
    codes, codebooks = compress(vectors(spark, rows), new_work_dir(spark, "test"), parts=2)
    assert codebooks.shape == (4, 4)
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert got == {1: ("0000", 0), 2: ("0101", 0), None: ("0000", 0)}


def test_no_vectors(spark):
    for rows in ([], [row(1, None)], [row(1, [float("nan")])]):
        codes, codebooks = compress(vectors(spark, rows), new_work_dir(spark, "test"))
        assert not codes.collect() and len(codebooks) == 0
        assert len(codebook_digest(codebooks)) == 64
