"""Vector codes against a version that compares every vector with every entry."""

import hashlib

import numpy as np
import pytest

from tidewater.llm import queries, vector_codes


def all_pairs(vectors, entries=256, rounds=4):
    """Codes, errors and codebooks of integer vectors in the order of their ids."""
    parts = vectors.reshape(len(vectors), 4, -1).transpose(1, 0, 2)
    books = parts[:, :entries].copy()
    assign = lambda: [((p[:, None] - b[None]) ** 2).sum(2) for p, b in zip(parts, books, strict=True)]
    for _ in range(rounds):
        for part, far in enumerate(assign()):
            code = far.argmin(1)
            for entry in set(code):
                own = parts[part][code == entry]
                books[part, entry] = [int(s) // len(own) for s in own.sum(0)]
    last = assign()
    return np.stack([f.argmin(1) for f in last], 1), sum(f.min(1) for f in last), books


@pytest.mark.parametrize("spread", [0.3, 0.002])
def test_codes_equal_all_pairs(spark, spread):
    rng = np.random.default_rng(4)
    table = (rng.normal(0, spread, (700, 16)) + rng.integers(0, 3, (700, 1))).astype(np.float32)
    table[300:340] = table[5]  # many equal vectors
    rows = [(i, v.tolist(), i % 3 or None, "clash") for i, v in enumerate(table)]
    rows += [(-1, None, 1, ""), (-2, [1.0] * 15 + [float("nan")], 1, ""), (-3, [None] * 16, 1, ""), (-4, [float("inf")] * 16, 1, ""), (900, [1.0] * 3, 1, ""), (901, [], 1, "")]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string").repartition(5)
    found, books = vector_codes.compressed(data)
    codes, errors, want = all_pairs(np.floor(table.astype(float) * 1024).astype(np.int64))
    assert {r.vec_id: (r.codes, r.error) for r in found.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist(), strict=True))}
    assert (books.entries == want).all()


def test_few_and_no_vectors(spark):
    data = spark.createDataFrame([(2, [0.0, 1.0, 2.0, -3.5], None), (1, [1e30, 0.0, 0.0, 0.0], None)], "vec_id long, embedding array<double>, label int")
    found, books = vector_codes.compressed(data)
    assert {r.vec_id: (r.codes, r.error) for r in found.collect()} == {1: ([0, 0, 0, 0], 0), 2: ([1, 1, 1, 1], 0)} and books.entries.shape == (4, 2, 1)
    found, books = vector_codes.compressed(data.limit(0))
    assert found.count() == 0 and books is None


def test_query_digests(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").orderBy("vec_id").collect()
    codes, errors, books = all_pairs(np.floor(np.array([r.embedding for r in rows], float) * 1024).astype(np.int64))
    total = {}
    for r, e in zip(rows, errors.tolist(), strict=True):
        total[r.label] = total.get(r.label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = {r.vec_id: (bytes(c).hex(), e, total[r.label], digest) for r, c, e in zip(rows, codes.tolist(), errors.tolist(), strict=True)}
    assert {r[0]: tuple(r[1:]) for r in queries.vector_codes_of_embeddings(spark, sf0001).collect()} == want
