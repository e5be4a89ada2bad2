"""Vector codes against plain loops over whole numbers. All vectors are made up."""

import hashlib
import random

import numpy as np

from homestat.llm import vector_codes


def plain(rows, entries=256, rounds=4):
    """Codes, errors and codebooks by the definition, in Python's own integers."""
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    size = len(next(iter(whole.values()))) // 4
    parts = lambda v: [v[p * size: (p + 1) * size] for p in range(4)]
    books = [[parts(whole[i])[p] for i in sorted(whole)[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(4):
            groups = {}
            for v in whole.values():
                groups.setdefault(nearest(parts(v)[p], books[p])[1], []).append(parts(v)[p])
            for k, members in groups.items():
                books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    found = {}
    for i, v in whole.items():
        best = [nearest(part, book) for part, book in zip(parts(v), books)]
        found[i] = "".join(f"{k:02x}" for _, k in best), sum(e for e, _ in best)
    return found, hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def test_codes_equal_plain_loops(spark, scratch):
    r = random.Random(5)
    centres = [[r.gauss(0, 0.2) for _ in range(8)] for _ in range(20)]
    rows = [(i, [round(x + r.gauss(0, 0.02), 2) for x in centres[i % 20]]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(50)] + [(450, [0.0] * 8), (451, [-3.5] * 8)]
    odd = [(500, None), (501, [0.1] * 7 + [None]), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (504, []), (505, [1.0] * 4)]
    label = lambda i: None if i % 5 == 0 else i % 3
    frame = spark.createDataFrame([(i, v, label(i)) for i, v in rows + odd], "vec_id long, embedding array<double>, label int")
    frame.repartition(3).write.parquet(scratch + "/embeddings.parquet")
    expected, digest = plain(rows)
    found = vector_codes.compress_embeddings(spark, scratch).collect()
    assert {x["vec_id"]: (x["code"], x["error"]) for x in found} == expected and len(found) == len(rows)
    assert {x["codebooks_sha256"] for x in found} == {digest}
    for x in found:
        assert x["label_error"] == sum(e for i, (_, e) in expected.items() if label(i) == label(x["vec_id"]))


def test_the_trie_gives_the_first_nearest_entry():
    random_numbers = np.random.default_rng(1)
    leaves, place, times = vector_codes.distinct_rows(random_numbers.integers(-4, 5, (3000, 5)))
    book = random_numbers.integers(-4, 5, (40, 5))
    codes, errors = vector_codes.nearest_entries(leaves, book)
    distances = ((leaves[:, None] - book) ** 2).sum(axis=2)
    assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()
    assert times.sum() == 3000 and len(place) == 3000


def test_no_usable_vector_gives_no_rows(spark, scratch):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<double>, label int").write.parquet(scratch + "/embeddings.parquet")
    assert vector_codes.compress_embeddings(spark, scratch).count() == 0
