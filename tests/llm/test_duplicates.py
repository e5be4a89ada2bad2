"""Near-duplicate documents and embeddings, and repeated passages, against brute force."""

import collections
import hashlib
import random

import numpy as np
from cases import WORDS, components, documents, lower, odd_documents, prose, row

from homestat.llm import components as graph
from homestat.llm import embedding_dedup, minhash_dedup, repeated_passages


def shingles(text, n):
    words = WORDS.findall(lower(text))
    return {tuple(words[i: i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def edited(text, seed, share):
    pick = random.Random(seed)
    return " ".join("edit" + str(pick.randrange(50)) if pick.random() < share else word for word in text.split(" "))


def check_near_duplicates(spark, rows, similarity):
    found = {r["doc_id"]: r for r in minhash_dedup.near_duplicates(documents(spark, rows), similarity).collect()}
    sets = {r[0]: shingles(r[1], similarity.words) for r in rows}

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return bool(common) and 100 * common >= similarity.percent * (len(sets[a]) + len(sets[b]) - common)

    expected = components(sets, linked)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_among_odd_texts(spark):
    check_near_duplicates(spark, odd_documents(), minhash_dedup.Similarity(3, 85))
    check_near_duplicates(spark, odd_documents(), minhash_dedup.Similarity())


def test_near_duplicates_in_a_large_group_of_edited_copies(spark):
    base = prose(11, 250)
    rows = [row(i, edited(base, i, (i % 12) / 150)) for i in range(300)]
    check_near_duplicates(spark, rows, minhash_dedup.Similarity(3, 85))


def test_near_duplicates_at_a_low_similarity(spark):
    rows = [row(2 * i + j, prose(100 + i, 200) + prose(1000 + 2 * i + j, 70)) for i in range(40) for j in range(2)]
    check_near_duplicates(spark, rows, minhash_dedup.Similarity(percent=50))


def test_parts_of_a_group_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "PART_ROWS", 10)
    base = prose(12, 200)
    check_near_duplicates(spark, [row(i, edited(base, i, (i % 10) / 120)) for i in range(80)], minhash_dedup.Similarity(3, 85))


def test_near_duplicates_of_an_empty_table(spark):
    assert minhash_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_paths_and_stars(spark):
    pairs = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {r["id"]: r["component"] for r in graph.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert all(found.get(i, i) == 0 for i in range(41)) and all(found.get(i, i) == 100 for i in range(100, 140))


def embeddings_with_groups():
    random_numbers = np.random.default_rng(3)
    rows = []
    for _ in range(25):
        centre = random_numbers.normal(size=64)
        centre /= np.linalg.norm(centre)
        for _ in range(12):
            vector = centre + random_numbers.normal(size=64) * random_numbers.uniform(0.01, 0.07)
            rows.append((len(rows), [float(x) for x in vector.astype(np.float32)]))
    odd = [None, [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0], rows[0][1], rows[0][1]]
    return rows + [(1000 + i, vector) for i, vector in enumerate(odd)]


def check_embeddings(spark, rows):
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(units)
    close = np.array([[len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.9 for j in ids] for i in ids])
    place = {i: n for n, i in enumerate(ids)}
    root = components(ids, lambda a, b: close[place[a], place[b]])
    expected = {i: (int(close[place[i]].sum()) - 1, root[i]) if i in units else (0, i) for i, _ in rows}
    assert found == expected


def test_random_vectors_belong_to_the_intended_number_of_filters():
    filters = embedding_dedup.CapFilters.build(16, codes=48)
    owner, _ = filters.decode(np.random.default_rng(3).normal(size=(4_000, 16)))
    each = len(owner) / 4_000 / embedding_dedup.ROTATIONS
    assert abs(each / embedding_dedup.FILTERS_EACH - 1) < 0.2


def test_linked_embeddings(spark):
    check_embeddings(spark, embeddings_with_groups())


def test_embeddings_of_two_lengths(spark):
    longer = embeddings_with_groups()[:100]
    shorter = [(2000 + i, v[:10]) for i, v in longer[:60]]
    check_embeddings(spark, longer + shorter)


def test_embedding_buckets_in_parts(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 5)
    monkeypatch.setattr(embedding_dedup, "_BLOCK", 4)
    check_embeddings(spark, embeddings_with_groups()[:60])


def test_embeddings_of_an_empty_table(spark):
    assert embedding_dedup.linked_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def check_passages(spark, rows, length=400):
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(documents(spark, rows)).collect()}
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    counts = collections.Counter(t[i: i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for doc_id, text in texts.items():
        marked = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if counts[text[i: i + length]] > 1:
                marked[i: i + length] = True
        kept = np.frombuffer(text, dtype=np.uint8)[~marked].tobytes()
        row = found[doc_id]
        assert row["n_bytes"] == len(text)
        assert sum(s["high"] - s["low"] for s in row["removed"]) == marked.sum()
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_repeated_passages(spark):
    passage = prose(21, 90)
    rows = odd_documents() + [row(300 + i, prose(400 + i, 40 + i) + passage[i: 500 + 3 * i] + prose(500 + i, 60)) for i in range(40)]
    check_passages(spark, rows)


def test_passage_buckets_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_ROWS", 4)
    passage = prose(22, 100)
    check_passages(spark, [row(i, prose(600 + i, 30) + passage + prose(700 + i, 30)) for i in range(20)])


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.remove_repeats(documents(spark, [])).count() == 0
