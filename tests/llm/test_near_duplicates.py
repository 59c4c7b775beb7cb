"""N-gram groups, vector links and components against brute force."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from stockpilot.llm.components import connected_components
from stockpilot.llm.ngram_join import ngram_components
from stockpilot.llm.vector_dedup import hash_size, vector_links


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(7, 200), (5, 5), (None, 3), (300, 301)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    kept = [(a, b) for a, b in links if a is not None and a != b]
    assert got == smallest_reachable({n for link in kept for n in link}, kept)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def edited_texts():
    """Random texts, copies with some words changed, exact copies and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(40)]
    for text in texts[:25]:
        for edits in (0, 1, 2, 4):
            copy = text.split()
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, None, "", "  \t\n", "one", "ONE", "one two", "x" * 700_000]


def test_ngram_groups_match_all_pairs(spark):
    texts = edited_texts()
    rows = [(i * 7 - 50, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long".replace("n long", "n string"))
    for size, percent in ((4, 85), (5, 80)):
        sets = {key: shingles(text, size) for key, text, _ in rows}
        links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        root = smallest_reachable(sets, links)
        got = {r[0]: (r[1], r[2]) for r in ngram_components(docs, "doc_id", "text", size, percent).collect()}
        assert got == {key: (len(s), root[key]) for key, s in sets.items()}


def test_ngram_groups_of_unrelated_texts_and_of_one_large_group(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "h i j k l m n"), (3, "o p q r s t u")], "doc_id long, text string")
    assert sorted(map(tuple, ngram_components(docs, "doc_id", "text").collect())) == [(1, 3, 1), (2, 3, 2), (3, 3, 3)]
    common = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join([*common, f"x{i}"]), "clash") for i in range(3000)] + [(5000 + i, f"only {i} here is one of its own", "clash") for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, block string").repartition(7)
    got = {r[0]: r[2] for r in ngram_components(docs, "doc_id", "text").collect()}
    assert got == {i: 0 if i < 3000 else i for i, _, _ in texts}


def test_ngram_groups_with_repeated_rows_and_null_keys(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    got = sorted(map(tuple, ngram_components(docs, "doc_id", "text").collect()), key=str)
    assert got == sorted([(2, 2, 1), (2, 2, 1), (1, 2, 1), (None, 0, None)], key=str)
    assert ngram_components(docs.where("doc_id > 9"), "doc_id", "text").count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.3)]
    rows = [(i, [float(v) for v in x], i % 2) for i, x in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rep", F.lit("clash"))
    links = []
    for (a, x, p), (b, y, q) in itertools.combinations(rows[: len(vectors)], 2):
        if p == q and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
            links.append((a, b))
    root = smallest_reachable([r[0] for r in rows], links)
    want = {key: (sum(key in link for link in links), root[key], root[key] == key) for key, _, _ in rows}
    got = {r[0]: tuple(r)[1:] for r in vector_links(table, "vec_id", "embedding", "label").collect()}
    assert got == want
    assert vector_links(table.where("vec_id < 0"), "vec_id", "embedding", "label").count() == 0


def test_links_just_above_the_threshold_are_found_at_any_size(spark):
    assert hash_size(10**9, 0.93) == (hash_size(10**9, 0.93)[0], 23) and hash_size(10**9, 0.93)[0] < 200
    rng = np.random.default_rng(9)
    x = rng.normal(size=(4000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    cosine = rng.uniform(0.931, 0.95, size=(len(x), 1))
    near = cosine * x + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    both = np.concatenate([x, near])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(both)], "vec_id long, embedding array<double>, label int")
    want = (both @ both.T >= 0.93).sum(axis=1) - 1
    got = dict(vector_links(table, "vec_id", "embedding", "label").select("vec_id", "n_links").collect())
    assert all(got[i] <= n for i, n in enumerate(want)) and sum(got.values()) >= 0.995 * want.sum()
