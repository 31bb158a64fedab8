"""Source mixing, whitening and ranked search against brute force on small tables with odd rows.

All texts and vectors are made up for the tests.
"""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storeledger.llm import ball_tree, mixing, ranked_search, whitening

DOCS = "doc_id long, text string, source string, size string, number int"


def mixed_docs(spark):
    """Sources of very different sizes, one of them null, with repeated and empty rows."""
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 40))), f"s{'aaaaab'[i % 6]}", "extra", 1) for i in range(1200)]
    rows += [(5000 + i, "one\ttwo\n three", None, None, None) for i in range(30)]
    rows += [(7000, "long " * 5000, "sc", None, None), (7000, "long " * 5000, "sc", None, None),
             (7001, None, "sc", None, None), (7002, "", "only empty", None, None), (None, "no id", "sb", None, None)]
    return rows, spark.createDataFrame(rows, DOCS)


def filled(sizes, weights, share, most):
    """Targets by handing out what is over again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, target, open_names = share * sum(sizes.values()), {}, set(names)
    while open_names:
        level = left / sum(weight[n] for n in open_names)
        full = {n for n in open_names if most * sizes[n] < level * weight[n]}
        if not full:
            return target | {n: level * weight[n] for n in open_names}
        for name in full:
            target[name] = most * sizes[name]
            left -= target[name]
        open_names -= full
    return target


@pytest.mark.parametrize("chunk,bucket", [(1 << 16, 50_000), (100, 50)])
def test_mix_meets_its_targets(spark, monkeypatch, chunk, bucket):
    monkeypatch.setattr(mixing, "SLOTS_PER_CHUNK", chunk)
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_BUCKET", bucket)
    rows, docs = mixed_docs(spark)
    placed, mix = mixing.mix_sources(docs, least_blocks=200)
    found = mixing.words_taken(placed, mix).collect()
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows]
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(
        (row[0], row[2], n) for row, n in zip(rows, size))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in found:
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert target == pytest.approx(filled(sizes, (5, 2, 1), 1.5, 2))
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], rel=0.03, abs=5)
    # Another run gives the same mix, and each slot holds one block of one source.
    slots = sorted(mix.collect(), key=str)
    assert slots == sorted(mixing.mix_sources(docs, least_blocks=200)[1].collect(), key=str)
    assert all(len(numbers) == 1 for numbers in _by_slot(slots).values())


def _by_slot(pieces):
    numbers = defaultdict(set)
    for piece in pieces:
        numbers[piece.slot].add(piece.number)
    return numbers


def test_every_stretch_of_the_mix_holds_the_target_shares(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "ab"[i % 2], None, None) for i in range(2000)], DOCS)
    placed, mix = mixing.mix_sources(docs, weights=(3, 1), share=1.0, least_blocks=1000)
    slots = sorted(mix.select("slot", "number").distinct().collect())
    for first in range(0, len(slots) - 100, 100):
        assert sum(row.number == 0 for row in slots[first:first + 100]) == pytest.approx(75, abs=3)


def test_mix_of_nothing(spark):
    for rows in ([], [(1, None, "a", None, None), (2, " ", None, None, None)]):
        found = mixing.words_taken(*mixing.mix_sources(spark.createDataFrame(rows, DOCS))).collect()
        assert [(row.size, row.taken, row.target) for row in found] == [(0, 0, 0.0)] * len(rows)


VECTORS = "vec_id long, embedding array<float>, n string, component int"


def test_whitened_rows_equal_those_of_a_full_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(5)
    rows = (rng.standard_normal((400, 48)) * np.linspace(4, 1, 48)).astype(np.float32)
    rows[7] = 0
    rows[8] = rows[9]
    odd = [None, [float("nan")] * 48, [float("inf")] + [0.0] * 47, [None] + [1.0] * 47, [1e30] * 48]
    vectors = spark.createDataFrame([(i, row, None, None) for i, row in enumerate(rows.tolist() + odd)], VECTORS)
    found = sorted(whitening.whiten(vectors, 10).collect(), key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(400) for c in range(1, 11)]
    x = np.floor(64 * rows.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / 400
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    values, axes = values[::-1][:10], axes[:, ::-1][:, :10]
    wanted = centred @ axes / np.sqrt(values)
    got = np.array([r.whitened for r in found]).reshape(400, 10)
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert [int(r.deviation) for r in found[::10]] == np.square(400 * x - x.sum(axis=0)).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in found[:10]], values / np.square(centred).sum() * 400)
    assert max(r.identity_error for r in found) < 1e-9 and {r.n for r in found} == {400}


def test_whitening_without_variance(spark):
    line = [(i, [float(i), 2.0 * i, 0.0], None, None) for i in range(10)]
    found = whitening.whiten(spark.createDataFrame(line, VECTORS)).collect()
    assert {r.component for r in found} == {1} and len(found) == 10
    for rows in ([], [(1, [1.0, 2.0], None, None)], [(1, None, None, None)], [(1, [], None, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0


@pytest.mark.parametrize("dimension", [1, 30, 300])
def test_eigenpairs_reach_double_precision(dimension):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
    values = np.linspace(1, 2, dimension) ** 3
    values[-3:] = values[-1]  # equal eigenvalues
    matrix = turn * values @ turn.T
    found, axes = whitening.leading_eigenpairs(lambda columns: matrix @ columns, dimension, 12)
    assert np.allclose(found, np.sort(values)[::-1][:12], rtol=1e-13)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12
    assert np.abs(axes.T @ axes - np.eye(len(found))).max() < 1e-13


def test_minres_solves_indefinite_systems():
    matrix = np.diag([-3.0, -1.0, 2.0, 5.0, 7.0])
    right = np.random.default_rng(2).standard_normal((5, 3))
    assert np.allclose(matrix @ whitening.minres(lambda v: matrix @ v, right, 5), right)


def terms_of(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def ranked(docs, items, top):
    """Every document scored for every item."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(map(bool, (c for _, c in counts))), sum(sum(c.values()) for _, c in counts)
    with_term = Counter(term for _, found in counts for term in found)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, found in counts:
            m = 10 + 90 * sum(found.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term[t] + 1)))
                        * (10 ** 9 * found[t] // (1000 * found[t] + 8 * m)) for t in set(terms_of(text)) if found[t])
            scores += [(-score, doc_id)] if score and doc_id is not None else []
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("leaf,tree,most_terms", [(128, 4096, 200_000), (2, 16, 200_000), (4, 4096, 20)])
def test_search_equals_scoring_everything(spark, monkeypatch, leaf, tree, most_terms):
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", leaf)
    monkeypatch.setattr(ranked_search, "TREE_ROWS", tree)
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(40)] + ["Ünï", "漢字", "a_b", "X-Y", "ÀB", "àb"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(20)] + [(2000, None), (2001, ""), (None, "w1 w2"), (2002, "w3 " * 20_000)]
    items = [(i, " ".join(rng.choice(words, 6))) for i in range(12)] + [(50, None), (51, "unknown"), (52, docs[5][1])]
    found = ranked_search.search(spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, n string"),
                                 spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, score int"),
                                 top=7, most_terms=most_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 7)


def test_search_of_nothing(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = [(1, "word")]
    assert ranked_search.search(spark.createDataFrame([], docs), spark.createDataFrame(some, items)).count() == 0
    assert ranked_search.search(spark.createDataFrame(some, docs), spark.createDataFrame([], items)).count() == 0


def test_bounds_hold_all_rows_of_a_leaf():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 9, 500)
    columns = np.concatenate([rng.choice(60, size, replace=False) for size in sizes])
    rows = ball_tree.SparseRows(np.arange(500), np.cumsum(sizes) - sizes, columns, rng.integers(1, 10 ** 6, len(columns)))
    scale = rng.integers(1, 9000, 60)
    tree = ball_tree.BallTree(rows, scale.astype(float))
    for _ in range(20):
        held = rng.choice(60, 5, replace=False)
        query = np.zeros(60, np.int64)
        query[held] = scale[held]
        leaves = list(tree.best_first(held))
        assert sorted(i for _, leaf in leaves for i in leaf.ids) == list(range(500))
        assert all(leaf.dot(query).max() <= bound for bound, leaf in leaves)
        assert [bound for bound, _ in leaves] == sorted((bound for bound, _ in leaves), reverse=True)
