"""Importance resampling, near-duplicate vectors and hard negatives against brute force. All rows are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from runlens.llm import hard_negatives, importance, radix_sort, vector_duplicates

NAN, INF = float("nan"), float("inf")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % importance.BUCKETS
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def noise(doc_id, seed):
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))


@pytest.mark.parametrize("piece", [importance.PIECE, 5])
def test_pieces_of_a_text_hold_all_runs(monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE", piece)
    for text in (None, "", " -- ", "One", "one two", "Äß, o'clock x1\n\ty " * 40, "a " * 7 + "z" * 50 + "   b"):
        parts = list(importance.text_buckets(text.encode() if text is not None else None))
        words, want = features(text)
        assert sum(n for n, _ in parts) == words
        assert Counter(b for _, found in parts for b in found.tolist()) == Counter(want)


def test_resampling_matches_brute_force(documents, spark):
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "été", "x1", "delta", "rho"]
    rows = [(i, " ".join(rng.choice(words[i % 3:]) for _ in range(rng.randint(3, 30))), "s") for i in range(120)]
    rows += [(500, None, "s"), (501, "", "s"), (7, rows[7][1], "s"), (None, "alpha " * 20, "s"), (502, "alpha " * 30000, "s")]
    target = ["alpha beta alpha", None, "été x1"]
    got = importance.resampled(documents(rows), spark.createDataFrame([(t, 1) for t in target], "text string, n int"), 25, 10, 42).collect()
    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t, _ in rows], target))
    S, T = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 10000) / ((corpus[b] + 1) * (T + 10000))))
    want = []
    for doc_id, text, _ in rows:
        n, found = features(text)
        weight = sum(map(gain, found))
        want.append((doc_id, n, len(found), weight, weight + noise(doc_id, 42)))
    place = lambda r: (-r[4], r[0] is None, r[0] or 0)
    assert sorted((tuple(r)[:5] for r in got), key=place) == sorted(want, key=place)
    able = sorted((r for r in want if r[1] >= 10), key=place)
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [tuple(r)[:5] for r in drawn] == able[:len(able) // 4]
    assert [r["rank"] for r in drawn] == list(range(1, len(able) // 4 + 1))
    assert importance.resampled(documents([]), spark.createDataFrame([], "text string"), 25, 10, 42).count() == 0


def test_radix_ranks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK", 7)
    rng = random.Random(4)
    ends = [-2 ** 63, 2 ** 63 - 1, 0, -1, 1]
    rows = [(rng.choice([rng.randint(-5, 5), *ends]), rng.choice([rng.getrandbits(40), 3])) for _ in range(200)]
    spark.createDataFrame(rows, "a long, b long").repartition(5).write.parquet(str(tmp_path / "rows"))
    got = radix_sort.with_rank(spark.read.parquet(str(tmp_path / "rows")), ["a", "b"], "rank").collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r["rank"])] == sorted(rows)
    assert sorted(r["rank"] for r in got) == list(range(1, 201))


def vectors(rng, n, dims):
    """Random vectors, copies, near copies at several distances, and rows that cannot be compared."""
    base = [rng.normal(size=dims) for _ in range(n)]
    close = [b + rng.normal(size=dims) * s for b in base[:n // 4] for s in (0.02, 0.1, 0.2)]
    hot = [base[0] + rng.normal(size=dims) * 0.05 for _ in range(n // 2)]
    rows = [v.tolist() for v in base + close + hot] + [base[1].tolist()] * 9
    return rows + [None, [], [0.0] * dims, [NAN] * dims, [INF] + [1.0] * (dims - 1), [None] * dims, [1.0], [1e300] * dims, [1e-300] * dims]


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", 16)  # lists are compared in many blocks
    rows = vectors(np.random.default_rng(5), 60, 24)
    ids = [*range(-5, len(rows) - 7), None, 0]  # one NULL and one repeated id
    df = spark.createDataFrame([(i, v, 1) for i, v in zip(ids, rows)], "vec_id int, embedding array<double>, n_links int")
    good = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i]) / np.abs(rows[i]).max() for i in good}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = {i: [k for k in good if k != i and len(unit[k]) == len(unit[i]) and unit[k] @ unit[i] >= 0.95] for i in good}
    want = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        root = min((ids[k] for k in seen if ids[k] is not None), default=None)
        want.append((ids[i], len(links.get(i, [])), root, ids[i] == root))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = sorted((tuple(r) for r in vector_duplicates.near_duplicate_vectors(df, 0.95).collect()), key=order)
    found, there = sum(r[1] for r in got), sum(r[1] for r in want)
    assert 0.98 * there <= found <= there
    assert sum(a == b for a, b in zip(got, sorted(want, key=order))) >= 0.95 * len(want)
    assert vector_duplicates.near_duplicate_vectors(df.where("false"), 0.95).count() == 0


@pytest.mark.parametrize("size", [8192, 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROWS", size)
    monkeypatch.setattr(hard_negatives, "ANCHORS", size)
    rng = np.random.default_rng(6)
    rows = [(i, v, int(rng.integers(0, 3)), 1) for i, v in enumerate(vectors(rng, 60, 8)[:-2])]
    rows += [(1000, rows[0][1], None, 1), (None, rows[0][1], 1, 1), (1001, rows[0][1], 9, 1), rows[3]]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int, dims int")
    whole = hard_negatives.prepared(df, 16)
    got = sorted(map(tuple, hard_negatives.hard_negatives(whole, whole.where("vec_id % 3 = 0"), 4, 3, 70).collect()))
    kept = {i: (np.floor(np.array(v) * 16).astype(int), label) for i, v, label, _ in rows
            if i is not None and label is not None and v and None not in v and np.isfinite(v).all()}
    want = []
    for a, (x, label) in kept.items():
        scores = sorted((-int(x @ y), i, other) for i, (y, other) in kept.items() if i != a and len(x) == len(y))
        for positive, p, _ in [s for s in scores if s[2] == label][:4] if a % 3 == 0 else []:
            inside = [s for s in scores if s[2] != label and 70 * -positive <= 100 * -s[0] <= 100 * -positive]
            want += [(a, p, k + 1, i, -positive, -s) for k, (s, i, _) in enumerate(inside[:3])]
    assert got == sorted(want) and len(got) > 50
    empty = hard_negatives.prepared(df.where("false"), 16)
    assert hard_negatives.hard_negatives(empty, empty, 4, 3, 70).count() == 0
