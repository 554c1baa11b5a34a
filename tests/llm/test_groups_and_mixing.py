"""SimHash groups, benchmark leaks and source mixing against brute force, odd rows included."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from runlens.llm import decontamination, mixing, simhash

WORDS = [f"w{i}" for i in range(400)]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def brute_fingerprint(t, size=4):
    words = (t or "").encode().lower().split()
    if not words:
        return 0
    parts = [words] if len(words) <= size else [words[i:i + size] for i in range(len(words) - size + 1)]
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def components(values, radius):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(values)):
        for j in range(i):
            if bin((values[i] ^ values[j]) & (1 << 64) - 1).count("1") <= radius:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def test_near_duplicate_groups_match_brute_force(documents):
    rng = random.Random(1)
    base = [text(rng, 300) for _ in range(12)]
    texts = base + [b + " tail" for b in base] + [base[0].upper(), None, "", " \t\n", "one two", "äß Ö"]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, base[0], "s"), (None, base[1], "s")]
    prints = [brute_fingerprint(t) for _, t, _ in rows]
    roots = components(prints, 4)
    first = {r: min(rows[i][0] for i in range(len(rows)) if roots[i] == r and rows[i][0] is not None) for r in set(roots)}
    want = sorted(((i if i is not None else -1), p, first[r]) for (i, _, _), p, r in zip(rows, prints, roots))
    got = simhash.near_duplicate_groups(documents(rows), 4, 4).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.fingerprint, r.component_id) for r in got) == want
    kept = simhash.one_per_group(documents(rows), 4, 4)
    assert kept.columns == documents(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_links_connect_the_same_groups_through_keys_and_midpoints(spark, monkeypatch):
    rng = random.Random(2)
    centre = [rng.getrandbits(63) for _ in range(5)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for c in centre for _ in range(9)})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = components(values, 4)
    for limit in (4096, 3):  # the second sends nearly every key through midpoints
        monkeypatch.setattr(simhash, "DIRECT", limit)
        root = {r.fingerprint: r.root for r in simhash.grouped_fingerprints(df, 4).collect()}
        assert len(set(root.values())) == len(set(want))
        assert all((root[a] == root[b]) == (want[i] == want[j]) for i, a in enumerate(values) for j, b in enumerate(values))


def test_every_plan_finds_all_pairs():
    both = np.full((64, 64), 0.25) + 0.25 * np.eye(64)
    for n in (0, 10, 10 ** 6, 10 ** 9, 10 ** 11):
        plan = simhash.plan_parts(n, both * n, 4)
        assert sum(t + 1 for _, t in plan) >= 5  # five differing bits or fewer cannot exceed every threshold
        assert len({b for part, _ in plan for b in part}) == sum(len(part) for part, _ in plan)


def test_leaked_items(spark, documents):
    rng = random.Random(3)
    items = [text(rng, n) for n in (15, 30, 60, 60)]
    edited = items[3].split()
    edited[-1] = "other"
    rows = [(0, text(rng, 50), "s"), (1, f"{text(rng, 9)}\n{items[0].upper()}!!! {text(rng, 9)}", "s"), (2, items[1], "s"),
            (3, f"{text(rng, 40)} {' '.join(edited)} {text(rng, 2)}", "s"), (4, " ".join(items[2].split()[:30]), "s"),
            (5, None, "s"), (6, "", "s"), (7, "too short", "s"), (2, items[1], "s"), (None, items[0], "s")]
    bench = spark.createDataFrame([*enumerate(items), (8, "too short"), (9, None), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(documents(rows), bench).collect()}
    assert got == {(1, 0), (2, 1), (3, 3), (None, 0)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(documents(rows), bench).collect()) == [0, 4, 5, 6, 7]


def brute_targets(sizes, weights, most):
    """Targets by sharing the excess again until no source is over its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        open_ = sum(weight[s] for s in names if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / open_ for s in names}
        over = {s for s in names if s not in capped and target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mixture_meets_targets(documents):
    rng = random.Random(4)
    rows = [(i, text(rng, rng.choice([0, 1, 5, 80])), rng.choice(["a", "b", "b", "b", "é", None])) for i in range(200)]
    rows += [(900, text(rng, 3), "tiny"), (901, None, "a"), (5, rows[5][1], rows[5][2]), (None, "x y", "b"), (902, "", "empty")]
    out = mixing.mixed_documents(documents(rows), [5, 2, 1], 3).collect()
    assert len(out) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in out)
    sizes, taken = {}, {}
    for r in out:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    want = brute_targets(sizes, [5, 2, 1], 3)
    for r in out:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    again = mixing.mixed_documents(documents(rows[::-1]), [5, 2, 1], 3).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.size, r.taken)
    assert sorted(map(key, out)) == sorted(map(key, again))


def test_slots_keep_the_mix_in_every_stretch(documents):
    docs = documents([(i, " ".join(["w"] * 50), "ab"[i % 2]) for i in range(2000)])
    laid, sources = mixing.lay_out(docs, [3, 1], 3)
    slots = mixing.schedule(sources).join(sources.select("source_no", "source"), "source_no").orderBy("slot").collect()
    for upto in range(2000, len(slots), 5000):
        assert abs(sum(r.source == "a" for r in slots[:upto]) / upto - 0.75) < 0.01
    assert laid.where("size > 0").groupBy("source_no", "start").count().where("count > 1").isEmpty()


def test_documents_stand_in_the_slots_of_their_source(documents):
    docs = documents([(i, " ".join(["w"] * 50), "ab"[i % 2]) for i in range(2000)])
    rows = mixing.mixed_documents(docs, [3, 1], 3).collect()
    laid, sources = mixing.lay_out(docs, [3, 1], 3)
    owner = {r.slot: r.source for r in mixing.schedule(sources).join(sources.select("source_no", "source"), "source_no").collect()}
    held = [(slot, r.source) for r in rows for slot in r.slots]
    assert {slot for slot, _ in held} == set(owner) and all(owner[slot] == source for slot, source in held)
    early = [source for slot, source in held if slot < 20000]
    assert abs(early.count("a") / len(early) - 0.75) < 0.01


def test_the_training_run_can_be_put_together_from_the_pieces(documents):
    docs = documents([(i, " ".join(["w"] * (30 + i % 40)), "abb"[i % 3]) for i in range(3000)])
    rows = mixing.mixed_documents(docs, [3, 1], 3).collect()
    laid, sources = mixing.lay_out(docs, [3, 1], 3)
    block = max(1, -(-sum(r.size for r in rows) // 2 ** (mixing.SLOT_BITS - 1)))
    held = {}
    for r in rows:
        assert r.taken == sum(p.words for p in r.pieces) and set(r.slots) == {p.slot for p in r.pieces}
        assert all(p.words > 0 and p.first_word + p.words <= r.size for p in r.pieces)
        for p in r.pieces:
            held.setdefault(p.slot, []).append((p["at"], p.words))
    planned = {r.slot: r.block for r in mixing.schedule(sources).collect()}
    assert set(held) == set(planned)
    for slot, pieces in held.items():
        pieces.sort()
        assert pieces[0][0] == planned[slot] * block and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
    assert sum(sum(n for _, n in pieces) != block for pieces in held.values()) <= 2  # each source's last block


def test_empty_tables(spark, documents):
    none = documents([(1, "x", "s")]).where("doc_id = 0")
    bench = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert simhash.near_duplicate_groups(none, 4, 4).isEmpty()
    assert decontamination.leaked_items(none, bench).isEmpty()
    assert decontamination.without_leaks(documents([(1, "x", "s")]), bench.where(F.lit(False))).count() == 1
    assert mixing.mixed_documents(none, [5, 2, 1], 3).isEmpty()


def test_no_copy_just_similar_enough_is_lost(spark, documents):
    rng = random.Random(8)
    passages = [["".join(rng.choices("abcdefghij", k=5)) for _ in range(51)] for _ in range(400)]
    items = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    # One changed word in the middle leaves 42 of 52 equally heavy shingles shared.
    docs = documents([(i, " ".join([*p[:25], "other", *p[26:]]), "s") for i, p in enumerate(passages)])
    leaks = decontamination.leaked_items(docs, items, 0.8).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(i, i) for i in range(400)]


def weighted_similarity(a, b):
    parts = lambda words: {tuple(words[i:i + 5]): sum(map(len, words[i:i + 5])) for i in range(len(words) - 4)}
    a, b = parts(a), parts(b)
    return sum(w for s, w in a.items() if s in b) / sum((a | b).values())


def test_windows_pushed_off_by_added_words_are_found(spark, documents):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    items = [[word() for _ in range(60)] for _ in range(150)]
    rows, want = [], set()
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(rng.choice([1, 2])):
            copy.insert(rng.randrange(5, 55), word())
        text = [word() for _ in range(20)] + copy + [word() for _ in range(20)]
        rows.append((i, " ".join(text), "s"))
        if max(weighted_similarity(text[k:k + 60], item) for k in range(len(text) - 59)) >= 0.8:
            want.add((i, i))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(documents(rows), bench).collect()}
    assert len(want) > 50 and got == want
