"""Operators checked against brute-force Python on small inputs with odd rows."""

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runlens.functions.numeric import bytes_to_gib
from runlens.operators.graph import connected_components, follow_chains
from runlens.operators.ranking import global_rank, top_with_ties
from runlens.operators.median import BUCKET_BITS, exact_median
from runlens.operators.sequence import with_previous


def test_previous_row_matches_brute_force_with_gaps(spark):
    rng = random.Random(3)
    data = []
    for g in range(6):
        ids = sorted(rng.sample(range(1, 60), rng.randint(1, 25)))
        data += [(f"g{g}", s, rng.random()) for s in ids]
    # Exact copies count once; a NULL number has no predecessor and is nobody's.
    df = spark.createDataFrame(data + data[:5] + [("g0", None, 0.5)], "g string, s bigint, v double")
    got = {(r.g, r.s): (r.prev_s, r.prev_v) for r in with_previous(df, "g", "s", ["v"]).collect()}
    want = {}
    for g in {x[0] for x in data}:
        rows = sorted((s, v) for gg, s, v in data if gg == g)
        for i, (s, v) in enumerate(rows):
            want[(g, s)] = (rows[i - 1][0], rows[i - 1][1]) if i else (None, None)
    want[("g0", None)] = (None, None)
    out = with_previous(df, "g", "s", ["v"])
    assert out.count() == len(want) and got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-3, max_value=3), min_size=1, max_size=30))
def test_global_rank_is_sql_rank(spark, values):
    df = spark.createDataFrame([(i, Decimal(v) / 10) for i, v in enumerate(values)], "i int, x decimal(5,4)")
    got = {r.i: r.rank for r in global_rank(df, "x", "rank").collect()}
    xs = [Decimal(v) / 10 for v in values]
    assert got == {i: 1 + sum(1 for y in xs if y > x) for i, x in enumerate(xs)}


def test_top_with_ties_keeps_all_maxima(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", 2), (None, 5), (None, 4)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in top_with_ties(df, ["k"], "v").collect())
    assert got == [("", 5), ("a", 3), ("a", 3), ("b", 2)]


def test_follow_chains_roots_missing_and_cycles(spark):
    nodes = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("e", "e"), ("f", "g"), ("g", "f")],
        "id string, nxt string")
    got = {r.id: (r.root_id, r.hops, r.ended) for r in follow_chains(nodes, "id", "nxt").collect()}
    assert got == {"a": ("a", 0, "root"), "b": ("a", 1, "root"), "c": ("a", 2, "root"),
                   "d": ("d", 0, "missing"), "e": ("e", 0, "cycle"), "f": ("g", 1, "cycle"),
                   "g": ("f", 1, "cycle")}


def test_connected_components_brute_force(spark):
    rng = random.Random(5)
    pairs = [(f"u{rng.randint(0, 30):02d}", f"t{rng.randint(0, 25)}") for _ in range(40)]
    df = spark.createDataFrame(pairs, "user_id string, target string")
    got = {r.user_id: (r.component_id, r.component_size) for r in
           connected_components(df, "user_id", ["target"]).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_target = {}
    for u, t in pairs:
        by_target.setdefault(t, []).append(u)
    for us in by_target.values():
        for u in us:
            a, b = find(us[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    users = {u for u, _ in pairs}
    comps = {}
    for u in users:
        comps.setdefault(find(u), []).append(u)
    want = {u: (min(m), len(m)) for m in comps.values() for u in m}
    assert got == want


def test_bytes_to_gib_rounds_half_away_from_zero_exactly(spark):
    gib = 2 ** 30
    values = [0, 1, gib, gib // 2000, gib // 2000 + 1, -(gib // 2000) - 1, 536_870, 10 ** 20 + 7, -gib * 3 // 2]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "b decimal(38,0)")
    got = [r.g for r in df.select(bytes_to_gib(F.col("b")).alias("g")).collect()]
    from decimal import ROUND_HALF_UP
    want = [(Decimal(v) / Decimal(gib)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want


def test_exact_median_matches_brute_force(spark):
    import statistics

    rng = random.Random(11)
    data = []
    for g in range(10):
        n = rng.choice([1, 2, 3, 6, 41, 2000])
        spread = rng.choice([2, 10**6, 10**12])
        data += [(None if g % 3 == 0 else "k", g, rng.randint(-spread, spread)) for _ in range(n)]
    # Middle values in two different coarse buckets, repeats, and a NULL value.
    data += [("edge", 0, 7)] * 10 + [("edge", 0, 3 << BUCKET_BITS)] * 10 + [("edge", 0, None)]
    df = spark.createDataFrame(data, "k string, g int, v bigint")
    got = {(r.k, r.g): r.m for r in exact_median(df, ["k", "g"], "v", "m").collect()}
    want = {}
    for key in {(k, g) for k, g, _ in data}:
        vals = [v for k, g, v in data if (k, g) == key and v is not None]
        want[key] = float(statistics.median(vals))
    assert got == want
