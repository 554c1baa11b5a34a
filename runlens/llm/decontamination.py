"""Benchmark passages in training documents, found by SimHash over item-sized windows.

Texts are compared as lower-cased letters and digits in shingles of five words. A
shingle weighs as much as it has characters. A document leaks an item if a window
with as many words as the item has at least the wanted weighted similarity to it:
the weight of shared shingles over the weight of all shingles of both.

1. Windows: an item and a window that similar share more than a fifth of the item's
   weight, so they share one of the item's *anchors*, its heaviest shingles that together
   weigh more than the rest may miss. Each anchor found in a document gives the window
   that lines up with the item there.
2. Each window gets a SimHash fingerprint. Fingerprints are cut into blocks, and the
   index holds every item under its anchors and all block values within the block radius,
   so a window meets every item within the Hamming radius that shares an anchor with it,
   and no others. Equal fingerprints are looked up once, however many documents hold them.
3. The exact similarity decides about those candidates. Words that were added or left out
   push the most similar window away from the anchor, so where the window that lines up
   falls short, its neighbours are compared too.

All steps are DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.tables import once, written

SHINGLE = 5
BITS, BLOCKS = 64, 8
WIDTH = BITS // BLOCKS
#: The index holds every block value with up to this many bits flipped.
FLIPS = 2
#: Differing bits at most: with one more, every block could differ in more than FLIPS.
RADIUS = (FLIPS + 1) * BLOCKS - 1
#: Anchors that are sent to every executor at once (about 50 MB); more take further passes.
ANCHORS_PER_PASS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits; empty for NULL."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hash_at(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE)])


def shingles_of(words: Column) -> Column:
    """All shingles as (h, weight), in order and with repeats."""
    at = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    return F.transform(at, lambda i: F.struct(
        _hash_at(words, i).alias("h"),
        sum((F.length(F.get(words, i + k)) for k in range(1, SHINGLE)), F.length(F.get(words, i))).alias("weight")))


def simhash(shingles: Column) -> Column:
    """64 weighted majority bits of the shingles' hashes."""
    def bit(b: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda total, s: total + F.when(
            F.getbit(s["h"], b) == 1, s["weight"]).otherwise(-s["weight"]))
        return votes > 0
    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), bit)
    return F.aggregate(bits, F.lit(0).cast("long"), lambda total, b: F.shiftleft(total, 1).bitwiseOR(b.cast("long")))


def similarity(a: Column, b: Column) -> Column:
    """Weight of shared shingles over the weight of all; a shingle that repeats counts once."""
    weight = lambda s: F.aggregate(s, F.lit(0), lambda total, x: total + x["weight"])
    return weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))


def _block(fingerprint: Column, k: int) -> Column:
    return F.shiftrightunsigned(fingerprint, k * WIDTH).bitwiseAND(F.lit((1 << WIDTH) - 1))


def benchmark_index(items: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Items with fingerprints and shingles, and their anchors.

    An anchor's ``shift`` says how many words a similar window may be off at most: each
    leaves one of the item's shingles unmatched, and adds one of at least SHINGLE characters.
    Items under five words are too short to tell a leak from ordinary speech and are left out.
    """
    known = (items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
             .select("item_id", F.size("words").alias("n"), shingles_of(F.col("words")).alias("shingles"))
             .withColumn("item_fingerprint", simhash(F.col("shingles"))).distinct().checkpoint())
    total = F.aggregate("shingles", F.lit(0), lambda t, s: t + s["weight"])
    heavy = F.reverse(F.array_sort(F.transform("shingles", lambda s, i: F.struct(
        s["weight"].alias("weight"), i.alias("offset"), s["h"].alias("h")))))
    before = F.aggregate(F.slice("heavy", 1, F.col("k")), F.lit(0), lambda t, s: t + s["weight"])
    spare = F.col("total") * (1 - least) + 1e-6
    lost = F.aggregate(F.reverse("heavy"), F.struct(F.lit(0.0).alias("weight"), F.lit(0).alias("shift")), lambda a, s: F.struct(
        (a["weight"] + s["weight"] + least * SHINGLE).alias("weight"),
        (a["shift"] + (a["weight"] + s["weight"] + least * SHINGLE <= spare).cast("int")).alias("shift")), lambda a: a["shift"])
    anchors = (known.select("item_id", "n", "item_fingerprint", total.alias("total"), heavy.alias("heavy"))
               .withColumn("shift", lost)
               .select("*", F.posexplode("heavy").alias("k", "anchor")).where(before <= spare)
               .select(F.col("anchor.h").alias("h"), "n", F.col("anchor.offset").alias("offset"), "shift",
                       "item_id", "item_fingerprint"))
    return known, anchors.checkpoint()


def aligned_windows(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Item-sized windows of the documents at which an anchor lines up.

    Only shingle hashes meet the anchors; the words of a window are cut out after
    that, within the same stage, so the documents' texts are never shuffled. Returns
    doc_id, text_hash, n, start, lo (where ``around`` begins), around (the window's words and
    as many more on both sides as it may be off) and anchors (the hashes that line up).
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    places = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(0), F.size("words") - SHINGLE))
    at = words.select("*", F.explode(places).alias("at"))
    at = at.withColumn("h", _hash_at(F.col("words"), F.col("at")))
    wanted = anchors.groupBy("h", "n", "offset").agg(F.max("shift").alias("shift")).checkpoint()
    passes = -(-wanted.count() // ANCHORS_PER_PASS) or 1
    found = None
    for k in range(passes):
        some = wanted.where(F.pmod(F.col("h"), F.lit(passes)) == k) if passes > 1 else wanted
        last = F.greatest(F.size("words") - F.col("n"), F.lit(0))
        start = F.greatest(F.least(F.col("at") - F.col("offset"), last), F.lit(0))
        lo, hi = F.greatest(start - F.col("shift"), F.lit(0)), F.least(start + F.col("shift"), last)
        hit = at.join(F.broadcast(some), "h").select(
            "doc_id", "text_hash", "n", start.alias("start"), lo.alias("lo"),
            F.slice("words", lo + 1, hi - lo + F.col("n")).alias("around"), "h")
        found = hit if found is None else found.unionByName(hit)
    return written(found.groupBy("doc_id", "text_hash", "n", "start", "lo", "around").agg(
        F.collect_set("h").alias("anchors")), "benchmark_windows")


def similar_fingerprints(windows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Pairs of a window's and an item's fingerprint within the radius that share length and anchor.

    Returns n, fingerprint, item_id and item_fingerprint, each pair once.
    """
    blocks = lambda of: F.posexplode(F.array(*[_block(F.col(of), k) for k in range(BLOCKS)])).alias("block", "value")
    probes = windows.select("n", "fingerprint", F.explode("anchors").alias("h")).distinct()
    near = F.explode(F.array(*[F.lit(v) for v in range(1 << WIDTH) if v.bit_count() <= FLIPS]))
    met = anchors.join(probes.select("h", "n").distinct(), ["h", "n"], "left_semi")
    index = (met.select("h", "n", "item_id", "item_fingerprint").distinct().select("*", blocks("item_fingerprint"))
             .withColumn("flip", near).withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))
    differ = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    first = F.coalesce(*[F.when(F.bit_count(_block(differ, k)) <= FLIPS, k) for k in range(BLOCKS)])
    return (probes.select("*", blocks("fingerprint")).join(index, ["h", "n", "block", "value"])
            .where((F.bit_count(differ) <= RADIUS) & (F.col("block") == first))
            .select("n", "fingerprint", "item_id", "item_fingerprint").distinct())


def leaked_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Every document and benchmark item that it holds a copy of.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    NULL, empty and short texts leak nothing, and repeated rows count once. Returns doc_id,
    text_hash (which tells documents with the same id apart), item_id, and the best window's
    similarity, first word (counted from 0) and number of words.
    """
    known, anchors = benchmark_index(items, least)
    shingles = lambda k: once(F.slice("around", k + 1, F.col("n")), shingles_of)
    windows = written(aligned_windows(docs, anchors).withColumn(
        "fingerprint", once(shingles(F.col("start") - F.col("lo")), simhash)), "benchmark_fingerprints")
    pairs = written(similar_fingerprints(windows, anchors), "benchmark_candidates")
    of = known.select(F.col("item_id").alias("of_item"), F.col("n").alias("of_n"),
                      F.col("item_fingerprint").alias("of_fingerprint"), F.col("shingles").alias("item_shingles"))
    candidates = windows.drop("anchors").join(
        pairs.join(of, (F.col("item_fingerprint") == F.col("of_fingerprint")) & (F.col("n") == F.col("of_n"))
                   & F.col("item_id").eqNullSafe(F.col("of_item"))).select("n", "fingerprint", "item_id", "item_shingles"),
        ["n", "fingerprint"])
    alike = lambda k: once(shingles(k), lambda s: similarity(s, F.col("item_shingles")))
    fit = lambda value, start: F.struct(value.alias("similarity"), (-start).alias("start"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("around") - F.col("n"), F.lit(0)))
    shifted = F.array_max(F.transform(starts, lambda k: fit(alike(k), F.col("lo") + k)))
    # Windows that share nothing but a chance fingerprint have no neighbour worth a look.
    fitting = once(alike(F.col("start") - F.col("lo")), lambda found: F.when(
        (found > 0) & (found < least), shifted).otherwise(fit(found, F.col("start"))))
    checked = candidates.select("doc_id", "text_hash", "item_id", "n", fitting.alias("fit"))
    best = F.max(F.struct("fit.similarity", "fit.start", "n")).alias("best")
    return checked.groupBy("doc_id", "text_hash", "item_id").agg(best).where(F.col("best.similarity") >= least).select(
        "doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.start")).alias("first_word"),
        F.col("best.n").alias("words"), "text_hash")


def without_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = leaked_items(docs, items, least).select("text_hash").distinct()
    marked = docs.withColumn("__text_hash", F.xxhash64("text"))
    return marked.join(leaks, marked["__text_hash"] == leaks["text_hash"], "left_anti").drop("__text_hash")
