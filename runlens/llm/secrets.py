"""Secrets in text: known patterns, and strings that pass for random.

Keys and tokens are drawn at random from the alphabet of an encoding; words, names
and paths are not. Each long run of key characters is tested for what randomness
implies: equally frequent characters (chi-squared), as many runs above and below the
middle of the alphabet as chance gives, and no correlation between neighbours. The
three p-values combine to one (Fisher).

Accepting a string as random at p >= t also lets some ordinary text through. How
much is estimated from all strings of the same encoding and length class: p-values of
random strings are spread evenly, those of ordinary text crowd near zero, so the upper
half of the p-values tells how many random strings there are, and what exceeds them
above t is false. The class takes the lowest t with few enough false discoveries.

All steps are DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.tables import once

#: Known secrets, in the order that ties follow: pattern, group to measure, and its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    "hex": (r"([0-9a-f]+)", 1, 24),
}
RANDOM = "random"
#: Equals signs belong to a key only as padding at its end; elsewhere they part a name from its value.
PADDING = r"(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
KEY_CHARACTERS = r"[A-Za-z0-9+/_-]{20,}" + PADDING
PATH_PART = r"[A-Za-z0-9+_-]{20,}" + PADDING
#: Alphabets from the narrowest: a string is read in the first that holds all its characters.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Levels of p at which a class may start to accept, and the share of false discoveries it may have.
LEVELS = [0.0001, 0.001, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5]
FALSE_SHARE = 0.05
#: Matches or spans that are handled together.
STRETCH = 128


def _groups(items: Column) -> Column:
    """An array in parts of STRETCH items, as adding to an array copies it."""
    starts = lambda x: F.sequence(F.lit(0), F.floor(F.size(x) / STRETCH).cast("int"))
    return once(items, lambda x: F.filter(F.transform(starts(x), lambda k: F.slice(x, k * STRETCH + 1, STRETCH)), lambda part: F.size(part) > 0))


def _placed(text: Column, pattern: str, make) -> Column:
    """All leftmost matches as ``make(match, start)``, starts counted in code points from 0.

    The text between the matches gives their places. It is only cut where there is a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("match"), between.alias("gap"))
    long = lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0))
    # Where each part begins, then each match within its part.
    parts = F.aggregate(
        _groups(pairs), F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,pairs:array<struct<match:string,gap:string>>>>").alias("out")),
        lambda a, part: F.struct((a["at"] + F.aggregate(part, F.lit(0), lambda n, p: n + long(p))).alias("at"),
                                 F.concat(a["out"], F.array(F.struct(a["at"].alias("at"), part.alias("pairs")))).alias("out")), lambda a: a["out"])
    empty = F.array().cast("array<struct<match:string,start:int>>")
    step = lambda a, p: F.struct(
        (a["at"] + long(p)).alias("at"),
        F.when(p["match"].isNull(), a["out"]).otherwise(F.concat(a["out"], F.array(F.struct(
            p["match"].alias("match"), (a["at"] + F.length(p["gap"])).alias("start"))))).alias("out"))
    placed = F.flatten(F.transform(parts, lambda part: F.aggregate(
        part["pairs"], F.struct(part["at"].alias("at"), empty.alias("out")), step, lambda a: a["out"])))
    return F.transform(F.when(text.rlike(pattern), placed).otherwise(empty), lambda m: make(m["match"], m["start"]))


def _span(kind: str, match: Column, start: Column) -> Column:
    order = [*PATTERNS, RANDOM].index(kind)
    return F.struct(start.alias("start"), F.lit(order).alias("rank"), (start + F.length(match)).alias("end"),
                    F.lit(kind).alias("kind"))


def known_secrets(text: Column) -> Column:
    """Spans of the known patterns by start, then kind, as array<struct<start, rank, end, kind>>."""
    spans = []
    for kind, (pattern, group, least) in PATTERNS.items():
        # Runs of hexadecimal digits are everywhere; too short ones are skipped by the pattern itself,
        # which changes no match as a run is always taken whole.
        if kind == "hex":
            pattern = r"(?<![0-9a-f])([0-9a-f]{%d,})" % least
        made = _placed(text, pattern, lambda m, at, k=kind, p=pattern, g=group, n=least: F.when(
            F.length(F.regexp_extract(m, p, g)) >= n, _span(k, m, at)))
        spans.append(F.filter(made, lambda s: s.isNotNull()))
    return F.array_sort(F.concat(*spans))


# Randomness -------------------------------------------------------------------

def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, within 0.0002."""
    return 1 / (1 + F.exp(F.greatest(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0)), F.lit(-600.0))))


def _read(token: Column) -> Column:
    """The string without padding, the first alphabet that holds it, and its name; NULL names none or a plain number."""
    body = F.rtrim(token, F.lit("="))
    fits = [F.when(F.translate(body, letters, "") == "", F.struct(F.lit(name).alias("encoding"), F.lit(letters).alias("letters")))
            for name, letters in ALPHABETS.items()]
    return F.struct(body.alias("body"), F.when(body.rlike("[^0-9]"), F.coalesce(*fits)).alias("as"))


def _valued(body: Column, letters: Column) -> Column:
    """What the tests need of a string: each character's place in the alphabet, and how often each occurs."""
    characters = F.filter(F.split(body, ""), lambda c: c != "")
    return F.struct(
        F.length(letters).cast("double").alias("size"), F.length(body).cast("double").alias("n"),
        F.transform(characters, lambda c: F.instr(letters, c) - 1).alias("values"),
        F.transform(F.array_distinct(characters), lambda c: F.length(body) - F.length(F.replace(body, c, F.lit("")))).alias("counts"))


def _combined_p(t: Column) -> Column:
    """p-value that the values are evenly and independently drawn from the alphabet."""
    v, n, size = t["values"], t["n"], t["size"]
    total = lambda items, f: F.aggregate(items, F.lit(0.0), lambda a, x: a + f(x))
    squares = total(t["counts"], lambda x: (x * x).cast("double"))
    free = size - 1
    chi = F.greatest(size * squares / n - n, F.lit(0.0))
    spread = 2 / (9 * free)
    even = _upper_tail((F.pow(chi / free, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
    pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b"))
    changes = total(pairs, lambda p: ((p["a"] * 2 >= size) != (p["b"] * 2 >= size)).cast("double"))
    runs = 2 * _upper_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    middle, variance = (size - 1) / 2, (size * size - 1) / 12
    together = total(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)) / variance
    serial = 2 * _upper_tail(F.abs(together) / F.sqrt(n - 1))
    # Fisher: chi-squared with six degrees of freedom.
    half = lambda ps: -F.aggregate(ps, F.lit(0.0), lambda a, p: a + F.log(F.greatest(p, F.lit(1e-300))))
    return once(half(F.array(even, runs, serial)), lambda h: F.exp(-h) * (1 + h + h * h / 2))


def key_strings(text: Column) -> Column:
    """Long runs of key characters with their tests, as array<array<struct<span, encoding, length_class, p>>>.

    A run with slashes may be a key or a path that holds one, so its long parts are tested too. Each inner array
    has a run first, then its parts. Strings that fit no alphabet are left out.
    """
    piece = lambda m, at: F.struct(m.alias("match"), at.alias("start"))
    parts = lambda m, at: F.when(m.contains("/"), _placed(m, PATH_PART, lambda part, k: piece(part, at + k))).otherwise(F.array())
    runs = _placed(text, KEY_CHARACTERS, lambda m, at: F.concat(F.array(piece(m, at)), parts(m, at)))
    # Step by step, so that what a step makes is there for the next one and not made again for every character.
    each = lambda groups, f: F.transform(groups, lambda group: F.transform(group, f))
    span = lambda s: _span(RANDOM, s["match"], s["start"]).alias("span")
    read = F.transform(each(runs, lambda s: F.struct(span(s), _read(s["match"]).alias("r"))), lambda group: F.filter(group, lambda s: s["r"]["as"].isNotNull()))
    valued = each(read, lambda s: F.struct(
        s["span"].alias("span"), s["r"]["as"]["encoding"].alias("encoding"), _valued(s["r"]["body"], s["r"]["as"]["letters"]).alias("t")))
    return each(valued, lambda s: F.struct(
        s["span"].alias("span"), s["encoding"].alias("encoding"), F.floor(F.log2(s["t"]["n"])).cast("int").alias("length_class"),
        _combined_p(s["t"]).alias("p")))


def acceptance_levels(docs: DataFrame) -> dict[tuple[str, int], float]:
    """The lowest p-value at which each encoding and length class counts as random.

    Counts cover all documents; one row per class, a few dozen in all, comes back.
    Classes that show no random strings are missing.
    """
    tokens = docs.select(F.explode(F.flatten(key_strings(F.coalesce("text", F.lit(""))))).alias("k")).select("k.*")
    counts = tokens.groupBy("encoding", "length_class").agg(*[
        F.count_if(F.col("p") >= level).alias(f"from_{k}") for k, level in enumerate(LEVELS)])
    out = {}
    for row in counts.collect():
        accepted = [row[f"from_{k}"] for k in range(len(LEVELS))]
        random = accepted[-1] / (1 - LEVELS[-1])
        for level, n in zip(LEVELS, accepted):
            if n and 1 - random * (1 - level) / n <= FALSE_SHARE:
                out[row["encoding"], row["length_class"]] = level
                break
    return out


def _stretches(spans: Column) -> Column:
    """Sorted spans in groups with the range that each covers, so that a search skips most of them."""
    return F.transform(_groups(spans), lambda g: F.struct(
        g[0]["start"].alias("start"), F.array_max(F.transform(g, lambda s: s["end"])).alias("end"), g.alias("spans")))


def with_secrets(docs: DataFrame, levels: dict[tuple[str, int], float], into: str = "secrets") -> DataFrame:
    """Adds the secrets of every whole text, by start, as array<struct<start, rank, end, kind>>.

    Starts and ends count code points, the end exclusive. A random string that overlaps a
    known secret is part of that one. NULL and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    accepted = lambda k: reduce(lambda rest, c: F.when((k["encoding"] == c[0][0]) & (k["length_class"] == c[0][1]),
                                                       k["p"] >= c[1]).otherwise(rest), levels.items(), F.lit(False))
    # A run comes before its parts, which add nothing if the whole run is a key.
    chosen = lambda group: F.when(accepted(group[0]) & (group[0]["span"]["end"] >= F.array_max(F.transform(group, lambda k: k["span"]["end"])))
                                  & (group[0]["span"]["start"] <= F.array_min(F.transform(group, lambda k: k["span"]["start"]))),
                                  F.slice(group, 1, 1)).otherwise(F.filter(group, accepted))
    keys = F.flatten(F.transform(F.filter(key_strings(text), lambda group: F.size(group) > 0), chosen))
    out = docs.withColumn("__known", known_secrets(text)).withColumn("__keys", F.transform(keys, lambda k: k["span"]))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    clear = lambda known: lambda k: ~F.exists(known, lambda part: overlap(part, k) & F.exists(part["spans"], lambda s: overlap(s, k)))
    extra = once(_stretches(F.col("__known")), lambda known: F.filter("__keys", clear(known)))
    return out.withColumn(into, F.array_sort(F.concat("__known", extra))).drop("__known", "__keys")


def described(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with a mask for each of its sorted spans; one that begins inside another only adds what reaches beyond it."""
    # First the stretch of text that a group of spans covers is cut out, then the spans within it.
    ends = lambda groups: F.transform(groups, lambda g: F.array_max(F.transform(g, lambda s: s["end"])))
    step = lambda part, origin: lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] >= a["at"], F.concat(a["out"], F.substring(part, a["at"] - origin + 1, s["start"] - a["at"]), F.lit(mask)))
        .otherwise(a["out"]).alias("out"))
    clean = lambda group, begin, end: once(F.substring(text, begin + 1, end - begin), lambda part: F.aggregate(
        group, F.struct(begin.alias("at"), F.lit("").alias("out")), step(part, begin), lambda a: a["out"]))
    reach = lambda e, k: F.coalesce(F.array_max(F.slice(e, 1, k)), F.lit(0))
    whole = lambda groups: once(ends(groups), lambda e: F.concat(
        F.array_join(F.transform(groups, lambda g, k: clean(g, reach(e, k), reach(e, k + 1))), ""),
        F.substring(text, F.array_max(e) + 1, F.length(text))))
    return once(_groups(spans), whole)


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in their texts replaced by a mask; nothing else changes."""
    found = with_secrets(docs, acceptance_levels(docs), "__secrets")
    return found.withColumn("text", F.when(F.size("__secrets") > 0, _masked(F.col("text"), F.col("__secrets"), mask))
                            .otherwise(F.col("text"))).drop("__secrets")
