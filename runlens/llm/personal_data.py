"""Personal data in text: known patterns, and what repeats or resembles them.

A skip-chain conditional random field labels the tokens that hold digits or an @. Tokens
that a known pattern covers are given; the others take their label from their own shape,
from their neighbours in the text, and from all tokens with the same content. So a
number that is written in full once is also found where only a part of it stands.
Loopy message passing over both kinds of links agrees on labels across each document.

The potentials are fitted piecewise: how often each shape, and each pair of neighbours,
carries each label in the corpus where the known patterns decide.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
TOKEN = re.compile(r"[^\s0-9@]*+[0-9@]\S*")
EDGES = ".,;:!?\"'()[]{}<>|*#&%$="
#: Neighbouring tokens influence each other up to this many characters apart.
NEAR = 3
ROUNDS, SURE = 12, 0.9
#: Contents of fewer characters than this repeat by chance.
SAME_FROM = 7
#: No card or phone number has more digits.
MOST_DIGITS = 19
#: What may stand between the parts of one number.
GAP = re.compile(r"[\s()-]*")
#: Weight of the link between a token and its content. By two of them a token tells another 148 to 1 to take its label.
SAME = 5.7
#: Digit runs of 1, 2, 3, 4, 5 to 6, 7 to 9, 10 to 12, and 13 or more digits.
LENGTH_CLASS = "1234556667778"
#: Texts are labelled together up to about this many characters.
TOGETHER = 1_000_000


def luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
            end = m.end()
        at = text.find("@", max(at + 1, end))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of the known patterns, by kind, then start."""
    out = [(0, a, b) for a, b in _emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d)]
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


# The field --------------------------------------------------------------------

def tokens_of(text: str) -> list[tuple[int, int]]:
    """Tokens with a digit or an @, without punctuation around them."""
    out = []
    for m in TOKEN.finditer(text):
        a, b = m.span()
        while a < b and text[a] in EDGES:
            a += 1
        while b > a and text[b - 1] in EDGES:
            b -= 1
        if a < b:
            out.append((a, b))
    return out


@lru_cache(1 << 16)
def shape(token: str) -> str:
    """Classes of the first three digit runs' lengths, + for more runs, and which kinds of other characters occur.

    There are at most 70,208 shapes, so statistics of all of them fit in memory however large the corpus is.
    """
    runs = re.findall("[0-9]+", token)
    lengths = "".join(LENGTH_CLASS[min(len(r), len(LENGTH_CLASS)) - 1] for r in runs[:3]) + "+" * (len(runs) > 3)
    rest = re.sub("[0-9@.+-]+", "", token)
    letters = any(c.isalpha() for c in rest)
    return f"{lengths} {''.join(c for c in '@.+-' if c in token)}{'a' * letters}{'_' * (rest != '' and not rest.isalpha())}"


def given_labels(tokens: list[tuple[int, int]], spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Kind of the known span that each token overlaps, or OTHER."""
    labels = np.full(len(tokens), OTHER)
    if spans and tokens:
        starts, ends = np.array(tokens).T
        for kind, a, b in reversed(spans):
            labels[np.searchsorted(ends, a, side="right"):np.searchsorted(starts, b)] = kind
    return labels


@dataclass
class Field:
    """Log potentials: labels by shape, and pairs of neighbouring labels."""

    shapes: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((OTHER + 1, OTHER + 1)))
    unseen: np.ndarray = field(default_factory=lambda: np.r_[np.full(OTHER, -4.0), 0.0])


def _neighbours(tokens: list[tuple[int, int]]) -> np.ndarray:
    near = [(i, i + 1) for i in range(len(tokens) - 1) if tokens[i + 1][0] - tokens[i][1] <= NEAR]
    return np.array(near, int).reshape(-1, 2)


def same_content(text: str, tokens: list[tuple[int, int]]) -> list[int]:
    """For every token, the first one that has the same content.

    Numbers are compared by their digits alone. Neighbouring ones are read as one number too, as
    it may be cut otherwise elsewhere, and two places hold the same number if the digits at one
    end with all those at the other. Tokens with the same digit of a number then belong together.
    Tokens with letters or an @, or with more digits than any number has, must be equal.
    """
    group = list(range(len(tokens)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    seen: dict = {}

    def join(key, i: int) -> None:
        a, b = root(seen.setdefault(key, i)), root(i)
        group[max(a, b)] = min(a, b)

    ends: dict[str, list[tuple[str, list[int], list[int]]]] = {}
    digits: list[str] = []
    for j, (a, b) in enumerate(tokens):
        content = re.sub(r"[\s().+-]", "", text[a:b].lower())
        number = re.sub("[^0-9]", "", content)
        plain = len(number) <= MOST_DIGITS and "@" not in content and not any(c.isalpha() for c in content)
        digits.append(number if plain else "")
        if not plain:
            if len(content) >= SAME_FROM:
                join(content, j)
            continue
        i, tail, owners, wholes = j, number, [j] * len(number), [len(number)]
        while (i and digits[i - 1] and len(tail) + len(digits[i - 1]) <= MOST_DIGITS and text[tokens[i][0]] != "+"
               and tokens[i][0] - tokens[i - 1][1] <= NEAR and GAP.fullmatch(text, tokens[i - 1][1], tokens[i][0])):
            i -= 1
            tail, owners = digits[i] + tail, [i] * len(digits[i]) + owners
            wholes.append(len(tail))
        if len(tail) >= SAME_FROM:
            ends.setdefault(tail[-SAME_FROM:], []).append((tail, owners, wholes))
    for places in ends.values():
        if len(places) > 1:
            numbers = {tail[-n:] for tail, _, wholes in places for n in wholes if n >= SAME_FROM}
            for tail, owners, _ in places:
                done = 0
                for n in range(SAME_FROM, len(tail) + 1):
                    if tail[-n:] in numbers:
                        for k in range(done + 1, n + 1):
                            join((tail[-n:], k), owners[-k])
                        done = n
    return [root(i) for i in range(len(tokens))]


def marginals(own: np.ndarray, links: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Label probabilities by loopy message passing; ``own`` and ``potentials`` (per link) are logarithms."""
    source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    between = np.exp(np.concatenate([potentials, potentials.transpose(0, 2, 1)]))
    back = np.r_[np.arange(len(links)) + len(links), np.arange(len(links))]
    message = np.zeros((len(source), own.shape[1]))
    belief = own
    for _ in range(ROUNDS):
        belief = own + np.stack([np.bincount(target, m, len(own)) for m in message.T], axis=1)
        told = belief[source] - message[back]
        told = np.einsum("ea,eab->eb", np.exp(told - told.max(axis=1, keepdims=True)), between)
        message = 0.5 * message + 0.5 * np.log(told / told.sum(axis=1, keepdims=True) + 1e-12)
    odds = np.exp(belief - belief.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def added_spans(texts: list[str], known: list[list[tuple[int, int, int]]], model: Field) -> list[list[tuple[int, int, int]]]:
    """Further spans of every text that the field is sure of; neighbouring tokens of a kind join.

    The texts are unconnected parts of one graph, so each gets the labels it has alone.
    """
    tokens = [tokens_of(text) for text in texts]
    given = np.concatenate([given_labels(items, spans) for items, spans in zip(tokens, known)])
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if (given < OTHER).all():
        return out  # nothing left to label
    own = np.array([model.shapes.get(shape(text[a:b]), model.unseen) for text, items in zip(texts, tokens) for a, b in items])
    own[given < OTHER] = -30.0
    own[given < OTHER, given[given < OTHER]] = 0.0
    first = np.cumsum([0] + [len(items) for items in tokens])
    near = np.concatenate([_neighbours(items) + at for items, at in zip(tokens, first)])
    groups = np.concatenate([np.array(same_content(text, items), int) + at for text, items, at in zip(texts, tokens, first)])
    # Every content that repeats is a node of its own, linked to all its tokens.
    repeats = np.flatnonzero(np.bincount(groups) > 1)
    members = np.flatnonzero(np.isin(groups, repeats))
    same = np.stack([members, len(own) + np.searchsorted(repeats, groups[members])], axis=1)
    potentials = np.concatenate([np.repeat(model.pairs[None], len(near), 0), np.repeat(SAME * np.eye(OTHER + 1)[None], len(same), 0)])
    nodes = np.concatenate([own, np.zeros((len(repeats), OTHER + 1))])
    odds = marginals(nodes, np.concatenate([near, same]), potentials)[:len(own)]
    best = odds.argmax(axis=1)
    sure = (given == OTHER) & (best != OTHER) & (odds.max(axis=1) >= SURE)
    for at in np.flatnonzero(sure).tolist():
        text = int(np.searchsorted(first, at, side="right")) - 1
        i, kind, spans = at - int(first[text]), int(best[at]), out[text]
        a, b = tokens[text][i]
        if spans and spans[-1][0] == kind and spans[-1][2] == tokens[text][i - 1][1] and a - spans[-1][2] <= NEAR:
            spans[-1] = (kind, spans[-1][1], b)
        else:
            spans.append((kind, a, b))
    return out


def learn(docs: DataFrame) -> Field:
    """Fits the potentials to all documents, whether or not a known pattern occurs in them.

    Shapes seen fewer than five times are left to the default; all others are kept.
    """

    def counted(batches):
        total: dict[tuple[str, int], int] = {}
        for pdf in batches:
            for text in pdf["text"]:
                tokens = tokens_of(text)
                labels = given_labels(tokens, known_spans(text)).tolist()
                keys = [("s" + shape(text[a:b]), k) for (a, b), k in zip(tokens, labels)]
                keys += [(f"p{labels[i]}", labels[i + 1]) for i in range(len(tokens) - 1)
                         if tokens[i + 1][0] - tokens[i][1] <= NEAR]
                for key in keys:
                    total[key] = total.get(key, 0) + 1
        yield pd.DataFrame([(a, b, n) for (a, b), n in total.items()], columns=["key", "label", "n"])

    with_digits = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    counts = with_digits.mapInPandas(counted, "key string, label int, n long")
    by_label = [F.coalesce(F.sum(F.when(F.col("label") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in range(OTHER + 1)]
    rows = (counts.groupBy("key").agg(F.sum("n").alias("n"), *by_label)
            .where((F.col("n") >= 5) | F.col("key").startswith("p")).collect())
    model, pairs = Field(), np.ones((OTHER + 1, OTHER + 1))
    for r in rows:
        n = np.array([r[f"n{k}"] for k in range(OTHER + 1)], float)
        if r["key"][0] == "p":
            pairs[int(r["key"][1:])] += n
        else:
            model.shapes[r["key"][1:]] = np.log((n + 0.1) / (n + 0.1).sum())
    # How much more often two labels meet than their frequencies say.
    joint = (pairs + pairs.T) / (pairs + pairs.T).sum()
    model.pairs = np.clip(np.log(joint / np.outer(joint.sum(0), joint.sum(0))), -math.log(20), math.log(20))
    return model


def with_personal_data(docs: DataFrame, model: Field) -> DataFrame:
    """Adds ``known`` and ``added``, arrays of spans (kind, start, end) for every whole text.

    Starts and ends count code points, the end exclusive. NULL and empty texts have none.
    Columns of these names are replaced.
    """
    spans = "array<struct<kind: int, start: int, end: int>>"

    @F.pandas_udf(f"known {spans}, added {spans}")
    def found(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda items: [{"kind": k, "start": a, "end": b} for k, a, b in items]
        rows = []
        for _, part in texts.groupby(texts.str.len().cumsum() // TOGETHER):
            known = [known_spans(text) for text in part]
            rows += [(as_rows(k), as_rows(a)) for k, a in zip(known, added_spans(part.tolist(), known, model))]
        return pd.DataFrame(rows, columns=["known", "added"])

    return docs.drop("known", "added").withColumn("__found", found(F.coalesce("text", F.lit("")))).select("*", "__found.*").drop("__found")
