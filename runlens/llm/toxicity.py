"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read a text word by word. One weighs insults, one lets threats count
only when aimed at someone, named before or after, and others raise what is aimed at the reader, and lower what
is denied or only reported. Composed, they score a clause as a whole instead of isolated
words. Insults and their weights are learned as word beginnings that are far more frequent
in texts labelled toxic, so inflected and compound forms are covered in any language.
Words too short for that are learned and matched whole. Threats are learned the same way,
from clauses that name someone: what is far more frequent there in toxic texts, but not
elsewhere. A short list of verbs with their forms holds even where no labelled text threatens.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.tables import held_out

#: At most this many toxic and as many other labelled documents are used to learn the insults.
FIT_ROWS = 5_000
LENGTHS = (4, 5, 6, 7, 8)
OPENING, CLOSING = "\"'([{<|*#-¿¡«„“‘", ".,;:!?\"')]}>|*#&%$-»“”’"
#: An insult or threat is this many times as frequent in toxic texts at least.
LEAST_RATIO = 6.0

INSULT, THREAT, TARGET, DENIAL, REPORT, END, OTHER = range(7)
WORDS = {
    THREAT: "kill kills killed killing murder murders murdered murdering stab stabs stabbed stabbing strangle strangles "
            "strangled strangling töten töte tötet getötet umbringen umbringe umgebracht ermorden ermordet tuer tuerai tué "
            "assassiner matar mataré matado asesinar",
    TARGET: "you your yours yourself du dich dir euch toi vous tú usted ustedes",
    DENIAL: "not never isn't aren't nicht kein keine niemals jamais nunca",
    REPORT: "said says wrote claimed called quoted sagte schrieb écrit dijo escribió",
}
ROLES = {w: symbol for symbol, words in WORDS.items() for w in words.split()}
THREAT_WEIGHT = 2.0

# Transducers: state -> symbol -> (next state, factor). A symbol without an arc keeps the state
# and the factor one; END returns to the first state.
# What a threat weighs is held back in "waiting" and paid when its target follows.
AIM = {"open": {TARGET: ("aimed", 1.0), THREAT: ("waiting", 1.0)}, "waiting": {TARGET: ("aimed", 1.0)},
       "aimed": {INSULT: ("aimed", 1.25)}}
DENIED = {"plain": {DENIAL: ("denied", 1.0)},
          "denied": {INSULT: ("plain", 0.5), THREAT: ("plain", 0.5), OTHER: ("fading", 1.0)},
          "fading": {INSULT: ("plain", 0.5), THREAT: ("plain", 0.5), OTHER: ("plain", 1.0)}}
REPORTED = {"own": {REPORT: ("reported", 1.0)}, "reported": {INSULT: ("reported", 0.6), THREAT: ("reported", 0.6)}}


def compose(*machines: dict) -> dict:
    """One transducer that runs all of them in step and multiplies their factors."""
    start = tuple(next(iter(m)) for m in machines)
    table, waiting = {}, [start]
    while waiting:
        state = waiting.pop()
        if state in table:
            continue
        table[state] = {}
        for symbol in range(7):
            if symbol == END:
                table[state][symbol] = (start, 1.0)
                continue
            arcs = [m[s].get(symbol, (s, 1.0)) for m, s in zip(machines, state)]
            table[state][symbol] = (tuple(a[0] for a in arcs), math.prod(a[1] for a in arcs))
            waiting.append(table[state][symbol][0])
    return table


GRAMMAR = compose(AIM, DENIED, REPORTED)
START = next(iter(GRAMMAR))


@dataclass(frozen=True)
class Lexicon:
    """Insults and threats by their beginnings, or whole if shorter, with log weights; evidence that a word without one takes away; prior log odds."""

    insults: dict[str, float]
    per_word: float
    prior: float
    threats: dict[str, float] = field(default_factory=dict)


def _short(bare: str) -> str:
    """The whole word if it is shorter than any beginning and has no role in the grammar, else nothing."""
    whole = bare.rstrip(CLOSING)
    return whole if len(whole) < LENGTHS[0] and whole not in ROLES else ""


def _symbol(word: str, lexicon: Lexicon) -> tuple[int, float, bool]:
    """Symbol and weight of a word, and whether it ends a clause."""
    bare = word.lstrip(OPENING)
    ends = word[-1] in ".,;:!?"
    starts = [*(bare[:k] for k in LENGTHS if len(bare) >= k), _short(bare)]
    for symbol, learned in ((INSULT, lexicon.insults), (THREAT, lexicon.threats)):
        for start in starts:
            if start in learned:
                return symbol, learned[start], ends
    symbol = ROLES.get(bare.rstrip(CLOSING), OTHER)
    return symbol, THREAT_WEIGHT if symbol == THREAT else 0.0, ends


def _aimed_words(words: list[str]) -> Counter:
    """Uses of each word in clauses that name a target."""
    found, clause = Counter(), []
    for word in words:
        clause.append(word.lstrip(OPENING))
        if word[-1] in ".,;:!?":
            if any(ROLES.get(w.rstrip(CLOSING)) == TARGET for w in clause):
                found.update(clause)
            clause = []
    if any(ROLES.get(w.rstrip(CLOSING)) == TARGET for w in clause):
        found.update(clause)
    return found


def _beginnings(words: Counter) -> Counter:
    """Uses of every word beginning and short word."""
    found = Counter()
    for w, n in words.items():
        for k in LENGTHS:
            if len(w) >= k:
                found[w[:k]] += n
        if short := _short(w):
            found[short] += n
    return found


def scorer(lexicon: Lexicon):
    """A function from a text to its probability of being toxic."""
    seen: dict[str, tuple[int, float, bool]] = {}

    def score(text: str | None) -> float:
        words = text.lower().split() if text else []
        if len(seen) > 1_000_000:  # words of many texts; a text's own new words come on top
            seen.clear()
        state, total, held = START, lexicon.prior - lexicon.per_word * len(words), 0.0
        for word in words:
            found = seen.get(word)
            if found is None:
                found = seen[word] = _symbol(word, lexicon)
            symbol, weight, ends = found
            if symbol != OTHER or state is not START:
                state, factor = GRAMMAR[state][symbol]
                if symbol == THREAT and state[0] == "waiting":
                    held += weight * factor
                else:
                    total += weight * factor
                if symbol == TARGET:
                    total, held = total + held, 0.0
                if ends or state == START:
                    state, held = START, 0.0
        return 1 / (1 + math.exp(-max(min(total, 30.0), -30.0)))

    return score


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Lexicon:
    """Learns insults and threats from labelled documents, held-out ones excepted.

    Takes the ids of least hash, ``fit_rows`` toxic and as many others at most. Without
    toxic labels nothing is learned, and every text without a listed threat keeps the prior.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    ids = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = ids.agg(F.avg("toxic")).first()[0] or 0.0
    prior = math.log((share + 1e-3) / (1 - share + 1e-3))
    draw = lambda toxic: ids.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)

    def uses(batches):
        """Texts and uses of each beginning in toxic and other texts, in all clauses and in those that name a target."""
        texts, counts = Counter(), Counter()
        for pdf in batches:
            for text, toxic in zip(pdf["text"], pdf["toxic"]):
                words = (text or "").lower().split()
                for aimed, found in ((False, Counter(w.lstrip(OPENING) for w in words)), (True, _aimed_words(words))):
                    here = _beginnings(found)
                    here[""] = sum(found.values())
                    for beginning, n in here.items():
                        counts[beginning, aimed, toxic] += n
                        texts[beginning, aimed, toxic] += 1
        yield pd.DataFrame([(*key, texts[key], n) for key, n in counts.items()],
                           columns=["beginning", "aimed", "toxic", "texts", "uses"])

    drawn = F.broadcast(draw(1).unionByName(draw(0)))  # 2 * fit_rows ids
    only = lambda toxic, column: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col(column))), F.lit(0))
    counts = (docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic")
              .mapInPandas(uses, "beginning string, aimed boolean, toxic int, texts long, uses long")
              .groupBy("beginning", "aimed").agg(only(1, "texts").alias("texts"), only(1, "uses").alias("toxic"),
                                                 only(0, "uses").alias("other")).checkpoint())
    totals = {r["aimed"]: r for r in counts.where("beginning = ''").collect()}

    def telling(aimed: bool, known: dict[str, float]) -> tuple[dict[str, float], float]:
        """Beginnings typical of toxic texts with their weights, shortest first, and how much more often they occur there."""
        all_ = totals.get(aimed)
        if not all_ or not all_["toxic"]:
            return {}, 0.0
        toxic_rate, other_rate = F.col("toxic") / all_["toxic"], (F.col("other") + 0.5) / max(all_["other"], 1)
        # At least one use in ten thousand words of toxic text: some thousand beginnings at most.
        rows = counts.where((F.col("aimed") == aimed) & (F.col("beginning") != "") & (F.col("texts") >= 5)
                            & (toxic_rate >= 1e-4) & (toxic_rate / other_rate >= LEAST_RATIO)).collect()
        found, extra = {}, 0.0
        for r in sorted(rows, key=lambda r: len(r["beginning"])):
            if not any(r["beginning"][:k] in found or r["beginning"][:k] in known for k in LENGTHS):
                often, rarely = r["toxic"] / all_["toxic"], (r["other"] + 0.5) / max(all_["other"], 1)
                found[r["beginning"]] = min(math.log(often / rarely), 5.0)
                extra += often - rarely
        return found, extra

    insults, extra = telling(False, {})
    return Lexicon(insults, extra, prior, telling(True, insults)[0])


def with_toxicity(docs: DataFrame, lexicon: Lexicon, into: str = "score") -> DataFrame:
    """Adds the probability that the whole text is toxic; NULL and empty texts keep the prior."""

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return texts.map(scorer(lexicon)).astype("float64")

    return docs.withColumn(into, toxicity(F.coalesce("text", F.lit(""))))
