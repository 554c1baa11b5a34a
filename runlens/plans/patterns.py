"""What makes runs fail or score differently: frequent failure patterns, shares of variance by setting, and
lasting shifts in a model's results.
"""

from __future__ import annotations

from itertools import combinations
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numeric import number_key, parse_decimal
from runlens.plans import facts
from runlens.plans.analytics import PARAMETER_NAMES, hyperparameter_wide
from runlens.plans.facts import Tables

# Failure patterns ----------------------------------------------------------------

FEWEST_RUNS = 10
LEAST_PERCENT = 1
LEAST_LIFT = (3, 2)
LONGEST_NUMBER = 1000


#: Numbers that are plain already.
PLAIN_NUMBER = r"^(0|-?[1-9][0-9]*|-?(0|[1-9][0-9]*)\.[0-9]*[1-9])\z"


def _spelled_out(key: Column) -> Column:
    """The plain form of a number from its ``number_key``."""
    part = lambda k: F.regexp_extract(key, r"^(-?)([0-9]+)e?(-?[0-9]*)\z", k)
    digits, power = part(2), F.coalesce(part(3).try_cast("int"), F.lit(0))
    before = F.length(digits) + power  # digits before the point
    shown = (F.when(power >= 0, F.concat(digits, F.repeat(F.lit("0"), power)))
             .when(before > 0, F.concat(F.substring(digits, F.lit(1), before), F.lit("."), F.substring(digits, before + 1, F.length(digits))))
             .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -before), digits)))
    return F.when(key == "0", "0").when(F.abs(F.coalesce(part(3).try_cast("decimal(38,0)"), F.lit(0))) > LONGEST_NUMBER, key).otherwise(
        F.concat(part(1), shown))


def plain_number(text: Column) -> Column:
    """A decimal number without exponent, plus sign, blanks or needless zeros; NULL for other text.

    Numbers with more than LONGEST_NUMBER zeros in a row keep an exponent. The key of a number takes many
    steps, so it is worked out once, as the element of an array, and only for numbers that are not plain yet.
    """
    return F.when((F.length(text) <= LONGEST_NUMBER) & text.rlike(PLAIN_NUMBER), text).otherwise(
        F.transform(F.array(number_key(text)), _spelled_out)[0])


def run_traits(t: Tables) -> DataFrame:
    """Finished runs of existing versions, with ``failed`` and ``traits``: algorithm, datasets and settings as name=value."""
    runs = facts.runs(t, "status", "model_id", "version_no").where(F.col("status").isin("Completed", "Failed")).join(
        t["model_version"].select("model_id", "version_no", "algorithm"), ["model_id", "version_no"])
    named = lambda name, value: F.concat(name, F.lit("="), value).alias("trait")
    settings = t["hyperparameter"].where(F.col("parameter_name") != "random_state").select(
        "run_id", named(F.col("parameter_name"), F.coalesce(plain_number(F.col("value")), F.col("value"))))
    data = t["dataset_used"].select("run_id", named(F.lit("dataset"), F.col("dataset_id")))
    traits = (runs.select("run_id", named(F.lit("algorithm"), F.col("algorithm"))).unionByName(settings).unionByName(data)
              .groupBy("run_id").agg(F.collect_set("trait").alias("traits")))
    return runs.join(traits, "run_id", "left").select(
        "run_id", (F.col("status") == "Failed").alias("failed"), F.coalesce("traits", F.array().cast("array<string>")).alias("traits"))


def failure_patterns(t: Tables, out: str) -> DataFrame:
    """Sets of traits that at least 1% of finished runs, and ten, have together, and that fail 1.5 times as often as all.

    Frequent sets are mined twice, among all runs and among the failed ones, both by FP-growth, which
    spreads the search over the traits. A set with enough lift is frequent among failed runs too, so joining both results finds every one.
    The runs' traits are written to ``out``. Returns traits, runs, failed and lift.
    """
    run_traits(t).write.parquet(out)
    runs = t["training_run"].sparkSession.read.parquet(out)
    n, failed = runs.agg(F.count(F.lit(1)), F.count_if("failed")).first()
    over, under = LEAST_LIFT
    least = max(FEWEST_RUNS, -(-n * LEAST_PERCENT // 100))

    def frequent(rows: DataFrame, size: int, count: int, name: str) -> DataFrame:
        # Half a run less, so that rounding never loses a set with just enough.
        found = FPGrowth(itemsCol="traits", minSupport=min(max(count - 0.5, 0.5) / max(size, 1), 1.0)).fit(rows.select("traits")).freqItemsets
        return found.select(F.array_sort("items").alias("traits"), F.col("freq").alias(name))

    sets = frequent(runs, n, least, "runs").where(F.col("runs") >= least)
    fails = frequent(runs.where("failed"), failed, -(-over * failed * least // (under * max(n, 1))), "failed")
    return (sets.join(fails, "traits").where(F.col("failed") * n * under >= F.col("runs") * failed * over)
            .select("traits", "runs", "failed", (F.col("failed") / F.col("runs") / (F.lit(failed) / n)).alias("lift")))


# Shares of variance ---------------------------------------------------------------

#: Numbers fall into as many ranges of equal size, and as many texts are levels of their own.
LEVELS = 10
#: Standard deviations by which a share must stand out from noise.
NOISE_LIMIT = 3.0


def configured_scores(t: Tables) -> DataFrame:
    """Completed runs with snapshots: ``final_f1``, and the text of each known setting (NULL where it is missing)."""
    final = facts.final_snapshots(t, with_count=False).select("run_id", F.col("f1_score").cast("double").alias("final_f1"))
    return facts.completed_runs(t).select("run_id").join(final, "run_id").join(hyperparameter_wide(t), "run_id", "left")


def _with_levels(rows: DataFrame, settings: list[str]) -> DataFrame:
    """Replaces each setting by a small whole number: 0 if missing, else its range of numbers, a frequent text, or any other."""
    number = {s: parse_decimal(F.col(s)).cast("double") for s in settings}
    rows = rows.withColumns({f"number_{s}": number[s] for s in settings})
    shares = [k / LEVELS for k in range(LEVELS)]
    learned = rows.agg(*[F.percentile_approx(f"number_{s}", shares, 10_000).alias(f"starts_{s}") for s in settings],
                       *[F.call_function("approx_top_k", F.when(F.col(f"number_{s}").isNull(), F.col(s)), F.lit(LEVELS)).alias(f"texts_{s}") for s in settings]).first()

    def level(s: str) -> Column:
        starts = F.array(*map(F.lit, sorted(set(learned[f"starts_{s}"] or [])))).cast("array<double>")
        texts = F.array(*[F.lit(found["item"]) for found in learned[f"texts_{s}"] or [] if found["item"] is not None]).cast("array<string>")
        at, value = F.array_position(texts, F.col(s)), F.col(f"number_{s}")
        return (F.when(F.col(s).isNull(), 0).when(value.isNotNull(), 1 + F.size(F.filter(starts, lambda x: x <= value)))
                .when(at > 0, LEVELS + 1 + at).otherwise(2 * LEVELS + 2).cast("int"))

    return rows.withColumns({s: level(s) for s in settings})


def _explained(cells: pd.DataFrame, groups: list[str], total: float, n: int) -> float:
    """Share of variance between the cells beyond what ``groups`` explain one by one, less what noise would give."""
    size, mean = cells["n"].to_numpy(float), (cells["total"] / cells["n"]).to_numpy()
    columns = [np.ones(len(cells))] + [(cells[g] == level).to_numpy(float) for g in groups for level in cells[g].unique()[1:]]
    design, root = np.stack(columns, axis=1), np.sqrt(size)
    fitted = design @ np.linalg.lstsq(design * root[:, None], mean * root, rcond=None)[0]
    free = len(cells) - np.linalg.matrix_rank(design)
    within = (cells["squares"] - cells["total"] ** 2 / cells["n"]).sum()
    left = n - len(cells)
    if free < 1 or left < 1:
        return 0.0
    noise, between = within / left, (size * (mean - fitted) ** 2).sum()
    if between <= noise * (free + NOISE_LIMIT * np.sqrt(2 * free * (1 + free / left))):
        return 0.0
    return max(0.0, (between - free * noise) / total)


def variance_shares(rows: DataFrame, outcomes: list[str], settings: list[str]) -> DataFrame:
    """How much of each outcome's variance every setting explains alone, and every pair beyond both alone.

    ``rows`` has one row per run, outcomes as double and settings as text. A two-way analysis of variance over the settings'
    levels, a missing value being one: runs are counted and summed per pair of levels in one pass, and only these
    small tables are analysed. What noise alone would explain is taken off. Where settings go together, their shares
    overlap; shares of more than all are scaled down to all. Returns outcome, setting_a, setting_b (equal
    for a single setting, else in text order) and share.
    """
    settings = sorted(settings)
    pairs = [(a, b) for k, a in enumerate(settings) for b in settings[k:]]
    levels = _with_levels(rows, settings)
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("setting_a"), F.lit(b).alias("setting_b"), F.col(a).alias("a"), F.col(b).alias("b"))
                               for a, b in pairs])).alias("pair")
    scores = F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("y")) for o in outcomes])).alias("score")
    cells = (levels.select(*outcomes, each).select("pair.*", scores).select("setting_a", "setting_b", "a", "b", "score.*").where("y IS NOT NULL")
             .groupBy("outcome", "setting_a", "setting_b", "a", "b")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"), F.sum(F.col("y") * F.col("y")).alias("squares")))

    def analyse(cells: pd.DataFrame) -> pd.DataFrame:
        one = cells[(cells["setting_a"] == settings[0]) & (cells["setting_b"] == settings[0])]
        n = int(one["n"].sum())
        total = one["squares"].sum() - one["total"].sum() ** 2 / n
        found = []
        for (a, b), part in cells.groupby(["setting_a", "setting_b"]):
            varies = total > 1e-9 * max(one["squares"].sum(), 1e-300)
            found.append((part["outcome"].iloc[0], a, b, _explained(part, [] if a == b else ["a", "b"], total, n) if varies else 0.0))
        out = pd.DataFrame(found, columns=["outcome", "setting_a", "setting_b", "share"])
        out["share"] /= max(1.0, out["share"].sum())
        return out

    return cells.groupBy("outcome").applyInPandas(analyse, "outcome string, setting_a string, setting_b string, share double")


# Lasting shifts --------------------------------------------------------------------

SHORTEST_STRETCH = 5


def best_breaks(scores: np.ndarray, shortest: int = SHORTEST_STRETCH) -> list[int]:
    """Where to cut a sequence of whole numbers so that squared deviations plus a penalty per cut are least.

    Dynamic programming over the last cut. A cut that another beats for all later ends is dropped, so series
    with shifts take little more than linear time. Ties go to fewer cuts, then to earlier ones.
    """
    n = len(scores)
    if n < 2 * shortest:
        return []
    x = scores - int(scores[0])
    sums, squares = (np.concatenate(([0.0], np.cumsum(v.astype(float)))) for v in (x, x * x))
    penalty = 2 * float((np.diff(x).astype(float) ** 2).mean()) * log(n)
    best, cuts, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = -penalty

    def path(at: int) -> list[int]:
        found = []
        while at:
            found.append(int(at))
            at = last[at]
        return found[::-1]

    starts, dropped = np.array([0]), {}
    for end in range(shortest, n + 1):
        if end - shortest >= shortest:
            starts = np.append(starts, end - shortest)
        if end in dropped:
            starts = np.setdiff1d(starts, dropped.pop(end), assume_unique=True)
        length = end - starts
        cost = best[starts] + penalty + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / length
        least = cost.min()
        tied = starts[cost <= least + 1e-9 * (1 + squares[end])]
        if len(tied) > 1:
            tied = tied[cuts[tied] == cuts[tied].min()]
        start = min(tied.tolist(), key=path) if len(tied) > 1 else int(tied[0])
        best[end], last[end], cuts[end] = least, start, cuts[start] + 1
        beaten = starts[cost > least + penalty + 1e-9 * (1 + squares[end])]
        if len(beaten):  # by a cut at this end, which needs a whole stretch after it
            dropped[end + shortest] = np.union1d(dropped.get(end + shortest, []), beaten).astype(int)
    return path(last[n])


def model_f1_change_points(t: Tables) -> DataFrame:
    """The runs from which a model's final F1 has a lastingly different mean, with the means before and after.

    Completed runs in order of their start are divided into stretches of at least five runs. A break costs
    four times the noise variance (from differences of neighbours) times the logarithm of the number of runs. Final
    scores outside 0 to 1 are left out. One model's final scores, one row per run, are held by one task.
    """
    final = facts.final_snapshots(t, with_count=False).where(F.col("f1_score").between(0, 1)).select(
        "run_id", (F.col("f1_score") * 10_000).cast("int").alias("units"))
    runs = facts.completed_runs(t, "model_id", "start_time").join(final, "run_id")

    def find(runs: pd.DataFrame) -> pd.DataFrame:
        runs = runs.sort_values(["start_time", "run_id"], ignore_index=True)
        units = runs["units"].to_numpy(np.int64)
        at = best_breaks(units)
        means = [part.mean() / 10_000 for part in np.split(units, at)]
        first = runs.loc[at]
        return pd.DataFrame({"model_id": first["model_id"], "first_run_id": first["run_id"], "start_time": first["start_time"],
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return runs.select("model_id", "run_id", "start_time", "units").groupBy("model_id").applyInPandas(
        find, "model_id string, first_run_id string, start_time timestamp_ntz, mean_before double, mean_after double")
