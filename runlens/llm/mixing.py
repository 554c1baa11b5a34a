"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the line is cut into
blocks of equally many words. The training run is a row of slots, one block each.
Slot k belongs to the source whose share of the cumulative weights holds the k-th
van der Corput point, so every stretch of slots has close to the target mix. The
first slot of a source takes its first block, the second the next, and so on;
after its last document a source starts again.

With a power of two of slots, the van der Corput points are the whole grid of that
size in bit-reversed order. A source that needs n blocks owns n neighbouring grid
points, so its number of slots is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.tables import WORD, written

#: The schedule has 2 ** SLOT_BITS slots, and the blocks fill at least half of them,
#: so a block holds about 1/65,536 of all words at most, whatever the size of the corpus.
SLOT_BITS = 17
#: Documents are laid out within this many stretches per source, each by its own task.
STRETCHES = 1 << 13


def source_targets(totals: DataFrame, weights: list[float], most_repeats: int) -> DataFrame:
    """Words to take from each source.

    ``totals`` has one row per source with its words in ``source_size``. Sources in
    code-point order, NULL last, take the weights in turn and share the sum of all
    sizes; none gets more than ``most_repeats`` times its own size, and what is left
    over is shared again by weight. Adds source_no, weight and target. The windows
    run over one row per source.
    """
    by_name, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    t = (totals.withColumn("source_no", F.row_number().over(by_name) - 1)
         .withColumn("weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
         .withColumn("most", F.col("source_size") * most_repeats)
         .withColumn("reached_at", F.col("most") / F.col("weight"))
         .withColumn("total", F.sum("source_size").over(every)))
    # Sources reach their limits in this order as words per weight grow.
    order = Window.orderBy("reached_at", "source_no")
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    t = t.withColumn("capped", (F.col("total") - full) / rest > F.col("reached_at"))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("most"))).over(every), F.lit(0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(every)
    target = F.when(F.col("capped"), F.col("most").cast("double")).otherwise(left * F.col("weight") / open_weight)
    return t.withColumn("target", target).select("source", "source_no", "weight", "source_size", "target", "total")


def lay_out(docs: DataFrame, weights: list[float], most_repeats: int) -> tuple[DataFrame, DataFrame]:
    """Gives every document its place in its source's shuffled line of words.

    Returns the documents (doc_id, source, size, place, source_no, start) and the sources
    with their targets. The order is by a hash of id and text, so reruns agree. The
    running sum is taken within stretches of that order and over the stretches'
    sums, so no task holds a whole source.
    """
    sized = written(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("place")), "document_sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Written, so that Spark knows its size and sends it to all tasks while it is small.
    sources = written(source_targets(totals, weights, most_repeats), "source_targets")
    placed = (sized.join(sources.select(F.col("source").alias("name"), "source_no"),
                         F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("stretch", F.shiftright("place", 64 - STRETCHES.bit_length() + 1)))
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (placed.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
                 .select("source_no", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    within = (Window.partitionBy("source_no", "stretch").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("offset") + F.sum("size").over(within) - F.col("size")
    return placed.join(stretches, ["source_no", "stretch"]).select(
        "doc_id", "source", "size", "place", "source_no", start.alias("start")), sources


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of each source: source_no, block (0, 1, ...), slot, and the block size in words."""
    words = F.greatest(F.ceil(F.col("total") / (1 << (SLOT_BITS - 1))), F.lit(1))
    last = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    s = (sources.withColumn("block_words", words).withColumn("blocks", F.ceil(F.round("target") / F.col("block_words")))
         .withColumn("upto", F.sum("blocks").over(last)).where("blocks > 0"))
    point = F.explode(F.sequence(F.col("upto") - F.col("blocks"), F.col("upto") - 1))
    bits = F.lpad(F.bin("point"), SLOT_BITS, "0")
    by_slot = Window.partitionBy("source_no").orderBy("slot")
    return (s.select("source_no", "block_words", point.alias("point"))
            .withColumn("slot", F.conv(F.reverse(bits), 2, 10).cast("long"))
            .select("source_no", "slot", (F.row_number().over(by_slot) - 1).cast("long").alias("block")))


def mixture(laid: DataFrame, sources: DataFrame) -> DataFrame:
    """What each slot of the training run holds.

    Returns slot, at (the first word's place in its source's repeated line, which
    orders the pieces of a slot), doc_id, source_no, start, first_word (from 0, in
    the document) and words. Documents without words have no piece.
    """
    s = sources.select("source_no", "source_size", F.round("target").cast("long").alias("wanted"),
                       F.greatest(F.ceil(F.col("total") / (1 << (SLOT_BITS - 1))), F.lit(1)).alias("block_words"))
    # Every pass over the source, then every block that the document reaches into.
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("wanted") / F.col("source_size")) - 1))
    turns = (laid.where("size > 0").join(s.where("wanted > 0"), "source_no")
             .withColumn("turn", passes)
             .withColumn("from", F.col("turn") * F.col("source_size") + F.col("start"))
             .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("wanted"))).where("`to` > `from`"))
    block = F.explode(F.sequence(F.floor(F.col("from") / F.col("block_words")),
                                 F.floor((F.col("to") - 1) / F.col("block_words"))))
    at = F.greatest("from", F.col("block") * F.col("block_words"))
    end = F.least("to", (F.col("block") + 1) * F.col("block_words"))
    pieces = turns.withColumn("block", block).select(
        "source_no", "block", "doc_id", "start", at.alias("at"), (at - F.col("from")).alias("first_word"),
        (end - at).alias("words"))
    return pieces.join(schedule(sources), ["source_no", "block"]).select(
        "slot", "at", "doc_id", "source_no", "start", "first_word", "words")


def _mixed(docs: DataFrame, weights: list[float], most_repeats: int) -> DataFrame:
    """``mixed_documents`` with each document's place, a hash of its id and text."""
    laid, sources = lay_out(docs, weights, most_repeats)
    laid = written(laid, "document_places")
    taken = mixture(laid, sources).groupBy("source_no", "start").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_set("slot")).alias("slots"),
        F.array_sort(F.collect_list(F.struct("slot", "at", "first_word", "words"))).alias("pieces"))
    # Documents without words share the place of the next one.
    of = taken.select("source_no", "start", "taken", "slots", "pieces", F.lit(True).alias("has_words"))
    return (laid.withColumn("has_words", F.col("size") > 0).join(of, ["source_no", "start", "has_words"], "left")
            .join(sources.select("source_no", "source_size", "target"), "source_no")
            .select("place", "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("slots", F.array().cast("array<bigint>")).alias("slots"),
                    F.coalesce("pieces", F.array().cast(taken.schema["pieces"].dataType)).alias("pieces")))


def mixed_documents(docs: DataFrame, weights: list[float], most_repeats: int) -> DataFrame:
    """Every document with its slots in the training run and the words that they take from it, repeats counted.

    ``docs`` needs doc_id, source and text; other columns are ignored. A NULL text
    has no words, a NULL source is a source of its own, and repeated rows are
    documents of their own. Returns doc_id, source, size, source_size, target, taken, slots
    (in order, empty where nothing is taken) and pieces: slot, at, first_word and words of each stretch
    of the document, as in ``mixture``. All pieces in order of slot and at are the training run.
    """
    return _mixed(docs, weights, most_repeats).drop("place")


def mixed_texts(docs: DataFrame, weights: list[float], most_repeats: int) -> DataFrame:
    """``mixed_documents`` with the documents' texts.

    Texts cross the network once. Ids may repeat or be NULL: documents with the same id and the same
    text are alike, so each of them gets that text.
    """
    texts = docs.groupBy(F.xxhash64("doc_id", "text").alias("place")).agg(F.first("text").alias("text"))
    return _mixed(docs, weights, most_repeats).join(texts, "place").drop("place")
