"""Held-out accuracy of the learned scores, and their results on odd rows."""

import pytest

from runlens.llm import jobs, quality_classifier, toxicity
from runlens.llm.tables import read_table


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    base = f"{data_root}/sf0.1"
    scored = job(spark, base).where("held_out").join(read_table(spark, base, "labels"), "doc_id").where(f"{label} IS NOT NULL")
    rows = scored.select("predicted", label).collect()
    assert sum(r["predicted"] == r[label] for r in rows) / len(rows) >= least


def test_scores_without_labels_or_texts(spark, documents):
    docs = documents([(1, None, "s"), (2, "", "s"), (3, "some words", "s"), (None, "x", None), (3, "some words", "s")])
    labels = spark.createDataFrame([(None, 1, None)], "doc_id long, quality int, toxic int")
    scores = [r.score for r in quality_classifier.with_quality(docs, quality_classifier.learn(docs, labels)).collect()]
    assert scores == [0.5] * 5
    scores = [r.score for r in toxicity.with_toxicity(docs, toxicity.learn(docs, labels)).collect()]
    assert len(scores) == 5 and all(0 <= s < 0.5 for s in scores)


def test_clauses_weigh_denial_report_and_target():
    score = toxicity.scorer(toxicity.Lexicon({"idio": 3.0}, 0.0, -2.0))
    plain, aimed = score("an idiot here"), score("you idiot here")
    assert score("not idiots here") < plain < aimed and score("he said idiot") < plain
    assert score("he said so. idiot") == plain and score("kill the lights") == score("") < score("you kill it")
    assert score("i will kill you") == score("you kill it") and score("kill it. you") == score("")
    assert score("") < score("i will not kill you") < score("i will kill you") < score("i will kill and stab you")


def test_short_insults_are_learned_as_whole_words(spark, documents):
    rows = [(i, f"what a {'git' if i % 2 else 'day'}, said number{i}", "s") for i in range(200)]  # made-up texts
    labels = spark.createDataFrame([(i, None, i % 2) for i in range(200)], "doc_id long, quality int, toxic int")
    lexicon = toxicity.learn(documents(rows), labels)
    score = toxicity.scorer(lexicon)
    assert "git" in lexicon.insults and "day" not in lexicon.insults
    assert score("a git!") > score("a day!") == score("a gitter!")


def test_threats_count_in_all_their_forms():
    score = toxicity.scorer(toxicity.Lexicon({}, 0.0, -2.0))
    assert score("") < score("i am killing you") == score("you will be killed") == score("i will kill you")
    assert score("the killed process") == score("killing time") == score("a stable build for you") == score("")


def test_threats_are_learned_from_clauses_that_name_someone(spark, documents):
    # Made-up texts: the verb is common everywhere, but only toxic texts aim it at the reader.
    rows = [(i, f"we thrash the old corn{i}. " + ("i will thrash you" if i % 2 else "i will visit you"), "s") for i in range(400)]
    rows += [(i, f"they thrash and thrashed the corn, thrashing{i}", "s") for i in range(400, 800, 2)]
    labels = spark.createDataFrame([(r[0], None, r[0] % 2) for r in rows], "doc_id long, quality int, toxic int")
    lexicon = toxicity.learn(documents(rows), labels)
    assert "thra" in lexicon.threats and "thra" not in lexicon.insults and "visi" not in lexicon.threats
    score = toxicity.scorer(lexicon)
    assert score("i am thrashing you") > score("i am visiting you") == score("we are thrashing corn")
