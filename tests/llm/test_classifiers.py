"""The classifiers by their accuracy on documents they have not learned from."""

import random

from aerisk.llm.quality import drop_low_quality, quality_scores
from aerisk.llm.toxicity import toxicity_scores
from tests.llm.texts import ODD, documents, prose


def labelled(spark, spoil, count=240):
    """Documents of which every third is spoilt and labelled 1, and labels for the first two thirds."""
    texts = [spoil(prose(i, 60), i) if i % 3 == 0 else prose(i, 60) for i in range(count)] + ODD
    known = [(i, int(i % 3 == 0)) for i in range(count * 2 // 3)] + [(5, None), (None, 1), (7, 9), (0, 1)]
    return documents(spark, texts), spark.createDataFrame(known, "doc_id long, label int")


def accuracy(scores, count=240):
    rows = {r.doc_id: r.score for r in scores.collect()}
    assert len(rows) == count + len(ODD) and all(0 <= s <= 1 for s in rows.values())
    return sum((rows[i] >= 0.5) == (i % 3 == 0) for i in range(count * 2 // 3, count)) / (count - count * 2 // 3)


def insult(text, seed):
    """Invented insults, spread over the text."""
    words, draw = text.split(" "), random.Random(seed)
    for word in draw.sample(["grumblik", "snorvel", "plofter", "wubbick"], 3):
        words.insert(draw.randrange(len(words)), word)
    return " ".join(words)


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark, insult)
    assert accuracy(toxicity_scores(docs, labels)) > 0.95


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda text, _: text.replace(" ", "### ").upper())
    assert accuracy(quality_scores(docs, labels)) > 0.95


def test_without_labels_all_scores_are_equal(spark):
    docs, labels = documents(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, label int")
    for scores in (quality_scores(docs, labels), toxicity_scores(docs, labels)):
        assert {r.score for r in scores.collect()} == {0.5}
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_rejected_documents_go(spark):
    docs, labels = labelled(spark, lambda text, _: text.replace(" ", "### ").upper())
    docs = docs.withColumnRenamed("source", "score")
    left = drop_low_quality(docs, labels, 0.5)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect() if r.doc_id < 240} == {i for i in range(240) if i % 3 == 0}
