"""Classifiers separate texts that they did not learn from. All texts, the insults among them, are made up for the tests."""

import random
import zlib

import pytest

from ebbflow.llm import quality_model, toxicity

NEUTRAL = "river stone window market letter garden yellow quiet morning paper bridge winter table music harbour".split()
MARKED = "snarfle grobbit wuzzock".split()


def texts_with_marks(count: int) -> list[tuple[int, str, int]]:
    """(doc_id, text, 1 if it holds marked words); every fifth text does."""
    draw = random.Random(5)
    rows = []
    for i in range(count):
        words = draw.choices(NEUTRAL, k=40)
        if i % 5 == 0:
            words[3:30:6] = draw.choices(MARKED, k=5)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("module, label, threshold", [(toxicity, "toxic", 0.3), (quality_model, "quality", 0.7)])
def test_held_out_texts_are_told_apart(spark, module, label, threshold):
    # Marked texts are the toxic ones, and the poor ones among mostly good text.
    rows = [(i, text, marked if label == "toxic" else 1 - marked) for i, text, marked in texts_with_marks(800)]
    odd = [(9001, None), (9002, ""), (9003, "?! ..."), (9004, "river " * 50_000), (9004, "river " * 50_000)]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9001, None)], f"doc_id long, {label} int")
    got = module.score(docs, module.train(docs, labels)).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    unseen = [(i, y) for i, _, y in rows if held_out(i)]
    right = sum((scores[i] >= threshold) == bool(y) for i, y in unseen)
    assert right >= 0.95 * len(unseen), f"{right} of {len(unseen)}"
    assert scores[9001] == scores[9002]


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality_model, "quality")])
def test_without_labels_every_text_gets_one_score(spark, module, label):
    docs = spark.createDataFrame([(1, "river stone"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    model = module.train(docs, labels)
    assert len({r.score for r in module.score(docs, model).collect()}) == 1
    assert module.score(docs.limit(0), model).count() == 0


def test_words_outside_the_sample_get_a_weight(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOXIC_SAMPLE", 4)
    rows = texts_with_marks(2000)
    # A made-up insult in a tenth of the toxic texts; most samples of this size hold none of them.
    rows = [(i, text + " flimdrack" if y and i % 50 == 0 else text, y) for i, text, y in rows]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    asked = spark.createDataFrame([(1, "river flimdrack"), (2, "river stone")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(asked, model).collect()}
    assert scores[1] > 2 * scores[2]
