"""Held-out accuracy of the language and quality models on words made up for the test."""

import numpy as np

from gridcast.llm import language, quality

SYLLABLES = {"en": "th ing er and of", "de": "sch ung ein ver zu", "fr": "eau oux é le que", "es": "ción ñ os ar ll"}


def samples(n, seed):
    random = np.random.default_rng(seed)
    for i in range(n):
        lang = ("en", "de", "fr", "es")[i % 4]
        parts = SYLLABLES[lang].split()
        yield i, " ".join("".join(random.choice(parts, 3)) for _ in range(random.integers(5, 60))), lang


def test_languages_held_out(spark):
    training = spark.createDataFrame(list(samples(200, 1)), "doc_id long, text string, label string")
    model = language.fit_languages(training)
    truth = list(samples(80, 2)) + [(80, None, "und"), (81, "12 !?", "und"), (82, "", "und")]
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(truth, "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in truth) >= len(truth) - 2
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[80]["lang_pred"] == found[81]["lang_pred"] == "und"


def test_quality_held_out(spark):
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, t, _ in samples(400, 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(frame.drop("label"), frame.where("doc_id < 300").drop("text"))
    held = {r["doc_id"]: r["score"] for r in quality.score(frame.where("doc_id >= 300"), model).collect()}
    assert np.mean([(held[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 300]) > 0.97
    kept = {r["doc_id"] for r in quality.accepted(frame.where("doc_id >= 300"), model, 0.5).collect()}
    assert kept == {i for i, s in held.items() if s >= 0.5}


def test_no_labels_give_defined_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label string")
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert language.identify(docs, language.fit_languages(none)).first()["lang_pred"] == "und"
    assert quality.score(docs, quality.fit_quality(docs, none)).first()["score"] == 0.5
