"""Held-out accuracy of the trained models on made-up texts, and odd input."""

import random

import pytest

from featureline.llm import language, toxicity
from tests.llm.samples import ODD_TEXTS, by_id, documents

SYLLABLES = {"aa": "ka lo mi ten sur".split(), "bb": "sch öß un gra pf".split(), "cc": "ção ñe que lha rr".split()}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = []
    for k in range(600):
        lang, bad = rng.choice(sorted(SYLLABLES)), int(rng.random() < 0.4)
        words = sentence(rng, lang).split(" ")
        if bad:
            words[rng.randrange(len(words))] = rng.choice(["zonk", "zonkish", "vrelt"])  # invented insults
        rows.append((k, " ".join(words), lang if k % 50 else None, bad))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_languages_of_unseen_texts(spark, labelled):
    model = language.train(labelled.where("doc_id < 450"))
    assert model.languages == ["aa", "bb", "cc"]
    wanted = by_id(labelled.where("doc_id >= 450 AND lang IS NOT NULL"), "lang")
    found = by_id(language.predict(labelled, model), "lang_pred")
    assert sum(found[k] == v for k, v in wanted.items()) >= 0.98 * len(wanted)


def test_texts_without_letters_have_no_language(spark, labelled):
    model = language.train(labelled)
    found = by_id(language.predict(documents(spark, ODD_TEXTS), model), "lang_pred", "score")
    for k, text in enumerate(ODD_TEXTS):
        assert (found[k] == ("und", 0.0)) == (not any(c.isalpha() for c in text or "")), text
        assert 0 <= found[k][1] <= 1
    docs = documents(spark, ODD_TEXTS)
    kept = docs.mapInArrow(language.without_language(model), docs.schema)
    assert {r.doc_id for r in kept.collect()} == {k for k, v in found.items() if v[0] != "und"}


def test_language_without_training_rows(spark):
    model = language.train(documents(spark, []))
    assert by_id(language.predict(documents(spark, ["words"]), model), "lang_pred") == {0: ("und",)}


def test_toxicity_of_unseen_texts(spark, labelled):
    labels = labelled.select("doc_id", "toxic")
    extra = spark.createDataFrame([(None, 1), (1, None), (10**9, 1), (2, 0)], labels.schema)
    model = toxicity.train(labelled.drop("toxic").where("doc_id < 450"), labels.unionByName(extra))
    wanted, found = by_id(labelled, "toxic"), by_id(toxicity.score(labelled, model), "predicted")
    unseen = [k for k in wanted if k >= 450]
    assert sum(found[k] == wanted[k] for k in unseen) >= 0.95 * len(unseen)


def test_toxicity_scores_odd_texts(spark, labelled):
    model = toxicity.train(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    found = by_id(toxicity.score(documents(spark, ODD_TEXTS), model), "score", "predicted")
    assert len(found) == len(ODD_TEXTS) and all(0 <= s <= 1 and p == int(s >= 0.5) for s, p in found.values())
    assert toxicity.score(documents(spark, []), toxicity.train(documents(spark, []), labelled.select("doc_id", "toxic"))).count() == 0
