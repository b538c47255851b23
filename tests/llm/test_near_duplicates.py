import random

import numpy as np

from featureline.llm import near_duplicates as N
from tests.llm.samples import ODD_TEXTS, by_id, documents, prose, spaced_words


def shingles(text):
    w = spaced_words(text)
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}


def near_copies(rng):
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = prose(rng, rng.randint(3, 120)).split(" ")
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, 4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    return texts + [prose(rng, 50) for _ in range(20)]


def test_groups_are_those_of_all_pairs(spark):
    texts = near_copies(random.Random(3))
    assert by_id(N.near_duplicates(documents(spark, texts)), "n_shingles", "component_id", "kept") == expected(texts)


def test_large_groups_dealt_into_blocks_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(N, "TASK_SHINGLES", 150)
    texts = near_copies(random.Random(4))
    assert by_id(N.near_duplicates(documents(spark, texts)), "n_shingles", "component_id", "kept") == expected(texts)


def test_empty_table_null_and_repeated_ids(spark):
    assert N.near_duplicates(documents(spark, [])).count() == 0
    text = "one two three four five six seven"
    docs = documents(spark, [text, "other words stand here"]).unionByName(documents(spark, ["a third text"], 1))
    docs = docs.unionByName(docs.where("doc_id = 0").selectExpr("CAST(NULL AS long) AS doc_id", *docs.columns[1:]))
    rows = sorted((r.doc_id is None, r.doc_id or 0, r.component_id, r.kept) for r in N.near_duplicates(docs).collect())
    assert rows == [(False, 0, 0, True), (False, 1, 1, True), (False, 1, 1, True), (True, 0, None, True)]


def test_chain_of_links_is_one_group():
    sets = [np.arange(i, i + 40, dtype=np.uint64) for i in range(0, 40, 4)]
    marks = np.zeros((len(sets), N.COORDINATES), np.int32)
    assert N.linked(np.arange(9, -1, -1), sets, marks).tolist() == [0] * 10
