"""Drawn documents, compared with a plain version of features, weights and ranks."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from featureline.llm.importance_resampling import BUCKETS, WordDictionary, ranked, resample
from featureline.session import new_work_dir
from tests.llm.samples import ODD_TEXTS, alnum_words, documents, prose

ODD = ODD_TEXTS + ["a" * 64 + " " + "b" * 65 + " c", "é" * 40 + " " + "ü" * 33, "last\x7fword", "1" * 70 + "-" + "2" * 70]


def plain_features(text):
    words = alnum_words(text)
    return [zlib.crc32(f.encode()) % BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs, target):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(plain_features(text))
    for text in target:
        wanted.update(plain_features(text))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    out = []
    for i, text in docs:
        found = plain_features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + BUCKETS) / ((source[b] + 1) * (t_all + BUCKETS)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in out if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(eligible[:25 * len(eligible) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in out)


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    texts = ODD + [prose(rng, rng.choice([5, 19, 20, 21, 60, 300])) for _ in range(150)]
    target = [prose(rng, 30) + " target words" for _ in range(5)] + [None, ""]
    got = resample(documents(spark, texts).repartition(3), documents(spark, target), new_work_dir(spark, "test"))
    assert sorted(map(tuple, got.collect())) == plain_resample(list(enumerate(texts)), target)


def test_the_dictionary_does_not_change_buckets():
    rng = random.Random(1)
    column = pa.array(ODD + [prose(rng, 40) for _ in range(50)], pa.string())
    small, large = WordDictionary(most=3), WordDictionary()
    for _ in range(3):
        for a, b in zip(small.buckets(column, BUCKETS), large.buckets(column, BUCKETS)):
            assert np.array_equal(a, b)
    assert len(small.automaton) == 3
    found, begins, _ = large.buckets(column, BUCKETS)
    for k, text in enumerate(column.to_pylist()):
        assert sorted(found[begins[k]:begins[k + 1]]) == sorted(plain_features(text))


def test_ranks_do_not_depend_on_partitions(spark):
    rows = spark.range(500).selectExpr("id AS doc_id", "pmod(id * 7, 13) AS score").repartition(7)
    expected = sorted(((r.doc_id, r.score) for r in rows.collect()), key=lambda r: (-r[1], r[0]))
    got = ranked(rows, new_work_dir(spark, "test")).orderBy("rank").collect()
    assert [(r.doc_id, r.score) for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, 501))


def test_empty_tables_and_missing_ids(spark):
    none = documents(spark, [])
    assert not resample(none, none, new_work_dir(spark, "test")).collect()
    rows = [(None, "word " * 20), (None, "word " * 20), (5, None)]
    got = resample(spark.createDataFrame(rows, "doc_id long, text string"), none, new_work_dir(spark, "test"), percent=100).collect()
    assert sorted(r["rank"] for r in got if r.doc_id is None) == [1, 2]
    assert [(r.n_features, r.weight, r["rank"]) for r in got if r.doc_id == 5] == [(0, 0, None)]
