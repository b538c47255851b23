"""Repeated lines, compared with a plain version that holds all lines in memory."""

import random
from collections import defaultdict

from featureline.llm.line_dedup import LINE, LineIndex, dedup_lines
from featureline.session import new_work_dir
from tests.llm.samples import by_id, documents, lower_ascii, prose

BLANK = " \t\n\x0b\x0c\r"


def plain_dedup(texts):
    def key(line):
        return lower_ascii(line.strip(BLANK))

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def rows(df):
    return sorted(map(tuple, df.select("doc_id", "kept", "n_lines", "n_dropped").collect()), key=repr)


def test_equals_a_plain_version(spark):
    rng = random.Random(5)
    shared = [prose(rng, 6) for _ in range(12)] + ["ÉCOLE des Hautes Études, Paris", "école des hautes études, paris",
                                                   "École des hautes études, paris", "x" * 19, "y" * 20]
    texts = []
    for i in range(60):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper, str.title])(rng.choice(shared)) + rng.choice(["", "\r", "\x0b "])
                 if rng.random() < 0.6 else prose(rng, rng.randint(0, 8)) for _ in range(rng.randint(1, 12))]
        texts.append((i * 7 % 60, "\n".join(lines)))
    texts += [(100, None), (101, ""), (102, "\n\n"), (103, "Footer of every page, 2024\n" * 400), (104, "footer of every page, 2024"),
              (105, " Footer of every page, 2024 \n")]
    docs = spark.createDataFrame([(i, t, -1, "own") for i, t in texts], "doc_id long, text string, place int, keep string")
    expected = plain_dedup(texts)
    assert sum(r[3] for r in expected) > 100
    for batches in (1, 5):
        assert rows(dedup_lines(docs, new_work_dir(spark, "test"), batches)) == expected


def test_repeated_and_missing_ids(spark):
    line = "All rights reserved by the authors"
    texts = [(1, line), (1, line), (2, "own\n" + line), (2, line), (3, line + "\nlast"), (None, line), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert rows(dedup_lines(docs, new_work_dir(spark, "test"))) == sorted([
        (1, "", 1, 1), (1, "", 1, 1), (2, "own", 2, 1), (2, "", 1, 1), (3, line + "\nlast", 2, 0), (None, "", 1, 1), (None, "", 1, 0)], key=repr)


def test_empty_table(spark):
    assert not rows(dedup_lines(documents(spark, []), new_work_dir(spark, "test")))


def test_runs_are_merged_by_levels_and_leave_out_decided_lines(spark):
    index = LineIndex(spark, new_work_dir(spark, "test"), least_documents=2, runs_per_level=3)
    for batch in range(7):  # From the largest ids down.
        ids = [(1, 0, 100 - 10 * batch - k) for k in range(3)] + [(2 + batch, 0, 90 - 10 * batch)]
        index.add(spark.createDataFrame(ids, "hash long, check int, doc long"))
    assert [len(level) for level in index.levels] == [1, 2]
    newest = spark.read.parquet(index.levels[0][0])
    assert [r.hash for r in newest.collect()] == [8]
    assert {tuple(r) for r in index.repeated().collect()} == {(1, 0, 100)}
    assert by_id(spark.read.parquet(*index.runs()).withColumnRenamed("hash", "doc_id"), *LINE[1:])[1] == (0,)
