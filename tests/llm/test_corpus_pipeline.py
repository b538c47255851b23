"""The stages that prepare a corpus, on tables that lack something."""

import random

import corpus_pipeline as P
from tests.llm.samples import documents, prose


def tables(spark, folder, **rows):
    """Writes each table's rows, given with their schema, and returns the folder."""
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_without_usable_labels_no_document_is_toxic(spark, tmp_path):
    rng = random.Random(21)
    docs = documents(spark, [prose(rng, 30) for _ in range(20)])
    for k, labels in enumerate([[], [(None, 1), (3, None)], [(900, 1), (901, 0)], [(n, 1) for n in range(8)]]):
        folder = tables(spark, tmp_path / str(k), labels=(labels, "doc_id long, toxic int"))
        assert P.remove_toxic(spark, docs, folder).count() == 20


def test_copies_with_repeated_or_missing_ids_are_reduced_to_one(spark):
    rng = random.Random(22)
    a, b, c, d = (prose(rng, 40) for _ in range(4))
    rows = [(5, a), (5, a), (4, a + " more"), (None, a), (None, b), (None, b), (7, c), (7, c), (8, d), (8, c + " more"), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = P.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = [(4, a + " more"), (None, b), (7, c), (8, d), (None, None), (9, "")]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, wanted))


def test_short_benchmark_items_remove_no_documents(spark, tmp_path):
    long, short = "one two three four five six seven eight nine ten eleven", "which river flows through seven countries"
    items = [(1, "Paris"), (2, "the river"), (3, long), (4, short), (5, None)]
    folder = tables(spark, tmp_path, benchmark=(items, "item_id long, text string"))
    docs = documents(spark, ["A walk by the river in Paris.", f"so {long} it", f"Quiz: {short}?", None, "seven countries"])
    assert {r.doc_id for r in P.remove_benchmark_leaks(spark, docs, folder).collect()} == {0, 3, 4}


def test_leaks_go_by_row_whatever_the_ids(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    folder = tables(spark, tmp_path, benchmark=([(1, passage)], "item_id long, text string"))
    rows = [(None, f"so {passage} it"), (None, "clean without id"), (4, f"a {passage}"), (4, "clean, with the id of another"), (5, None)]
    kept = P.remove_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert kept.columns == ["doc_id", "text"] and sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[1], rows[3], rows[4]]))


def test_texts_without_a_language_go(spark):
    rng = random.Random(23)
    texts = [prose(rng, 30) for _ in range(12)] + [None, "", "12 34 !!", "日本語 テキスト"]
    kept = P.identify_languages(spark, documents(spark, texts), "")
    assert {r.doc_id for r in kept.collect()} == {*range(12), 15}


def test_tokens_come_with_the_language_of_their_text(spark):
    rng = random.Random(24)
    # Made-up languages: one of prose, one of other letters. Every third document has no label.
    texts = [prose(rng, 30) for _ in range(30)] + [" ".join(rng.choices(["жук", "дом", "лес", "мир", "сад"], k=30)) for _ in range(30)]
    langs = [None if k % 3 == 0 else "aa" if k < 30 else "bb" for k in range(60)]
    docs = spark.createDataFrame([(k, t, lang) for k, (t, lang) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string")
    tokens = P.tokenize(spark, P.identify_languages(spark, docs, ""), "").collect()
    assert {r.doc_id: r.lang for r in tokens} == {k: "aa" if k < 30 else "bb" for k in range(60)}
    assert all(0.5 < r.lang_score <= 1 and r.n_tokens == len(r.ids) > 0 for r in tokens)
