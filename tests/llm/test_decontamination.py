import hashlib
import random

from featureline.llm import decontamination as D
from tests.llm.samples import ODD_TEXTS, alnum_words, by_id, documents, prose

COLUMNS = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def expected(texts, items):
    out = {}
    for k, text in enumerate(texts):
        words, hit, found = alnum_words(text), set(), set()
        for item_id, item in items:
            w = alnum_words(item)
            for i in range(max(len(w) - 9, 1) if w else 0):
                window = w[i:i + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        out[k] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def case(rng):
    items = [(i, prose(rng, n)) for i, n in enumerate((15, 10, 11, 30, 4, 1, 12))] + [(20, None), (21, ""), (22, "!?"), (3, prose(rng, 14))]
    texts = [*ODD_TEXTS, *(prose(rng, 60) for _ in range(10))]
    for _, item in items:
        words = (item or "").split(" ")
        texts += [item, f"{prose(rng, 5)} {(item or '').upper()}!{prose(rng, 5)}", " ".join(words[1:]), " ".join(words[:9])]
    return items, texts


def test_finds_exactly_the_windows_that_occur(spark):
    items, texts = case(random.Random(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(D.contaminated_documents(documents(spark, texts), benchmark), *COLUMNS) == expected(texts, items)


def test_a_benchmark_searched_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(D, "PASS_WORDS", 100)
    items, texts = case(random.Random(2))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(D.contaminated_documents(documents(spark, texts), benchmark), *COLUMNS) == expected(texts, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert D.contaminated_documents(documents(spark, []), none).count() == 0
    assert by_id(D.contaminated_documents(documents(spark, ["some words"]), none), "n_words", "contaminated") == {0: (2, False)}


def test_proximity_finds_a_phrase_with_a_word_put_in(spark, tmp_path):
    phrase = "one two three four five six seven eight nine ten"
    index = D.build_index(documents(spark, [phrase.replace("five", "five more"), phrase, "one two three"]), f"{tmp_path}/index")
    found = by_id(D.search(index, spark.createDataFrame([(7, phrase)], "item_id long, text string"), slop=2), "items", "near_items")
    assert found == {0: ([], ["7"]), 1: (["7"], ["7"]), 2: ([], [])}


def test_near_matches_are_reported_and_lie_in_one_document(spark, tmp_path):
    words = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen".split(" ")
    changed = [w for k, word in enumerate(words) for w in ([word, "more"] if k % 6 == 5 else [word])]
    moved = words[1:4] + words[:1] + words[4:10]
    texts = [" ".join(changed), " ".join(words), " ".join(words[:5]), " ".join(words[5:9]), " ".join(moved)]
    spark.createDataFrame([(7, " ".join(words))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, texts).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(D.benchmark_leaks(spark, str(tmp_path)), "contaminated", "near_items")
    assert found == {0: (False, ["7"]), 1: (True, []), 2: (False, []), 3: (False, []), 4: (False, ["7"])}
