"""Versions of edited documents, against a replay that counts each text afresh."""

import random
import re

from featureline.llm.edit_log import edit, replay

PIECES = ["", " ", "word", "two words", "\r\n", "é", "é", "😀", " ", "　x", "a\tb", ".", "end "]


def test_every_version_equals_a_fresh_replay(spark):
    rng, rows, texts, expected = random.Random(4), [], {}, []
    for edit_id in range(400):
        doc = rng.choice([1, 1, 1, 2, 3, None])
        text = texts.get(doc, "")
        start = rng.randint(0, len(text))
        removed, inserted = rng.choice([0, 0, rng.randint(0, len(text) - start)]), "".join(rng.choices(PIECES, k=rng.randint(0, 4)))
        texts[doc] = text[:start] + inserted + text[start + removed:]
        rows.append((edit_id, doc, start, removed, inserted, -1))
        expected.append((edit_id, doc, texts[doc], len(re.findall(r"[^ \t\n\r]+", texts[doc]))))
    rng.shuffle(rows)
    edits = spark.createDataFrame(rows, "edit_id long, doc_id long, start int, removed int, inserted string, tokens int")
    assert sorted(map(tuple, replay(edits).collect())) == expected
    assert not replay(edits.limit(0)).collect()


def test_places_beyond_the_text_are_moved_to_its_end():
    assert edit("a b", 2, 99, 5, "c") == ("a bc", 2)
    assert edit("a b", 2, -3, 1, "") == (" b", 1)
