"""Encoding, decoding and recounting against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from featureline.llm import bpe, token_counts
from featureline.llm.vocabulary import Vocabulary
from tests.llm.samples import ODD_TEXTS, by_id, documents

PARTS = ["a", " ", "  ", "\n", " \n", "é", " ", "　", "'s", "12", "<|endoftext|>", "!", "日本", "\x1c", "\x85", "🙂", "\t", "the ", "hello world "]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tokenizer_json(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed(rng, longest):
    return "".join(rng.choice(PARTS) for _ in range(rng.randint(0, longest)))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_texts_are_those_of_the_library(spark, vocabulary, library):
    rng = random.Random(8)
    passage = mixed(rng, 400) + "shared words " * 60
    texts = ODD_TEXTS + [mixed(rng, 300) for _ in range(60)] + [mixed(rng, 90) + passage + mixed(rng, 90) for _ in range(20)]
    encoded = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    expected = {k: (len(e.ids), sha(",".join(map(str, e.ids))), sha(library.decode(e.ids, skip_special_tokens=False)))
                for k, e in enumerate(encoded)}
    assert by_id(bpe.digests(documents(spark, texts), vocabulary), "n_tokens", "ids_sha256", "decoded_sha256") == expected
    assert bpe.digests(documents(spark, []), vocabulary).count() == 0


def test_small_chunks_are_repaired_at_every_join(monkeypatch, vocabulary, library):
    monkeypatch.setattr(bpe, "LEAST_CHUNK", 2)
    rng, encoder = random.Random(9), bpe.ChunkEncoder(vocabulary)
    import numpy as np
    for _ in range(300):
        raw = mixed(rng, 60).encode()
        places = np.array(sorted(rng.sample(range(1, len(raw)), min(len(raw) - 1, 8)))) if len(raw) > 1 else np.empty(0, int)
        assert encoder.encode(raw, places).tolist() == library.encode(raw.decode(), add_special_tokens=False).ids


def test_recounts_equal_full_counts_after_any_edits(monkeypatch, vocabulary):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 8)
    monkeypatch.setattr(token_counts, "LONGEST_SEGMENT", 60)
    rng, count = random.Random(10), token_counts._counter(vocabulary)
    for _ in range(200):
        text = mixed(rng, 60)
        tree = token_counts.build(text, count)
        for _ in range(5):
            start, length, new = rng.randint(0, len(text) + 2), rng.randint(0, 12), mixed(rng, 6)
            tree, edited, _ = token_counts.edit(tree, text, start, length, new, count)
            text = text[:start] + new + text[start + length:]
            assert (edited, tree.chars[1], tree.tokens[1]) == (text, len(text), count(text))


def test_edits_of_a_table(spark, vocabulary, library):
    # Made-up edits, with nulls and places outside the text.
    edits = [[(0, 0, "New start. "), (5, 3, None)], None, [], [None, (None, None, "x")], [(10**6, 5, " end")], [(-3, 10**6, "")]]
    rows = [(k, t, edits[k % len(edits)], "own") for k, t in enumerate(ODD_TEXTS + ["Some words in a row. " * 80])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}, tree string")
    found = by_id(token_counts.recount(docs, vocabulary), "tokens_before", "tokens_after")
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for k, text, own, _ in rows:
        new = text or ""
        for e in filter(None, own or []):
            start = min(max(e[0] or 0, 0), len(new))
            new = new[:start] + (e[2] or "") + new[start + (e[1] or 0):]
        assert found[k] == (size(text or ""), size(new))
