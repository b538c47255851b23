"""Small made-up texts and plain versions of the word rules for the tests."""

import random
import re

import pytest

WORDS = "thin ouble erst onand heat tion wher isle dorn fast Über naïve a the of 12 x9 it's end, stop.".split()
ODD_TEXTS = [None, "", " ", "\n\n", "one", "!!!", "日本語 テキスト", "a b c d", "the the the the the the", "x" * 3000, "tab\tand\x0bmore   space"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "s", "ing", "ed"]) for _ in range(words))


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def alnum_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def documents(spark, texts, first_id=0):
    """Documents with columns that an operator may use for itself, too."""
    rows = [(first_id + i, t, "en", None, -1, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, n string")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


approx = pytest.approx
