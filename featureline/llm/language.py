"""Language identification from character n-grams.

A text is the TF-IDF weighted share of each of its n-grams of one to three
characters (letters; everything else counts as a space), hashed into a fixed
number of buckets. A multinomial logistic regression over them is trained with
the follow-the-regularised-leader rule, whose L1 part keeps weights at zero
until a bucket has proved useful. Last, a temperature is fitted on documents
left out of training, so that the score can be read as a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.sampling import sample_per_group
from featureline.llm.storage import corpus_table, if_small
from featureline.llm.words import slices, text_bytes

UNDETERMINED = "und"
ORDERS = 3
BUCKET_BITS = 17

# The model is fitted on at most this many documents of each language.
SAMPLE_PER_LANGUAGE = 500
EPOCHS = 3
LEARNING_RATE, LEARNING_START, L1, L2 = 0.5, 1.0, 0.02, 0.001
SCALE = 100.0

_GRAM = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point the letter it counts as, or 0. Latin capitals count as small letters."""
    if not _letters:
        table = np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)
        for low, high in ((0x41, 0x5A), (0xC0, 0xDE)):
            table[low:high + 1] += np.where(table[low:high + 1] > 0, 32, 0).astype(np.uint32)
        _letters.append(table)
    return _letters[0]


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as letters or 0, and where each text begins."""
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return _letter_table()[points], begins[offsets]


def grams(chars: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each character (the last ones reach into padding)."""
    padded = np.append(chars, np.zeros(order, np.uint32))
    code = np.full(len(chars), order, np.uint32)
    for k in range(order):
        code = (code ^ padded[k:k + len(chars)]) * _GRAM[k]
        code ^= code >> np.uint32(15)
    return code >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """``weights`` has a row for each bucket and a column for each language; IDF is part of it."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A row of probabilities for each text, and whether it has a letter."""
        chars, first = letters(texts)
        n = np.diff(first)
        some = n > 0
        sums = np.zeros((len(n), len(self.languages)))
        has_letter = np.zeros(len(n), bool)
        if some.any():
            has_letter[some] = np.maximum.reduceat(chars, first[:-1][some]) > 0
            for order in range(1, ORDERS + 1):
                found = self.weights[grams(chars, order)]
                for k in range(len(self.languages)):
                    sums[some, k] += np.add.reduceat(found[:, k], first[:-1][some], dtype=np.float64)
        z = (SCALE * sums / np.maximum(n, 1)[:, None] + self.bias) / self.temperature
        e = np.exp(z - z.max(axis=1, keepdims=True, initial=-1e9))
        return e / e.sum(axis=1, keepdims=True), has_letter


def _counted(batches):
    for batch in batches:
        for k in range(batch.num_rows):
            chars, _ = letters(batch.column("text").slice(k, 1))
            buckets, counts = np.unique(np.concatenate([grams(chars, o) for o in range(1, ORDERS + 1)]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(k, 1), pa.array([buckets.astype(np.int32)], pa.list_(pa.int32())),
                 pa.array([(counts / max(len(chars), 1)).astype(np.float32)], pa.list_(pa.float32()))],
                ["lang", "buckets", "shares"])


def train(docs: DataFrame) -> LanguageModel:
    """Fits a model on rows with ``doc_id``, ``text`` and ``lang``. Rows with a null in any of them are not used."""
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    chosen = sample_per_group(known.select("doc_id", "lang"), "lang", SAMPLE_PER_LANGUAGE).select("doc_id").distinct().persist()
    rows = (known.select("doc_id", "lang", "text").join(if_small(chosen, chosen.count()), "doc_id")
            .mapInArrow(_counted, "lang string, buckets array<int>, shares array<float>").collect())
    chosen.unpersist()
    return fit([(r.lang, np.array(r.buckets, np.int64), np.array(r.shares, np.float64)) for r in rows])


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModel:
    """Trains on (language, buckets, share of each) and calibrates on every fifth row."""
    languages = sorted({lang for lang, _, _ in rows})
    n, size = len(languages), 1 << BUCKET_BITS
    if not n:
        return LanguageModel([UNDETERMINED], np.zeros((size, 1), np.float32), np.zeros(1))
    rows = [rows[i] for i in np.random.default_rng(1).permutation(len(rows))] if len(rows) else rows
    seen = np.zeros(size)
    for _, buckets, _ in rows:
        seen[buckets] += 1
    idf = np.log((1 + len(rows)) / (1 + seen))
    held = rows[::5] if len(rows) >= 50 else []
    used = [r for i, r in enumerate(rows) if i % 5] if held else rows

    # One more bucket, always there, is the bias.
    z, squares, weights = np.zeros((size + 1, n)), np.zeros((size + 1, n)), np.zeros((size + 1, n))
    for _ in range(EPOCHS):
        for lang, buckets, shares in used:
            at, x = np.append(buckets, size), np.append(SCALE * shares * idf[buckets], 1.0)[:, None]
            total, power = z[at], squares[at]
            w = np.where(np.abs(total) <= L1, 0, -(total - np.sign(total) * L1)
                         / ((LEARNING_START + np.sqrt(power)) / LEARNING_RATE + L2))
            p = np.exp((s := (x * w).sum(axis=0)) - s.max())
            p /= p.sum()
            p[languages.index(lang)] -= 1
            g = x * p
            z[at] = total + g - (np.sqrt(power + g * g) - np.sqrt(power)) / LEARNING_RATE * w
            squares[at] = power + g * g
    weights = np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((LEARNING_START + np.sqrt(squares)) / LEARNING_RATE + L2))
    model = LanguageModel(languages, (weights[:size] * idf[:, None]).astype(np.float32), weights[size])
    model.temperature = _temperature(model, held)
    return model


def _temperature(model: LanguageModel, held: list) -> float:
    """The temperature at which documents left out of training are likeliest."""
    if not held:
        return 1.0
    z = np.array([SCALE * (shares[:, None] * model.weights[buckets]).sum(axis=0) + model.bias for _, buckets, shares in held])
    right = np.array([model.languages.index(lang) for lang, _, _ in held])

    def loss(t):
        s = z / t - (z / t).max(axis=1, keepdims=True)
        return (np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), right]).mean()

    return float(min(np.geomspace(0.1, 20, 80), key=loss))


def _likeliest(model: LanguageModel, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Each text's language and its probability, and whether the text has a letter."""
    p, has_letter = model.probabilities(texts)
    best = p.argmax(axis=1)
    names = np.where(has_letter, np.array(model.languages, object)[best], UNDETERMINED)
    score = np.where(has_letter, p[np.arange(len(p)), best], 0.0)
    return pa.array(names, pa.string()), pa.array(score), has_letter


def _predictions(model):
    def predict(batches):
        for batch in batches:
            for part in slices(batch):
                names, score, _ = _likeliest(model, part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), names, score], ["doc_id", "lang_pred", "score"])
    return predict


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every row of ``docs``
    (``doc_id``, ``text``). A text that is null or has no letter is ``und`` with a score of 0."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_predictions(model), "doc_id long, lang_pred string, score double")


def without_language(model: LanguageModel, lang: str | None = None, score: str | None = None):
    """For ``mapInArrow``: drops the rows whose text has no language, and keeps all columns. Of
    these, ``lang`` and ``score`` (if named) are filled with the text's language and its probability."""
    def keep(batches):
        for batch in batches:
            for part in slices(batch):
                names, scores, has_letter = _likeliest(model, part.column("text"))
                for column, found in ((lang, names), (score, scores)):
                    if column:
                        part = part.set_column(part.schema.get_field_index(column), column, found)
                yield part.filter(pa.array(has_letter))
    return keep


def held_out(parts: int, part: int):
    """Whether a document belongs to the given part of ``parts`` by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of a tables folder. A quarter of the
    documents is held out of training and marked ``held_out``."""
    docs = corpus_table(spark, tables_dir)
    model = train(docs.where(~held_out(4, 2)))
    return predict(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
