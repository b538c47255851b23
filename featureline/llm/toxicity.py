"""A convolutional text classifier for toxic documents.

Words become vectors by hashing: the word, its first four and its first five
bytes each have a row in one embedding table, and a word's vector is their sum,
so that unseen forms of a known stem are recognised. Filters one, two and three
words wide run over the text, each keeps its largest response, and a linear layer
turns these into a logit. All of it is trained in numpy on a bounded sample of
labelled documents; texts are scored whole, in the tasks that read them.

Languages differ in how strong an ordinary text's largest responses are, so the
logit is compared with a threshold of the text's language, which is told from its
most common function words.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.language import held_out
from featureline.llm.sampling import sample_per_group
from featureline.llm.storage import corpus_table, if_small
from featureline.llm.words import ALNUM, hash_words, slices, span_hashes, text_bytes, word_spans

BUCKET_BITS = 19
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)

# The model is fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 2500
EPOCHS = 5
LEAST_STEPS = 200
BATCH = 32
LEARNING_RATE = 0.05

# A clean document called toxic costs as much as this many toxic ones missed.
FALSE_ALARM_COST = 3.0

# Common function words, by which a text's language is told.
FUNCTION_WORDS = {
    "de": "der die das und ist ein nicht von zu mit",
    "en": "the and of to is in that it was for",
    "es": "el los las que y del por un una con",
    "fr": "le les des et est dans pour une qui du",
}
LANGUAGES = ["other", *FUNCTION_WORDS]
_FUNCTION_HASHES = np.sort(hash_words(" ".join(FUNCTION_WORDS.values()).split()))
_FUNCTION_LANGUAGE = np.array([
    next(k for k, words in enumerate(FUNCTION_WORDS.values(), 1) if h in hash_words(words.split())) for h in _FUNCTION_HASHES])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of every word (three each), where each text begins, and each text's language."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, ALNUM)
    whole = span_hashes(data, starts, ends)
    parts = [whole] + [span_hashes(data, starts, np.minimum(starts + k, ends)) + np.uint64(k) for k in (4, 5)]
    rows = np.stack([(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for h in parts], axis=1)
    at = np.minimum(np.searchsorted(_FUNCTION_HASHES, whole), len(_FUNCTION_HASHES) - 1)
    language = np.where(_FUNCTION_HASHES[at] == whole, _FUNCTION_LANGUAGE[at], 0)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    votes = np.bincount(text * len(LANGUAGES) + language, minlength=(len(first) - 1) * len(LANGUAGES)).reshape(-1, len(LANGUAGES))
    votes[:, 0] = 0
    return rows, first, votes.argmax(axis=1)


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    filters: dict[int, np.ndarray]  # width: (width, DIMENSIONS, FILTERS)
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter at every word; a filter reaches into zeros at the end."""
        x = self.embedding[rows].sum(axis=1)
        out = np.empty((len(x), len(WIDTHS) * FILTERS), np.float32)
        for k, width in enumerate(WIDTHS):
            own = x @ self.filters[width][0]
            for j in range(1, width):
                own[:-j] += x[j:] @ self.filters[width][j]
            out[:, k * FILTERS:(k + 1) * FILTERS] = own
        return out

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Filters that begin in a text's last words may also see the next text's,
        so those places are computed once more without it."""
        found = self.responses(rows)
        n = np.diff(first)
        for text in np.flatnonzero(n > 0):
            low, high = first[text], first[text + 1]
            tail = max(low, high - max(WIDTHS) + 1)
            found[tail:high] = self.responses(rows[tail:high])
        pooled = np.zeros((len(n), found.shape[1]), np.float32)
        if (n > 0).any():
            pooled[n > 0] = np.maximum.reduceat(found, first[:-1][n > 0], axis=0) + self.filter_bias
        return np.maximum(pooled, 0) @ self.output + self.output_bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold of the text's language."""
        rows, first, language = tokens(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(rows, first) - self.thresholds[language], -40, 40).astype(np.float64)))


def _start(rows: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """The first embedding coordinate starts as the log-odds of toxic documents
    among those that have the bucket, less twice their standard error; all else starts small and random."""
    rng = np.random.default_rng(3)
    counts = np.full((2, 1 << BUCKET_BITS), 1.0)
    for r, y in zip(rows, toxic):
        counts[int(y), np.unique(r)] += 1
    odds = np.log(counts[1] / (1 + toxic.sum())) - np.log(counts[0] / (1 + (1 - toxic).sum()))
    odds = np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt((1 / counts).sum(axis=0)), 0)
    embedding = rng.normal(0, 0.05, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = np.where(counts.sum(axis=0) > 2, np.clip(odds / 4, -1, 1), 0)
    filters = {w: rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0, : FILTERS // 2] += 1.0 / w
    n = len(WIDTHS) * FILTERS
    return ToxicityModel(embedding, filters, np.zeros(n, np.float32), np.full(n, 0.1, np.float32))


def _all_clean() -> ToxicityModel:
    """Calls every text clean, for want of examples of what is toxic and what isn't."""
    model = _start([], np.empty(0))
    model.output[:] = 0
    model.output_bias = -10.0
    return model


def fit(rows: list[np.ndarray], languages: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Trains on the embedding rows of whole texts. Every fifth text is left out to set the
    thresholds, unless the others are all toxic or all clean. Without both kinds there is
    nothing to learn, and the model calls every text clean."""
    some = np.array([len(r) > 0 for r in rows], bool)
    both = lambda chosen: 0 < toxic[chosen].sum() < chosen.sum()
    if not both(some):
        return _all_clean()
    learned = np.arange(len(rows)) % 5 > 0
    if not both(learned & some):
        learned[:] = True
    model = _start([r for r, own in zip(rows, learned) if own], toxic[learned])
    used = np.flatnonzero(learned & some)
    parts = [model.embedding, *model.filters.values(), model.filter_bias, model.output]
    power = [np.full(p.shape, 1e-2, np.float32) for p in parts]
    bias_power, rng = 1e-2, np.random.default_rng(4)

    def step(k, at, gradient):
        power[k][at] += gradient * gradient
        parts[k][at] -= LEARNING_RATE * gradient / np.sqrt(power[k][at])

    for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(used))):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // BATCH)):
            grown = [np.zeros_like(p) for p in parts[1:]]
            bias_gradient, touched, pulls = 0.0, [], []
            for i in batch:
                found = model.responses(rows[i])
                where = found.argmax(axis=0)
                pooled = np.maximum(found[where, np.arange(len(where))] + model.filter_bias, 0)
                error = 1 / (1 + np.exp(-(pooled @ model.output + model.output_bias))) - toxic[i]
                bias_gradient += error
                grown[-1] += error * pooled
                back = error * model.output * (pooled > 0)
                grown[-2] += back
                for k, width in enumerate(WIDTHS):
                    at, pull = where[k * FILTERS:(k + 1) * FILTERS], back[k * FILTERS:(k + 1) * FILTERS]
                    for j in range(width):
                        own = np.minimum(at + j, len(rows[i]) - 1)
                        weight = np.where(at + j < len(rows[i]), pull, 0)[:, None].astype(np.float32)
                        grown[k][j] += (weight * model.embedding[rows[i][own]].sum(axis=1)).T
                        touched.append(rows[i][own].ravel())
                        pulls.append(np.repeat(weight * model.filters[width][j].T, 3, axis=0))
            if touched:
                own, place = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(own), DIMENSIONS), np.float32)
                np.add.at(total, place, np.concatenate(pulls))
                step(0, own, total / len(batch))
            for k, g in enumerate(grown, 1):
                step(k, slice(None), g / len(batch))
            bias_power += (bias_gradient / len(batch)) ** 2
            model.output_bias -= LEARNING_RATE * bias_gradient / len(batch) / bias_power ** 0.5
    _calibrate(model, rows[::5], languages[::5], toxic[::5])
    return model


def _calibrate(model: ToxicityModel, rows: list[np.ndarray], languages: np.ndarray, toxic: np.ndarray) -> None:
    """For each language the threshold with the least cost on texts left out of
    training, in the middle of the gap it lies in. Languages with few texts share one."""
    logits = np.array([model.logits(r, np.array([0, len(r)]))[0] for r in rows])

    def best(z, y):
        if not y.any() or y.all():
            return 0.0
        z, y = z[order := np.argsort(z)], y[order]
        missed = np.append(0, np.cumsum(y)) / y.sum()
        alarms = np.append((1 - y).sum(), (1 - y).sum() - np.cumsum(1 - y)) / (1 - y).sum()
        cut = int(np.argmin(missed + FALSE_ALARM_COST * alarms))
        edges = np.concatenate([[z[0] - 1], z, [z[-1] + 1]])
        return (edges[cut] + edges[cut + 1]) / 2

    model.thresholds[:] = best(logits, toxic) if len(rows) else 0.0
    for k in range(len(LANGUAGES)):
        own = languages == k
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= 20:
            model.thresholds[k] = best(logits[own], toxic[own])


def _as_rows(batches):
    for batch in batches:
        for part in slices(batch):
            rows, first, language = tokens(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(language, pa.int32()),
                 pa.ListArray.from_arrays(pa.array((first * 3).astype(np.int32)), pa.array(rows.ravel()))],
                ["toxic", "language", "rows"])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits a model on the documents (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``toxic`` 0 or 1) marks. Nulls are left out; of several labels of a document the highest counts."""
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    chosen = sample_per_group(docs.where("text IS NOT NULL").select("doc_id").distinct().join(known, "doc_id"), "toxic", SAMPLE_PER_CLASS).persist()
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(if_small(chosen, chosen.count()), "doc_id").select("toxic", "text", "doc_id")
            .mapInArrow(_as_rows, "toxic int, language int, rows array<int>").toArrow())
    chosen.unpersist()
    order = np.random.default_rng(5).permutation(rows.num_rows)
    lists = rows.column("rows").combine_chunks()
    texts = [lists[int(i)].values.to_numpy(zero_copy_only=False).reshape(-1, 3) for i in order]
    return fit(texts, rows.column("language").to_numpy()[order], rows.column("toxic").to_numpy()[order].astype(np.float64))


def _scores(model):
    def score(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))],
                                                 ["doc_id", "score"])
    return score


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.
    A null or empty text is scored by the model's bias alone."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (texts.mapInArrow(_scores(model), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def not_toxic(model: ToxicityModel):
    """For ``mapInArrow``: drops the rows whose text is toxic, and keeps all columns."""
    def keep(batches):
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(model.scores(part.column("text")) < 0.5))
    return keep


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document of a tables folder. A fifth of the documents
    is held out of training and marked ``held_out``."""
    docs = corpus_table(spark, tables_dir)
    model = train(docs.where(~held_out(5, 0)), corpus_table(spark, tables_dir, "labels"))
    return score(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
