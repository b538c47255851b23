"""Draw documents that look like a target collection (importance resampling).

Words and pairs of neighbouring words are counted in hashed buckets, once over all
documents and once over the target. A bucket's gain is the logarithm of how much more
common it is in the target. A document weighs the mean gain of its features, and
Gumbel noise turns the best weights into a random draw without replacement.

Each text is scanned once, with an Aho-Corasick automaton that holds distinct words
between blanks. A word's payload is its CRC-32 and its length. These suffice to compose the
checksum of a word pair from those of its words, so no pair is ever spelled out. The bucket
numbers are stored, and both counting and weighing read them instead of the texts.
"""

import itertools
import math
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.llm.storage import corpus_table, stored, work_folder
from featureline.llm.words import ALNUM, slices, text_bytes

BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
DRAWN_PERCENT = 25

# Longer words have no payload; they are rare, and their checksums are made directly.
LONGEST = 64
# The most words of an automaton. Further words are looked at one by one.
DICTIONARY_WORDS = 50_000

BLANK = 0x20
_FOLDED = np.where(ALNUM, np.arange(256), BLANK).astype(np.uint8)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)

# What n more bytes do to a checksum, by each of its four bytes.
_SHIFTS = np.array([[[zlib.crc32(bytes(n), value << 8 * place) ^ zlib.crc32(bytes(n)) for value in range(256)]
                     for place in range(4)] for n in range(LONGEST + 1)], np.int64)


def composed(first: np.ndarray, second: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """The checksums of joined texts, from those of their two parts and the second one's length."""
    shifted = _SHIFTS[length, 0, first & 255]
    for place in range(1, 4):
        shifted = shifted ^ _SHIFTS[length, place, first >> 8 * place & 255]
    return shifted ^ second


class WordDictionary:
    """An automaton of the words seen so far, which grows while texts are scanned."""

    def __init__(self, most: int = DICTIONARY_WORDS):
        self.most, self.automaton, self.new = most, ahocorasick.Automaton(), {}

    def _learn(self) -> None:
        for word, payload in self.new.items():
            self.automaton.add_word(f" {word} ", payload)
        self.new = {}
        self.automaton.make_automaton()

    def _look_up(self, word: str) -> int:
        payload = self.new.get(word)
        if payload is None:
            payload = zlib.crc32(word.encode("latin-1")) << 8 | len(word)
            if len(self.automaton) + len(self.new) < self.most:
                self.new[word] = payload
        return payload

    def payloads(self, text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Checksum and length of the words of ``text``, which has a character for each
        byte and blanks around each word. Those longer than ``LONGEST`` are left as 0."""
        found = np.zeros(len(starts), np.int64)
        if len(self.automaton):
            matches = np.fromiter(itertools.chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
            found[np.searchsorted(ends, matches[:, 0])] = matches[:, 1]
        for i in np.flatnonzero((found == 0) & (ends - starts <= LONGEST)).tolist():
            found[i] = self._look_up(text[starts[i]:ends[i]])
        # Building takes time in proportion to all words, so it waits for enough new ones.
        if len(self.new) > len(self.automaton) // 4:
            self._learn()
        return found >> 8, found & 255

    def buckets(self, column: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The buckets of all words and word pairs of a text column, where those of each
        text begin (one more than there are texts), and the number of words of each."""
        data, offsets = text_bytes(column)
        data = np.insert(_FOLDED[data], offsets, BLANK)
        offsets = offsets + np.arange(len(offsets))
        inside = data != BLANK
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
        text = data.tobytes().decode("latin-1")
        words, lengths = self.payloads(text, starts, ends)
        for i in np.flatnonzero(lengths == 0).tolist():
            words[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes())

        before = composed(words[:-1], np.int64(zlib.crc32(b" ")), 1)
        pairs = composed(before, words[1:], lengths[1:])
        for i in np.flatnonzero(lengths[1:] == 0).tolist():
            pairs[i] = zlib.crc32(data[starts[i + 1]:ends[i + 1]].tobytes(), int(before[i]))

        first = np.searchsorted(starts, offsets)
        features = np.zeros(2 * len(words), np.int64)
        features[::2], features[1:-1:2] = words, pairs
        last = first[1:][np.diff(first) > 0] - 1
        features = np.delete(features, 2 * last + 1)  # No pair reaches into the next text.
        counts = np.diff(first)
        return features % n_buckets, np.append(0, np.cumsum(np.maximum(2 * counts - 1, 0))), counts


def _scanned(n_buckets: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = WordDictionary()
        for batch in batches:
            for part in slices(batch):
                buckets, begins, words = dictionary.buckets(part.column("text"), n_buckets)
                lists = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer((4 * begins).astype(np.int32)), pa.py_buffer(buckets.astype(np.uint32))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words, pa.int64()), lists],
                                                 ["doc_id", "n_words", "buckets"])
    return scan


def features(docs: DataFrame, n_buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``buckets`` of the features of every text, 4 bytes each."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_scanned(n_buckets), "doc_id long, n_words long, buckets binary"))


def _feature_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "buckets"):
            data, begins = text_bytes(part.column("buckets"))
            yield part, np.frombuffer(data.tobytes(), np.uint32), begins // 4


def bucket_counts(found: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features all texts have in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for _, buckets, _ in _feature_slices(batches):
            counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_buckets)), pa.array(counts)], ["bucket", "n"])

    counts = np.zeros(n_buckets, np.int64)
    rows = found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # One row for each bucket.
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weighed(gains: np.ndarray) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, buckets, begins in _feature_slices(batches):
            sums = np.append(0, np.cumsum(gains[buckets]))[begins]
            n = np.diff(begins)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_words"), pa.array(n), pa.array(np.diff(sums) // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def ranked(rows: DataFrame, folder: str) -> DataFrame:
    """Adds ``rank``: the place of each row by ``score``, highest first, then by ``doc_id``.
    Rows are dealt into ranges of scores, so each task orders one range and starts
    behind the number of rows of those before it."""
    order = [F.desc("score"), F.asc("doc_id")]
    dealt = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), f"{folder}/ranges")
    # One row for each partition.
    before = dealt.groupBy("range").count().selectExpr("range", "sum(count) OVER (ORDER BY range) - count AS before")
    turn = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.join(F.broadcast(before), "range").withColumn("rank", F.col("before") + turn).drop("range", "before")


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, n_buckets: int = BUCKETS) -> DataFrame:
    """Draws ``percent`` of the rows of ``docs`` (``doc_id``, ``text``) that have at least
    ``least_words`` words, those that look like the texts of ``target`` more likely.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    is null for rows that aren't drawn. A null text has no words and weight 0. A missing id
    counts as empty in the noise and comes first among equal scores. Rows that share an id
    are each ranked.
    """
    found = stored(features(docs, n_buckets), f"{folder}/features")
    wanted = features(target.select(F.lit(None).alias("doc_id"), "text"), n_buckets)
    gains = bucket_gains(bucket_counts(found, n_buckets), bucket_counts(wanted, n_buckets))

    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 2.0**32)))
    scored = stored(found.mapInArrow(_weighed(gains), "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise), f"{folder}/scores")

    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    out = ["doc_id", "n_features", "weight", "score"]
    return (ranked(eligible, folder).select(*out, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
            .unionByName(scored.where(F.col("n_words") < least_words).select(*out, F.lit(None).cast("long").alias("rank"))))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws documents of a tables folder that look like its benchmark."""
    return resample(corpus_table(spark, tables_dir), corpus_table(spark, tables_dir, "benchmark"), work_folder(spark, "resampling"))
