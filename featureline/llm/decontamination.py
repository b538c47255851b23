"""Benchmark passages in a corpus, found with a positional inverted index.

The corpus is cut into segments of a bounded number of words. A segment lists
its distinct words (as ascending hashes) and for each the positions where it
stands, and is one row of a Parquet table, so that later benchmarks are searched
without reading the texts again.

A phrase is searched in a segment from its rarest words: their position lists,
each moved back by the word's place in the phrase, are intersected, and what is
left at the end are the places where the whole phrase stands. Lists that agree
only within a few words give proximity matches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.storage import corpus_table, stored, work_folder
from featureline.llm.words import ALNUM, slices, word_hashes

WINDOW_WORDS = 10

# How far the words of a changed passage may stand from their places.
NEAR_WORDS = 3

# Benchmark words (8 bytes each) sent to every executor at once. A larger
# benchmark is searched in several passes over the index.
PASS_WORDS = 4_000_000

_SEGMENT = "doc_ids array<long>, first_word array<int>, words array<long>, first_place array<int>, places array<int>"
_FOUND = "segment long, row int, doc_id long, n_words long, items array<string>, hits array<int>, near_items array<string>"


def _one_row_list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _segments(batches):
    for batch in batches:
        for part in slices(batch):
            words, first = word_hashes(part.column("text"), ALNUM)
            order = np.argsort(words, kind="stable").astype(np.int32)
            ordered = words[order]
            new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(words) else np.empty(0, np.int64)
            doc_ids = part.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                 _one_row_list(first.astype(np.int32), pa.int32()),
                 _one_row_list(ordered[new].view(np.int64), pa.int64()),
                 _one_row_list(np.append(new, len(words)).astype(np.int32), pa.int32()),
                 _one_row_list(order, pa.int32())],
                ["doc_ids", "first_word", "words", "first_place", "places"])


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Writes the positional index of ``docs`` (``doc_id`` long, ``text``) to
    ``folder``: a row for each segment. Positions count the words of a segment."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(_segments, _SEGMENT).withColumn("segment", F.monotonically_increasing_id()), folder)


class Phrases:
    """The windows of benchmark items: ``WINDOW_WORDS`` consecutive words, or all
    words of a shorter item."""

    def __init__(self, item_ids: list[str], texts: pa.Array):
        words, first = word_hashes(texts, ALNUM)
        self.item_ids, self.lengths, rows, self.items = item_ids, [], [], []
        for item, (low, high) in enumerate(zip(first[:-1], first[1:])):
            for at in range(low, max(high - WINDOW_WORDS, low) + 1 if high > low else low):
                window = words[at:min(at + WINDOW_WORDS, high)]
                rows.append(np.pad(window, (0, WINDOW_WORDS - len(window))))
                self.lengths.append(len(window))
                self.items.append(item)
        self.words, self.windows = np.unique(np.array(rows, np.uint64).reshape(-1, WINDOW_WORDS), return_inverse=True)
        self.windows = self.windows.reshape(-1, WINDOW_WORDS)


def _search(phrases: Phrases, first_word: np.ndarray, words: np.ndarray, first_place: np.ndarray,
            places: np.ndarray, slop: int):
    """Yields (window, starts, near) for every window found in one segment:
    where it stands exactly, and the documents (by their place in the segment)
    in which all its words stand within ``slop`` words of their places."""
    at = np.minimum(np.searchsorted(words, phrases.words), max(len(words) - 1, 0))
    here = words[at] == phrases.words if len(words) else np.zeros(len(phrases.words), bool)
    counts = np.zeros(len(here), np.int64)
    counts[here] = first_place[at[here] + 1] - first_place[at[here]]
    lengths = np.array(phrases.lengths)
    used = np.arange(WINDOW_WORDS) < lengths[:, None]
    each = np.where(used, counts[phrases.windows], np.iinfo(np.int64).max)
    for window in np.flatnonzero(each.min(axis=1) > 0):
        starts = None
        for offset in np.argsort(each[window], kind="stable")[:lengths[window]]:
            term = at[phrases.windows[window, offset]]
            moved = places[first_place[term]:first_place[term + 1]] - offset
            if starts is None:
                starts = near = moved
                doc = np.searchsorted(first_word, near + offset, "right") - 1 if slop else None
                continue
            if len(starts):
                next_one = np.minimum(np.searchsorted(moved, starts), len(moved) - 1)
                starts = starts[moved[next_one] == starts]
            if slop:
                # The nearest place that is allowed and in the document of the rarest word.
                low = np.maximum(near - slop, first_word[doc] - offset)
                high = np.minimum(near + slop, first_word[doc + 1] - 1 - offset)
                after = np.searchsorted(moved, low)
                found = (after < len(moved)) & (moved[np.minimum(after, len(moved) - 1)] <= high)
                near, doc = near[found], doc[found]
            if not len(near if slop else starts):
                break
        else:
            # All words must lie in one document.
            last = starts + lengths[window] - 1
            inside = (starts >= 0) & (np.searchsorted(first_word, starts, "right") == np.searchsorted(first_word, last, "right"))
            yield window, starts[inside], np.unique(doc) if slop else near[:0]


def _matches(phrases, slop):
    def match(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                column = lambda name: batch.column(name)[k].values.to_numpy(zero_copy_only=False)
                first_word, words = column("first_word"), column("words").view(np.uint64)
                n = len(first_word) - 1
                items, near_items, hits = [set() for _ in range(n)], [set() for _ in range(n)], [[] for _ in range(n)]
                for window, starts, near in _search(phrases, first_word, words, column("first_place"), column("places"), slop):
                    item = phrases.item_ids[phrases.items[window]]
                    for start, doc in zip(starts, np.searchsorted(first_word, starts, "right") - 1):
                        items[doc].add(item)
                        hits[doc].append(start - first_word[doc] + np.arange(phrases.lengths[window]))
                    for doc in near:
                        near_items[doc].add(item)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("segment")[k].as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()),
                     batch.column("doc_ids")[k].values, pa.array(np.diff(first_word).astype(np.int64)),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                     pa.array([np.unique(np.concatenate(x)) if x else [] for x in hits], pa.list_(pa.int32())),
                     pa.array([sorted(x) for x in near_items], pa.list_(pa.string()))],
                    ["segment", "row", "doc_id", "n_words", "items", "hits", "near_items"])
    return match


def search(index: DataFrame, benchmark: DataFrame, slop: int = 0) -> DataFrame:
    """For every document of the index: ``doc_id``, ``n_words``, ``items`` (ids, as
    text, of benchmark items with a window in it), ``hits`` (places of its words
    inside such windows) and ``near_items`` (items of which all words of a window
    stand within ``slop`` words of their places; none without ``slop``).

    ``benchmark`` has ``item_id`` and ``text``; items without words match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    passes, batch, size = [], [], 0
    for item_id, text in items.where("text IS NOT NULL AND item_id IS NOT NULL").toLocalIterator():
        if batch and size + len(text) > PASS_WORDS:
            passes, batch, size = passes + [_one_pass(index, batch, slop)], [], 0
        batch, size = batch + [(item_id, text)], size + len(text)
    passes.append(_one_pass(index, batch, slop))
    if len(passes) == 1:
        return passes[0].drop("segment", "row")
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    union = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return (found.groupBy("segment", "row", "doc_id", "n_words").agg(union("items"), union("hits"), union("near_items"))
            .drop("segment", "row"))


def _one_pass(index: DataFrame, items: list[tuple[str, str]], slop: int) -> DataFrame:
    phrases = Phrases([i for i, _ in items], pa.array([t for _, t in items], pa.string()))
    return index.mapInArrow(_matches(phrases, slop), _FOUND)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, slop: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``n_words``, ``n_hit`` (words inside benchmark
    windows), ``n_items``, ``items_sha256`` (of the item ids, sorted as text and
    joined by commas), ``contaminated`` and ``near_items`` (ids of items that are only
    found with words up to ``slop`` words off their places). A null text has no words."""
    index = build_index(docs, f"{work_folder(docs.sparkSession, 'positional-index')}/segments")
    found = search(index, benchmark, slop)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.array_except("near_items", "items").alias("near_items"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the benchmark table, exact and changed ones, in every document of a tables folder."""
    return contaminated_documents(corpus_table(spark, tables_dir), corpus_table(spark, tables_dir, "benchmark"), NEAR_WORDS)
