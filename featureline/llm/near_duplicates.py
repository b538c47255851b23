"""Near-duplicate documents: all pairs whose word shingles overlap by a given share.

A document is the set of its distinct five-word shingles. Its MinHash signature
holds, for each of 64 hash functions, the least hash of the set; two documents
agree in a coordinate with a probability equal to their similarity. Documents
are posted under each (coordinate, value) pair, and a pair must collide in
``MATCHES`` coordinates to be looked at, which keeps a pair at similarity 0.75
with a probability above 0.99999.

The postings are joined without listing pairs:

* documents with equal sets are one document from the start;
* postings are ordered from the rarest, and only the prefix that two documents
  with enough collisions must share is kept, so that values common to very many
  documents (a shared passage) are skipped;
* documents that share a prefix posting form a group (connected components). All
  links lie within groups. Only there are signatures compared and then the full
  sets, leaving out pairs that are connected already.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.graph import components
from featureline.llm.storage import corpus_table, if_small, stored, work_folder
from featureline.llm.words import SPACED, mix, slices, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 64
MATCHES = 32

# Shingles (8 bytes each) of one group that are compared in one task. A larger
# group is dealt into blocks, and each pair of blocks is a task.
TASK_SHINGLES = 8_000_000

_FACTORS = np.random.default_rng(11).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = [np.uint64(x) for x in np.random.default_rng(12).integers(0, 2**63, SHINGLE_WORDS) * 2 + 1]

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
_MEMBER = "group long, block int, doc_id long, shingles binary, signature binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ascending 48-bit hashes, one text
    after the other, and where each text's begin."""
    words, first = word_hashes(texts, SPACED)
    n = np.diff(first)
    left = np.repeat(first[1:], n) - np.arange(len(words))
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    sums = sum(padded[k:k + len(words)] * _PLACES[k] for k in range(SHINGLE_WORDS))
    short = first[:-1][(n > 0) & (n < SHINGLE_WORDS)]
    sums[short] = sum(np.where(left[short] > k, padded[short + k], 0) * _PLACES[k] for k in range(SHINGLE_WORDS))
    kept = left >= SHINGLE_WORDS
    kept[short] = True
    text = np.repeat(np.arange(len(n), dtype=np.uint64), n)[kept]
    keys = np.sort((text << np.uint64(48)) | (mix(sums[kept]) >> np.uint64(16)))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    starts = np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64(2**48 - 1), starts


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The signature of each set that isn't empty, one row each."""
    at = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(at), COORDINATES), np.int32)
    if len(at):
        spread = mix(shingles)
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(((spread * factor) >> np.uint64(32)).astype(np.uint32), at)
            out[:, k] = least.view(np.int32)
    return out


def _sketches(batches):
    for batch in batches:
        for part in slices(batch):
            shingles, starts = shingle_sets(part.column("text"))
            n = np.diff(starts)
            some = n > 0
            at = starts[:-1][some]
            marks = np.zeros((2, len(n)), np.uint64)
            if len(at):
                marks[0, some] = np.add.reduceat(mix(shingles), at)
                marks[1, some] = np.add.reduceat(mix(shingles + np.uint64(2**50)), at)
            values = signatures(shingles, starts)
            offsets = np.append(0, np.cumsum(some * COORDINATES)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(marks[0].view(np.int64)),
                 pa.array(marks[1].view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _members(batches):
    """Each document's set for every pair of blocks of its group that it is part of."""
    for batch in batches:
        for part in slices(batch):
            shingles, starts = shingle_sets(part.column("text"))
            values = iter(signatures(shingles, starts))
            rows = []
            for k, (doc, group, blocks) in enumerate(zip(*(part.column(c).to_pylist() for c in ("doc_id", "group", "blocks")))):
                if starts[k] == starts[k + 1]:
                    continue
                own, signature = shingles[starts[k]:starts[k + 1]].tobytes(), next(values).tobytes()
                block = int(mix(np.array([doc], np.int64).view(np.uint64))[0] % np.uint64(blocks))
                rows += [(group, min(block, other) * blocks + max(block, other), doc, own, signature) for other in range(blocks)]
                if len(rows) * len(own) > 32 << 20:
                    yield _member_rows(rows)
                    rows = []
            yield _member_rows(rows)


def _member_rows(rows):
    columns = list(zip(*rows)) or [()] * 5
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["group", "block", "doc_id", "shingles", "signature"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of distinct hashes overlap by the share that makes a link."""
    if 100 * min(len(a), len(b)) < SIMILAR_PERCENT * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)


def linked(ids: np.ndarray, sets: list[np.ndarray], marks: np.ndarray) -> np.ndarray:
    """The least id that each document is connected to by links among these."""
    order = np.argsort(ids, kind="stable")
    label = np.arange(len(ids))
    for i, one in enumerate(order):
        others = order[i + 1:]
        others = others[label[others] != label[one]]
        for other in others[(marks[others] == marks[one]).sum(axis=1) >= MATCHES]:
            if label[other] != label[one] and similar(sets[one], sets[other]):
                label[label == label[other]] = label[one]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return least[label]


def _links(table: pa.Table) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    marks = np.stack([np.frombuffer(x, np.int32) for x in table.column("signature").to_pylist()])
    return pa.table({"a": ids, "b": linked(ids, sets, marks)})


def candidate_groups(sketches: DataFrame, folder: str) -> DataFrame:
    """Documents (``doc_id``, ``signature``) that may have a link, each with its
    group: documents connected by postings that pairs with enough collisions share."""
    postings = sketches.select("doc_id", F.posexplode("signature").alias("k", "value"))
    shared = postings.groupBy("k", "value").agg(F.count("*").alias("n")).where("n > 1")
    # Values that no other document has can't collide. They are the rarest, so
    # they take up the first places of the prefix, and documents with fewer
    # than MATCHES other values drop out.
    prefix = (postings.join(shared, ["k", "value"])
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "k", "value"))).alias("p"))
              .where(F.size("p") >= MATCHES)
              .select("doc_id", F.explode(F.expr(f"slice(p, 1, size(p) - {MATCHES - 1})")).alias("p"))
              .select("doc_id", "p.k", "p.value"))
    prefix = stored(prefix, f"{folder}/prefix")
    hubs = prefix.groupBy("k", "value").agg(F.min("doc_id").alias("b"))
    edges = prefix.join(hubs, ["k", "value"]).select(F.col("doc_id").alias("a"), "b")
    return components(edges, f"{folder}/groups").withColumnsRenamed({"node": "doc_id", "component": "group"})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``): ``n_shingles``,
    ``component_id`` (the least doc_id it is connected to by links) and ``kept``
    (whether it is that document).

    Texts without words (or null) have no shingles and no links. Rows that share
    a doc_id are one document, connected through it. A row without doc_id has no
    component and is kept. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, _SKETCH), f"{folder}/sketches")

    same = ["set_a", "set_b", "n_shingles"]
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct = stored(full.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")),
                      f"{folder}/distinct")
    groups = candidate_groups(distinct.select(F.col("first_id").alias("doc_id"), "signature"), folder)
    sizes = (groups.join(distinct.select(F.col("first_id").alias("doc_id"), "n_shingles"), "doc_id")
             .groupBy("group").agg(F.sum("n_shingles").alias("n")))
    members = stored(groups.join(sizes, "group").select(
        "doc_id", "group", F.ceil(F.col("n") / TASK_SHINGLES).cast("int").alias("blocks")), f"{folder}/members")
    within = (texts.join(if_small(members, members.count()), "doc_id")
              .mapInArrow(_members, _MEMBER)
              .groupBy("group", "block").applyInArrow(_links, "a long, b long"))
    copies = full.join(distinct.drop("signature"), same).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = components(within.unionByName(copies), f"{folder}/links")
    return (sketches.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of a tables folder."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"))
