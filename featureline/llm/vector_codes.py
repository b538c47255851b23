"""Compress vectors to a few bytes each (product quantization).

Components become integers, and vectors are cut into equal parts. Each part position has
a codebook of a few entries, and a part is stored as the number of its nearest entry.
Codebooks are fitted in rounds: assign all parts, then move each entry to the mean of its parts.

Vectors are kept in blocks. A block has, for each dimension, the distinct integers that
occur in it, and each vector's place among them. Squared differences to all entries are
tabulated once for each distinct integer, so the distance of a part is a few gathers from
these tables and their sum. A round reads the stored blocks and brings home one sum for each
entry and dimension, whatever the number of vectors.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.storage import corpus_table, if_small, stored, work_folder

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6

# Components beyond this count as it, so that sums of squares fit into 64 bits.
LIMIT = 8192.0

BLOCK_ROWS = 4096

_BLOCK = "vec_ids array<long>, labels array<int>, values array<array<int>>, places binary"


def finite(vector: str) -> Column:
    """Whether a vector has only finite components."""
    return F.expr(f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")


def integers(x: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(x.astype(np.float64), -LIMIT, LIMIT) * SCALE).astype(np.int64)


def _lists(sizes: list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _to_blocks(length: int, width: int) -> Callable:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                n = rows.num_rows
                numbers = np.zeros((n, width), np.int64)
                numbers[:, :length] = integers(rows.column("vector").flatten().to_numpy(zero_copy_only=False)).reshape(n, length)
                values, places = zip(*(np.unique(column, return_inverse=True) for column in numbers.T))
                yield pa.RecordBatch.from_arrays([
                    _lists([n], rows.column("vec_id")), _lists([n], rows.column("label")),
                    _lists([width], _lists([len(v) for v in values], pa.array(np.concatenate(values), pa.int32()))),
                    pa.array([np.concatenate(places).astype(np.uint16).tobytes()], pa.binary()),
                ], ["vec_ids", "labels", "values", "places"])
    return make


class Block:
    """The distinct integers of each dimension (``values``), and where each vector's
    component stands among them (``places``)."""

    def __init__(self, values: list[list[int]], places: bytes):
        self.values = [np.array(v, np.int64) for v in values]
        self.places = np.frombuffer(places, np.uint16).reshape(len(values), -1)

    def nearest(self, codebooks: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """For each part and vector, the nearest entry (the first of equally near ones)
        and its squared distance. ``codebooks`` has a row for each entry."""
        distances = np.zeros((parts, self.places.shape[1], len(codebooks)), np.int64)
        width = len(self.values) // parts
        for d, (values, places) in enumerate(zip(self.values, self.places)):
            table = (values[:, None] - codebooks[None, :, d]) ** 2
            distances[d // width] += table[places]
        entries = distances.argmin(axis=2)
        return entries, np.take_along_axis(distances, entries[:, :, None], 2)[:, :, 0]


def _blocks(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Block(batch.column("values")[row].as_py(), batch.column("places")[row].as_py()), \
                *(batch.column(c)[row].values for c in columns)


def _sums(codebooks: np.ndarray, parts: int) -> Callable:
    """For ``mapInArrow``: the number and sum of the components that each entry got."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape, np.int64)
        for (block,) in _blocks(batches):
            entries, _ = block.nearest(codebooks, parts)
            for d, (values, places) in enumerate(zip(block.values, block.places)):
                own = entries[d * parts // len(block.values)]
                counts[:, d] += np.bincount(own, minlength=len(codebooks))
                np.add.at(sums[:, d], own, values[places])
        entry, dimension = np.indices(codebooks.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (entry, dimension, counts, sums)],
                                         ["entry", "dimension", "n", "total"])
    return add_up


def _codes(codebooks: np.ndarray, parts: int) -> Callable:
    """For ``mapInArrow``: each vector's code and squared error."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, labels in _blocks(batches, "vec_ids", "labels"):
            entries, errors = block.nearest(codebooks, parts)
            digits = entries.T.astype(np.uint8).tobytes().hex()
            codes = [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array(codes, pa.string()), pa.array(errors.sum(axis=0))],
                                             ["vec_id", "label", "code", "error"])
    return encode


def compress(vectors: DataFrame, folder: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of the rows of ``vectors`` (``vec_id``, ``vector``, ``label``), and the
    codebooks: a row for each entry, with the entries of all parts one behind the other.

    Returns ``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``,
    the squared distance to the coded vector. The first entries are the vectors with the
    least ids (a missing id comes last); with fewer vectors there are fewer entries. An
    entry that no part is nearest to stays. Vectors that are null, hold null or non-finite
    components or have another length than most take no part. Where ``parts`` doesn't
    divide the length, zeros are added at the end.
    """
    usable = vectors.where(finite("vector")).select(F.col("vec_id").cast("long").alias("vec_id"), "vector",
                                                    F.col("label").cast("int").alias("label"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    width = max(-(-length // parts), 1) * parts
    usable = usable.where(F.size("vector") == length)

    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    codebooks = np.zeros((len(first), width), np.int64)
    for entry, row in enumerate(first):
        codebooks[entry, :length] = integers(np.array(row.vector))

    blocks = stored(usable.mapInArrow(_to_blocks(length, width), _BLOCK), f"{folder}/blocks")
    for _ in range(rounds):
        sums = (blocks.mapInArrow(_sums(codebooks, parts), "entry long, dimension long, n long, total long")
                .groupBy("entry", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
        # One row for each entry and dimension.
        for s in sums.where("n > 0").collect():
            codebooks[s.entry, s.dimension] = s.total // s.n
    codes = blocks.mapInArrow(_codes(codebooks, parts), "vec_id long, label int, code string, error long")
    return stored(codes, f"{folder}/codes"), codebooks


def restore(codes: list[str], codebooks: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """The vectors that codes stand for."""
    width = codebooks.shape[1] // parts
    numbers = np.array([list(bytes.fromhex(code)) for code in codes]).reshape(-1, parts)
    cut = codebooks.reshape(len(codebooks), parts, width)
    return (cut[numbers, np.arange(parts)].reshape(-1, codebooks.shape[1]) + 0.5) / SCALE


def codebook_digest(codebooks: np.ndarray, parts: int = PARTS) -> str:
    """A hash of all entries' components by part, entry and position."""
    cut = codebooks.reshape(len(codebooks), parts, codebooks.shape[1] // parts).transpose(1, 0, 2)
    return hashlib.sha256(",".join(map(str, cut.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings of a tables folder, with the error of each and of its label."""
    vectors = corpus_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    codes, codebooks = compress(vectors, work_folder(spark, "codes"))
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    labels = labels.select(F.col("label").alias("of"), "label_error")
    return (codes.join(if_small(labels, labels.count()), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
