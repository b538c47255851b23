"""Byte-level BPE encoding that encodes repeated passages once, and decoding.

Texts are cut where a rolling hash of the last bytes hits a fixed pattern, so a
passage that several documents share is cut into the same chunks wherever it
stands. A task encodes each distinct chunk once. A chunk's tokens hold between its
first and last certain break; what lies around a cut is encoded anew together
with its neighbour, as far as the next certain break, so the tokens are exactly
those of the whole text.
"""

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.storage import corpus_table
from featureline.llm.vocabulary import Vocabulary
from featureline.llm.words import mix, slices, text_bytes

HASHED_BYTES = 16
CHUNK_BITS = 9  # a cut every 512 bytes on average
LEAST_CHUNK = 64

# Chunks remembered by a task, in bytes of text; beyond it, it starts afresh.
REMEMBERED_BYTES = 12 << 20

# A certain break seen in bytes: a space between two printable ASCII characters.
_FIRST_BREAK = re.compile(rb"[!-~](?= [!-~])")
_LAST_BREAK = re.compile(rb"(?s).*[!-~](?= [!-~])")

_GEAR = np.random.default_rng(21).integers(0, 2**64, 256, dtype=np.uint64)


def cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the hash of the 16 bytes before them has its lowest bits at zero."""
    h = _GEAR[data]
    for shift in (1, 2, 4, 8):
        h[shift:] = h[shift:] * np.uint64(2 * shift + 1) + h[:-shift]
    return np.flatnonzero(mix(h[HASHED_BYTES - 1:]) < np.uint64(2**(64 - CHUNK_BITS))) + HASHED_BYTES


class ChunkEncoder:
    """Encodes whole texts, remembering the chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.chunks, self.joins, self.size = vocabulary, {}, {}, 0

    def _remember(self, kept: dict, key: bytes, value):
        if self.size > REMEMBERED_BYTES:
            self.chunks.clear()
            self.joins.clear()
            self.size = 0
        self.size += len(key) + 100
        kept[key] = value
        return value

    def _chunk(self, chunk: bytes):
        """The text before the first certain break, the tokens up to the last one, and the text after it."""
        first = _FIRST_BREAK.search(chunk)
        if not first:
            return self._remember(self.chunks, chunk, (chunk, None, b""))
        low, high = first.end(), _LAST_BREAK.match(chunk).end()
        core = self.vocabulary.encode(chunk[low:high].decode()) if high > low else np.empty(0, np.int32)
        return self._remember(self.chunks, chunk, (chunk[:low], core, chunk[high:]))

    def _join(self, text: bytes) -> np.ndarray:
        found = self.joins.get(text)
        return found if found is not None else self._remember(self.joins, text, self.vocabulary.encode(text.decode()))

    def encode(self, text: bytes, places: np.ndarray) -> np.ndarray:
        """The tokens of a text that may be cut at the given places."""
        out, waiting, start = [], [], 0
        for end in (*places.tolist(), len(text)):
            if end - start < LEAST_CHUNK and end < len(text):
                continue
            chunk = text[start:end]
            before, core, after = self.chunks.get(chunk) or self._chunk(chunk)
            waiting.append(before)
            if core is not None:
                out += [self._join(b"".join(waiting)), core]
                waiting = [after]
            start = end
        out.append(self._join(b"".join(waiting)))
        return np.concatenate(out)


def _encoded(vocabulary, keep):
    def encode(batches):
        encoder = ChunkEncoder(vocabulary.ready())
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                places = cuts(data)
                between = np.searchsorted(places, offsets)
                raw = data.tobytes()
                ids = [encoder.encode(raw[low:high], places[a:b] - low) for low, high, a, b in
                       zip(offsets[:-1].tolist(), offsets[1:].tolist(), between[:-1].tolist(), between[1:].tolist())]
                ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     *[part.column(c) for c in keep]], ["doc_id", "ids", *keep])
    return encode


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ()) -> DataFrame:
    """``ids``: the tokens of every row's whole ``text``, special tokens in the
    text included and none added. A null text is empty. The columns ``keep`` stay with their row."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep)
    schema = texts.select("doc_id", F.lit(None).cast("array<int>").alias("ids"), *keep).schema
    return texts.mapInArrow(_encoded(vocabulary, keep), schema)


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, first: np.ndarray) -> list[str]:
    """The text of each run of ids. Bytes that aren't UTF-8 become replacement characters."""
    pieces, begins = vocabulary.piece_table
    sizes = begins[ids + 1] - begins[ids]
    ends = np.append(0, np.cumsum(sizes))
    raw = pieces[np.arange(ends[-1]) + np.repeat(begins[ids] - ends[:-1], sizes)].tobytes()
    at = ends[first].tolist()
    return [raw[low:high].decode("utf-8", "replace") for low, high in zip(at[:-1], at[1:])]


def _decoded(vocabulary, rows=256):
    def decode(batches):
        own = vocabulary.ready()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                lists = part.column("ids")
                first = lists.offsets.to_numpy()
                texts = decode_ids(own, lists.values.to_numpy(zero_copy_only=False)[first[0]:first[-1]], first - first[0])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return decode


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds the ``text`` that each row's ``ids`` stand for, special tokens included."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(vocabulary), "doc_id long, ids array<int>, text string")


def digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encodes every text and decodes it again: ``n_tokens``, ``ids_sha256`` (of
    the ids, joined by commas) and ``decoded_sha256`` of every row of ``docs``."""
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document of a tables folder."""
    return digests(corpus_table(spark, tables_dir), Vocabulary.from_tokenizer_json(tokenizer_file()))
