"""Replay a log of document edits: every version's text and its number of tokens.

A document's edits depend on each other, so they are applied in order by one task, which
holds the current text only. The count is kept up to date: an edit changes the tokens that
it touches, so only the text from the blank before it to the blank behind it is counted again.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.storage import corpus_table
from featureline.llm.words import SLICE_BYTES

BLANKS = " \t\n\r"
_BLANK, _TOKEN = re.compile(f"[{BLANKS}]"), re.compile(f"[^{BLANKS}]+")


def count_tokens(text: str) -> int:
    """The longest runs of characters other than blanks."""
    return sum(1 for _ in _TOKEN.finditer(text))


def edit(text: str, tokens: int, start: int, removed: int, inserted: str) -> tuple[str, int]:
    """The text and its token count after an edit. Places beyond the text are moved to its end."""
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    first = max(text.rfind(blank, 0, start) for blank in BLANKS) + 1
    behind = _BLANK.search(text, end)
    last = behind.start() if behind else len(text)
    tokens += count_tokens(text[first:start] + inserted + text[end:last]) - count_tokens(text[first:last])
    return text[:start] + inserted + text[end:], tokens


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    document, text, tokens, rows, size = object(), "", 0, [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["doc_id"] != document:
                document, text, tokens = row["doc_id"], "", 0
            text, tokens = edit(text, tokens, row["start"] or 0, row["removed"] or 0, row["inserted"] or "")
            rows.append({"edit_id": row["edit_id"], "doc_id": document, "text": text, "tokens": tokens})
            size += len(text)
            if size > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


_SCHEMA = pa.schema([("edit_id", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string()), ("tokens", pa.int64())])


def replay(edits: DataFrame) -> DataFrame:
    """One row for each of ``edits`` (``edit_id``, ``doc_id``, ``start``, ``removed``,
    ``inserted``): ``edit_id``, ``doc_id``, and the document's ``text`` and ``tokens`` right after
    it. Documents start empty, and edits apply by ascending ``edit_id``. A null counts as 0 or
    empty; edits without a document belong to one of their own."""
    return (edits.select(F.col("edit_id").cast("long").alias("edit_id"), F.col("doc_id").cast("long").alias("doc_id"), "start", "removed", "inserted")
            .repartition("doc_id").sortWithinPartitions("doc_id", "edit_id")
            .mapInArrow(_replayed, "edit_id long, doc_id long, text string, tokens long"))


def document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the edited documents of a tables folder."""
    return replay(corpus_table(spark, tables_dir, "document_edits"))
