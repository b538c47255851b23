"""Token counts of documents that are edited, without encoding them again.

A document is cut at certain breaks into segments of a few hundred characters.
The leaves of a balanced tree hold each segment's length and token count, and
every inner node the sums of its two children, so the root holds the totals. An
edit is located by walking down the lengths. Only the segments that it touches,
and a neighbour when the edit reaches the characters that make the break between
them certain, are encoded again, and the sums above them are brought up to date.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from featureline.llm.vocabulary import CERTAIN_BREAK, Vocabulary
from featureline.llm.words import slices

SEGMENT_CHARS = 400

# A segment that edits have grown beyond this is cut anew.
LONGEST_SEGMENT = 8 * SEGMENT_CHARS

TREE = T.StructType([T.StructField("chars", T.ArrayType(T.IntegerType())), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
EDITS = "array<struct<start:int,length:int,text:string>>"


def segments(text: str) -> list[str]:
    """The text in pieces that end at certain breaks."""
    out, start = [], 0
    while len(text) - start > SEGMENT_CHARS:
        found = CERTAIN_BREAK.search(text, start + SEGMENT_CHARS)
        if not found:
            break
        out.append(text[start:found.start()])
        start = found.start()
    return [*out, text[start:]]


class SegmentTree:
    """Lengths and token counts of a text's segments; node k's children are 2k and 2k + 1, the root is 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        leaves = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32))
        for sums, values in ((tree.chars, chars), (tree.tokens, tokens)):
            sums[leaves:leaves + len(values)] = values
            level = leaves
            while level > 1:
                sums[level // 2:level] = sums[level:2 * level:2] + sums[level + 1:2 * level:2]
                level //= 2
        return tree

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf begins."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Sets a leaf and brings the sums above it up to date."""
        node = leaf + self.leaves
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2


def build(text: str, count) -> SegmentTree:
    parts = segments(text)
    return SegmentTree.over([len(p) for p in parts], [count(p) for p in parts])


def edit(tree: SegmentTree, text: str, start: int, length: int, new: str, count) -> tuple[SegmentTree, str, int]:
    """Replaces ``length`` characters from ``start`` on by ``new``. Returns the
    tree, the new text and how many characters were encoded. Places beyond the
    text are moved to its end."""
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    # The break before a segment rests on the character before it, its space and the one after that.
    first, begins = tree.find(max(start - 2, 0))
    last, last_begins = tree.find(min(end + 1, max(len(text) - 1, 0)))
    ends = last_begins + int(tree.chars[last + tree.leaves])
    middle = text[begins:start] + new + text[end:ends]
    text = text[:start] + new + text[end:]
    if len(middle) > LONGEST_SEGMENT:
        parts = segments(middle)
        held = slice(tree.leaves, None)
        splice = lambda values, own: [*values[held][:first], *own, *values[held][last + 1:]]
        chars, tokens = splice(tree.chars, [len(p) for p in parts]), splice(tree.tokens, [count(p) for p in parts])
        some = [k for k, n in enumerate(chars) if n] or [0]
        return SegmentTree.over([chars[k] for k in some], [tokens[k] for k in some]), text, len(middle)
    tree.put(first, len(middle), count(middle))
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    return tree, text, len(middle)


def _with_columns(part: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns replaced or added at the end."""
    kept = {n: part.column(k) for k, n in enumerate(part.schema.names) if n not in columns}
    return pa.RecordBatch.from_arrays([*kept.values(), *columns.values()], [*kept, *columns])


def _tree_column(trees: list[SegmentTree]) -> pa.Array:
    ends = pa.array(np.append(0, np.cumsum([len(t.chars) for t in trees])).astype(np.int32))
    values = [pa.array(np.concatenate([getattr(t, c) for t in trees])) for c in ("chars", "tokens")]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, v) for v in values], ["chars", "tokens"])


def _counter(vocabulary):
    encoder = vocabulary.ready().encoder
    return lambda text: len(encoder.encode_to_numpy(text, allowed_special="all")) if text else 0


def with_trees(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the segment tree of each ``text`` as column ``tree``. All other
    columns stay; one named ``tree`` is replaced. A null text counts as empty."""
    def add(batches):
        count = _counter(vocabulary)
        for batch in batches:
            for part in slices(batch):
                yield _with_columns(part, {"tree": _tree_column([build(t or "", count) for t in part.column("text").to_pylist()])})
    kept = docs.drop("tree")
    return kept.mapInArrow(add, T.StructType([*kept.schema.fields, T.StructField("tree", TREE)]))


def apply_edits(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Applies the ``edits`` of each row to its ``text`` and ``tree``, one after the other.

    An edit has ``start`` (characters from 0), ``length`` (characters to remove)
    and ``text`` (to put there); a null in it counts as 0 or empty, and a null list
    as no edits. Added are ``tokens_before``, ``tokens_after`` and
    ``encoded_chars``, the text that had to be encoded again. All other columns stay.
    """
    added = ["tokens_before", "tokens_after", "encoded_chars"]
    kept = docs.drop(*added)
    order = [f for f in kept.schema.fields if f.name not in ("text", "tree")]

    def change(batches):
        count = _counter(vocabulary)
        for batch in batches:
            for part in slices(batch):
                texts, trees, numbers = [], [], []
                tree_column = part.column("tree")
                for text, chars, tokens, edits in zip(part.column("text").to_pylist(), tree_column.field("chars"),
                                                      tree_column.field("tokens"), part.column("edits").to_pylist()):
                    tree = SegmentTree(*(x.values.to_numpy(zero_copy_only=False).copy() for x in (chars, tokens)))
                    before, encoded, new = int(tree.tokens[1]), 0, text or ""
                    for e in filter(None, edits or []):
                        tree, new, n = edit(tree, new, e["start"] or 0, e["length"] or 0, e["text"] or "", count)
                        encoded += n
                    texts.append(new if edits else text)
                    trees.append(tree)
                    numbers.append((before, int(tree.tokens[1]), encoded))
                columns = {"text": pa.array(texts, pa.string()), "tree": _tree_column(trees)}
                yield _with_columns(part, columns | {c: pa.array([n[k] for n in numbers], pa.int64()) for k, c in enumerate(added)})

    schema = T.StructType([*order, T.StructField("text", T.StringType()), T.StructField("tree", TREE),
                           *(T.StructField(c, T.LongType()) for c in added)])
    return kept.mapInArrow(change, schema)


def recount(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token counts of every row of ``docs`` (``doc_id``, ``text``, ``edits``) before and after its edits."""
    texts = docs.selectExpr("doc_id", "CAST(text AS STRING) AS text", f"CAST(edits AS {EDITS}) AS edits")
    return apply_edits(with_trees(texts, vocabulary), vocabulary).select(
        "doc_id", "tokens_before", "tokens_after", "encoded_chars")
