"""A language model with variable-length contexts (a probabilistic suffix tree), next to a word baseline.

A text is a sequence of words (A-Z as a-z) and an end. A word seen in training has the
word before as its context when what follows that one differs, by relative entropy,
from what follows any word; otherwise it has none. The words seen after a context at
least LEAST_PAIRS times are remembered with their counts, and all others follow it as
often as they follow any word. These counts grow with the corpus: the frequent ones go to
every task, and the others are joined, which changes only where a count is looked up.
Words too rare for a place of their own share symbols as contexts and after them.

What is left for unseen words is the share of words seen once. An unseen word is one
of their estimated number, or spelled byte by byte by a suffix tree of letters. Its
nodes are contexts of up to four symbols inside a word. A context is kept when it is
frequent enough and when what follows it differs from what follows the shorter context
inside it. Each distribution is smoothed with that of the next shorter context, and a
symbol is scored in the longest context kept. The tree learns from all words. Rare bytes
share symbols, so that a context fits into 24 bits and a table finds its node.

The baseline gives each word its add-one smoothed share of all training words. Its
counts cover all words; the frequent ones, few by definition, go to every task,
and the others are joined.

What is joined, pairs and rare words alike, is looked up for a block of texts at a time:
its keys go to the buckets that hold their counts, in packed lists, and the sums for each
text come back to the block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.language import held_out
from featureline.llm.packing import deal, dealt_keys, pack, unpack
from featureline.llm.storage import corpus_table, stored, work_folder
from featureline.llm.words import SPACED, slices, span_hashes, text_bytes, word_spans

DEPTH = 4
SYMBOL_BITS = 6

# A context must make up this share of all places, so there are at most
# (DEPTH + 1) / LEAST_SHARE of them.
LEAST_SHARE = 1 / 50_000
LEAST_DIVERGENCE = 0.01  # nats
SMOOTHING = 5.0

# A word is frequent when it makes up at least this share of all words.
FREQUENT_SHARE = 1 / 500_000

# Rarer words share this many symbols.
SHARED_SYMBOLS = 1 << 18

# Bits of a word's symbol, enough for 1 / FREQUENT_SHARE + SHARED_SYMBOLS of them. Side by
# side, two leave the upper bytes of their code empty, which compresses well.
PLACE_BITS = 20

# Two words in a row are remembered when they occur so often.
LEAST_PAIRS = 2
PAIR_SMOOTHING = 100.0

# Remembered pairs with at least this share of all words go to every task, at most
# 1 / SENT_SHARE of them. The others are joined.
SENT_SHARE = 1 / 1_000_000

# How often an unseen word is spelled.
SPELLED = 0.5

# Counts a task holds back before it merges them.
HELD_COUNTS = 4_000_000

# Counts are looked up in buckets, one for so many words of training, by blocks of
# texts with about so many words. Both bound the memory of a task.
BUCKET_WORDS = 4_000_000
BLOCK_WORDS = 2_000_000

# Sums of logarithms come back as whole numbers of such parts, so they don't depend on order.
PARTS = 2.0**32

SPACE = 0
WORD, GRAM = 0, 1
WORDS, PAIRS = 0, 1
ANSWERS = ["texts", "gain", "own", "base", "unknown"]
END_WORD = 0

COUNTS = "bucket long, keys binary, n binary"
DOCS = "docs array<struct<doc_id: long, n_words: long, base: double, own: double>>"


def _symbols() -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each byte, and how many bytes each symbol stands for."""
    symbol = np.zeros(256, np.uint8)
    groups = [[b] for b in range(0x61, 0x7B)] + [[b] for b in b".,'\"-:;!?()"] + [list(range(0x30, 0x3A)), [0xC3]]
    groups += [[b for b in range(0x80, 0xC0) if b % 16 == low] for low in range(16)]
    groups += [[b for b in range(0xC0, 0x100) if b != 0xC3]]
    rest = set(range(0x80)) - {b for g in groups for b in g} - set(range(0x41, 0x5B)) - set(np.flatnonzero(~SPACED).tolist())
    groups.append(sorted(rest))
    for k, group in enumerate(groups, 1):
        symbol[group] = k
    symbol[0x41:0x5B] = symbol[0x61:0x7B]
    return symbol, np.array([1] + [len(g) for g in groups] + [1] * (2**SYMBOL_BITS - 1 - len(groups)))


SYMBOL, SYMBOL_SIZE = _symbols()


class Spelling:
    """Words as symbols in a row, each followed by DEPTH spaces, of which the first ends it."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        sizes = ends - starts
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.begins = np.append(0, np.cumsum(sizes + DEPTH))[:-1] + DEPTH
        self.ends = self.begins + sizes + 1
        self.symbols = np.full(int(sizes.sum()) + DEPTH * (len(sizes) + 1), SPACE, np.uint8)
        self.symbols[np.repeat(self.begins, sizes) + inside] = SYMBOL[data[np.repeat(starts, sizes) + inside]]

    def contexts(self) -> np.ndarray:
        """The DEPTH symbols before each symbol from the DEPTH-th on, the nearest in the lowest bits."""
        n = len(self.symbols) - DEPTH
        code = np.zeros(n, np.uint32)
        for k in range(DEPTH):
            code = (code << np.uint32(SYMBOL_BITS)) | self.symbols[k:k + n]
        return code

    def grams(self) -> np.ndarray:
        """Context and symbol of every symbol of the words and of the space that ends each."""
        marks = np.zeros(len(self.symbols) + 1, np.int8)
        marks[self.begins] += 1
        marks[self.ends] -= 1
        codes = (self.contexts() << np.uint32(SYMBOL_BITS)) | self.symbols[DEPTH:]
        return codes[np.cumsum(marks[:-1])[DEPTH:] > 0]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, SPACED)
    return data, starts, ends, first, span_hashes(data, starts, ends).view(np.int64)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def _counts(batches):
    held = {WORD: [], GRAM: []}
    for batch in batches:
        for part in slices(batch):
            data, starts, ends, _, words = _words(part.column("text"))
            distinct, at, n = np.unique(words, return_index=True, return_counts=True)
            held[WORD] += [(distinct, n), (np.array([END_WORD]), np.array([part.num_rows]))]
            # A word brings its symbols and one end as often as it occurs, however texts are dealt into slices.
            grams, place = np.unique(Spelling(data, starts[at], ends[at]).grams(), return_inverse=True)
            held[GRAM].append((grams, np.bincount(place, np.repeat(n, ends[at] - starts[at] + 1)).astype(np.int64)))
            for kind, parts in held.items():
                if sum(len(k) for k, _ in parts) > HELD_COUNTS:
                    held[kind] = [_merged(parts)]
                    if len(held[kind][0][0]) > HELD_COUNTS // 2:
                        yield from _count_rows(kind, held[kind])
                        held[kind] = []
    for kind, parts in held.items():
        yield from _count_rows(kind, parts)


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each value lies in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _symbols_of(frequent: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's place among the frequent words, or after them its shared symbol."""
    places = _places(frequent, words)
    return np.where(places >= 0, places, len(frequent) + words % SHARED_SYMBOLS)


def _pairs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a word follows another one in the same text, and a code of both symbols."""
    follows = np.ones(len(symbols), bool)
    follows[first[first < len(symbols)]] = False
    at = np.flatnonzero(follows)
    return at, (symbols[at - 1] << PLACE_BITS) | symbols[at]


def _packed_counts(keys: np.ndarray, n: np.ndarray, buckets: int) -> pa.RecordBatch:
    order, bounds, own, packed = deal(keys, buckets)
    return pa.RecordBatch.from_arrays([pa.array(own), packed, pack(n[order], bounds)], ["bucket", "keys", "n"])


def _pair_counts(frequent: np.ndarray, buckets: int):
    def count(batches):
        parts = []
        for batch in batches:
            for part in slices(batch):
                _, _, _, first, words = _words(part.column("text"))
                parts.append(np.unique(_pairs(_symbols_of(frequent, words), first)[1], return_counts=True))
                if sum(len(k) for k, _ in parts) > HELD_COUNTS:
                    parts = [_merged(parts)]
                    if len(parts[0][0]) > HELD_COUNTS // 2:
                        yield _packed_counts(*parts[0], buckets)
                        parts = []
        if parts:
            yield _packed_counts(*_merged(parts), buckets)
    return count


def _word_counts(buckets: int):
    def count(batches):
        for batch in batches:
            yield _packed_counts(batch.column("key").to_numpy(), batch.column("n").to_numpy(), buckets)
    return count


def add_up(counts: DataFrame, buckets: int, least: int) -> DataFrame:
    """One row for each bucket, with its keys seen ``least`` times or more and their counts."""
    def add(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        keys, n = _merged([(dealt_keys(k.as_py(), bucket, buckets), unpack(c.as_py())) for k, c in zip(table.column("keys"), table.column("n"))])
        return pa.Table.from_batches([_packed_counts(keys[n >= least], n[n >= least], buckets)])
    return counts.groupBy("bucket").applyInArrow(add, COUNTS)


def _each_count(buckets: int):
    def each(batches):
        for batch in batches:
            for bucket, keys, n in zip(*(c.to_pylist() for c in batch.columns)):
                keys, n = dealt_keys(keys, bucket, buckets).view(np.int64), unpack(n).view(np.int64)
                for at in range(0, len(keys), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 100_000]), pa.array(n[at:at + 100_000])], ["key", "n"])
    return each


def _count_rows(kind, parts):
    if parts:
        keys, n = _merged(parts)
        for at in range(0, len(keys), 100_000):
            own = keys[at:at + 100_000].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), kind, np.int32)), pa.array(own), pa.array(n[at:at + 100_000])],
                                             ["kind", "key", "n"])


@dataclass
class SuffixTree:
    """Node k has the context ``codes[k]`` of ``orders[k]`` symbols, and row k of
    ``log10`` the logarithm of each next byte's probability. Node 0 has no context."""
    orders: np.ndarray
    codes: np.ndarray
    log10: np.ndarray

    def lookup(self) -> np.ndarray:
        """The node of every possible context: the longest one that it ends with."""
        table = np.zeros(1 << (DEPTH * SYMBOL_BITS), np.int32)
        for order in range(1, DEPTH + 1):
            own = np.flatnonzero(self.orders == order)
            table.reshape(-1, 1 << (order * SYMBOL_BITS))[:, self.codes[own]] = own
        return table

    def spell(self, words: Spelling, table: np.ndarray) -> np.ndarray:
        """The log10 probability of each word's bytes and its end."""
        if not len(words.begins):
            return np.empty(0)
        each = np.zeros(len(words.symbols) + 1, np.float32)
        each[DEPTH:-1] = self.log10[table[words.contexts()], words.symbols[DEPTH:]]
        return np.add.reduceat(each, np.stack([words.begins, words.ends], axis=1).ravel(), dtype=np.float64)[::2]


def grow(rows: list[tuple[int, int, list[int], list[int]]]) -> SuffixTree:
    """Builds the tree from (order, context, next symbols, their counts) of frequent contexts."""
    size = 2**SYMBOL_BITS
    known = (np.arange(size) < SYMBOL.max() + 1) / (SYMBOL.max() + 1)
    smoothed, kept = {(0, 0): known}, {(0, 0)}
    for order, code, symbols, counts in sorted(rows, key=lambda r: r[:2]):
        inner = (order - 1, code & ((1 << (SYMBOL_BITS * (order - 1))) - 1)) if order else (0, 0)
        below, total = smoothed[inner], sum(counts)
        own = SMOOTHING * below
        own[symbols] += counts
        smoothed[order, code] = own / (total + SMOOTHING)
        share = np.array(counts) / total
        if order and (share * np.log(share / below[symbols])).sum() >= LEAST_DIVERGENCE:
            kept.add((order, code))
    nodes = sorted(kept)
    log10 = np.log10(np.maximum([smoothed[k] for k in nodes], 1e-300)) - np.log10(SYMBOL_SIZE)
    return SuffixTree(np.array([o for o, _ in nodes]), np.array([c for _, c in nodes]), log10.astype(np.float32))


def train_tree(grams: DataFrame) -> SuffixTree:
    """The tree from the counts (``key``, ``n``) of DEPTH + 1 symbols in a row."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    contexts = (grams.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))))
                .withColumn("context", F.expr(f"shiftright(key, {SYMBOL_BITS}) & (shiftleft(1L, {SYMBOL_BITS} * order) - 1)"))
                .groupBy("order", "context", F.expr(f"int(key & {2**SYMBOL_BITS - 1})").alias("next")).agg(F.sum("n").alias("n"))
                .groupBy("order", "context").agg(F.sum("n").alias("total"), F.collect_list(F.struct("next", "n")).alias("next")))
    rows = contexts.where(F.col("total") >= max(1, LEAST_SHARE * total)).select("order", "context", "next.next", "next.n").collect()
    return grow([tuple(r) for r in rows])


@dataclass
class WordContexts:
    """What follows words. ``log10[k]`` is the logarithm of the weight that symbol k, as a
    context, leaves to the words without context, or 0 if it isn't kept. ``weight[k]`` is
    that weight as a count, and ``share[k]`` the symbol's share of all words. ``pairs`` are
    the codes of the most frequent pairs after kept contexts, in order, and ``counts`` theirs."""
    log10: np.ndarray
    weight: np.ndarray
    share: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.known_gains = self.gains(self.pairs, self.counts)

    def gains(self, codes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What pairs seen ``n`` times add to the log10 probability of their second words."""
        return np.log10(1 + n / (self.weight[codes >> PLACE_BITS] * self.share[codes & (2**PLACE_BITS - 1)]))

    def gain(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the contexts add at each word to a text's log10 probability. A word's weight as
        a context counts at the word itself, as each stands before a word or an end. Then
        the words whose pair has to be joined, and the codes of these pairs."""
        gain = self.log10[symbols]
        at, codes = _pairs(symbols, first)
        known = _places(self.pairs, codes)
        gain[at[known >= 0]] += self.known_gains[known[known >= 0]]
        left = (known < 0) & (self.log10[symbols[at - 1]] != 0)
        return gain, at[left], codes[left]


def learn_contexts(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keeps the symbols after which other words are likelier than elsewhere. ``pairs`` has
    the code and count (``key``, ``n``) of two symbols in a row, and ``symbols`` each
    ``symbol`` with its ``count`` and its ``share`` of all words. Returns the kept contexts
    (``before``, ``weight``, ``log10``)."""
    each = (pairs.select("n", F.shiftright("key", PLACE_BITS).alias("before"), F.col("key").bitwiseAND(F.lit(2**PLACE_BITS - 1)).alias("symbol"))
            .join(F.broadcast(symbols.select("symbol", "share")), "symbol"))
    least = F.lit(1e-12)
    # The sum of p * ln(p / share) over the words after a context, where p is n / count.
    apart = (F.col("sum") - F.col("seen") * F.ln("count")) / F.col("count")
    rest, usual_rest = F.greatest(1 - F.col("seen") / F.col("count"), F.lit(0.0)), F.greatest(1 - F.col("usual"), least)
    return (each.groupBy("before").agg(F.sum("n").alias("seen"), F.sum("share").alias("usual"),
                                       F.sum(F.col("n") * F.ln(F.col("n") / F.col("share"))).alias("sum"))
            .join(symbols.select(F.col("symbol").alias("before"), "count"), "before")
            .where(apart + rest * F.ln(F.greatest(rest, least) / usual_rest) >= LEAST_DIVERGENCE)
            .withColumn("weight", F.col("count") * rest + PAIR_SMOOTHING)
            .select("before", "weight", F.log10(F.col("weight") / (F.col("count") + PAIR_SMOOTHING)).alias("log10")))


@dataclass
class TextModel:
    """``keys`` are the hashes of frequent words in order, ``counts`` their counts. In
    training, ``total`` words were seen, ``distinct`` distinct ones, and ``once`` and
    ``twice`` tell how many of these were seen so often."""
    tree: SuffixTree
    contexts: WordContexts | None
    keys: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    once: int
    twice: int

    @property
    def unseen(self) -> float:
        """The probability of a word that training didn't have."""
        return max(self.once, 1) / (self.total + 1)

    @property
    def unseen_words(self) -> float:
        """How many distinct words there are besides, by Chao's estimate."""
        return max(self.once, 1) ** 2 / (2 * max(self.twice, 1)) + 1

    def base(self, n):
        """The baseline's log10 probability of a word seen ``n`` times."""
        return np.log10((n + 1) / (self.total + self.distinct + 1))

    def own(self, n, spelled):
        """The model's log10 probability, without context, of a word seen ``n`` times. The tree
        spells it with the probability ``spelled`` if it is unseen."""
        seen = (1 - self.unseen) * n / max(self.total, 1)
        unseen = self.unseen * ((1 - SPELLED) / self.unseen_words + SPELLED * spelled)
        return np.log10(np.where(n > 0, seen, unseen))


def _scored(model: TextModel, table: np.ndarray, part: pa.RecordBatch):
    """What a task knows of each text, and what has to be looked up: rare words with their
    texts' places and spellings, and pairs with their texts' places."""
    data, starts, ends, first, words = _words(part.column("text"))
    distinct, at, place = np.unique(words, return_index=True, return_inverse=True)
    found = _places(model.keys, distinct)
    frequent = found >= 0
    n = np.where(frequent, model.counts[found], 1) if len(model.keys) else np.ones(len(distinct))
    spelled = np.zeros(len(distinct), np.float32)
    spelled[~frequent] = 10.0 ** model.tree.spell(Spelling(data, starts[at][~frequent], ends[at][~frequent]), table)
    sums = lambda each: np.diff(np.append(0, np.cumsum(each))[first])
    gain, follows, pairs = model.contexts.gain(_symbols_of(model.keys, distinct)[place], first)
    own = np.where(frequent, model.own(n, 0), 0)[place] + gain
    docs = pa.StructArray.from_arrays([part.column("doc_id"), pa.array(np.diff(first).astype(np.int64)),
                                       pa.array(sums(np.where(frequent, model.base(n), 0)[place])), pa.array(sums(own))],
                                      ["doc_id", "n_words", "base", "own"])
    text = np.repeat(np.arange(part.num_rows), np.diff(first))
    rare = ~frequent[place]
    return docs, (words[rare], text[rare], spelled[place][rare]), (pairs, text[follows])


def _block(block: int, parts: list, buckets: int):
    """The rows of a block: its texts, in any bucket, then what it looks up in the buckets of words and, after them, of pairs."""
    names = ["bucket", "block", "keys", "n", "spelled", "docs"]
    docs = pa.concat_arrays([docs for docs, _, _ in parts])
    before = np.cumsum([0] + [len(docs) for docs, _, _ in parts])
    yield pa.RecordBatch.from_arrays([pa.array([((block >> 33) + block) % (2 * buckets)]), pa.array([block]), *[pa.nulls(1, pa.binary())] * 3,
                                      pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)], names)
    for kind in (WORDS, PAIRS):
        keys = np.concatenate([part[1 + kind][0] for part in parts])
        text = np.concatenate([part[1 + kind][1] + at for part, at in zip(parts, before)])
        order, bounds, own, packed = deal(keys, buckets)
        spelled = pa.nulls(len(own), pa.binary())
        if kind == WORDS:
            each = np.concatenate([words[2] for _, words, _ in parts])[order]
            spelled = pa.array([each[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(own + kind * buckets), pa.array(np.full(len(own), block)), packed, pack(text[order], bounds),
                                          spelled, pa.nulls(len(own), pa.list_(docs.type))], names)


def _lookups(model: TextModel, buckets: int):
    def lookups(batches):
        table, parts, size, block = model.tree.lookup(), [], 0, None
        for batch in batches:
            for part in slices(batch):
                block = block if parts else part.column("row")[0].as_py()
                parts.append(_scored(model, table, part))
                size += sum(len(keys) for keys, *_ in parts[-1][1:])
                if size >= BLOCK_WORDS:
                    yield from _block(block, parts, buckets)
                    parts, size = [], 0
        if parts:
            yield from _block(block, parts, buckets)
    return lookups


def _sums(model: TextModel, kind: int, n: np.ndarray, keys: np.ndarray, text: np.ndarray, spelled: bytes | None) -> tuple:
    """Packed: the texts that look up ``keys`` seen ``n`` times, and for each one what pairs add to its
    score, what words take off both scores, and how many words are unknown."""
    if kind == WORDS:
        own = model.own(n, np.frombuffer(spelled, np.float32).astype(np.float64))
        each = [None, -own * PARTS, -model.base(n) * PARTS, n == 0]
    else:
        text, keys, n = text[n > 0], keys[n > 0], n[n > 0]
        each = [model.contexts.gains(keys.view(np.int64), n) * PARTS, None, None, None]
    texts = np.flatnonzero(np.bincount(text))
    packed = lambda values: pack(values)[0].as_py()
    return packed(np.diff(texts, prepend=0)), *(None if e is None else packed(np.bincount(text, np.rint(e))[texts]) for e in each)


def _answers(model: TextModel, buckets: int):
    """Answers the lookups of each bucket, whose counts come first."""
    def answers(batches):
        held, known, counts = None, None, None
        for batch in batches:
            rows = []
            for bucket, block, keys, n, spelled in zip(*(c.to_pylist() for c in batch.columns[:5])):
                rows.append((None,) * 5)
                if keys is None:
                    continue
                keys, n = dealt_keys(keys, bucket % buckets, buckets), unpack(n).astype(np.int64)
                if block < 0:
                    held, known, counts = bucket, keys, n
                    continue
                found = _places(known if held == bucket else keys[:0], keys)
                seen = np.zeros(len(keys), np.int64)
                seen[found >= 0] = counts[found[found >= 0]] if held == bucket else 0
                rows[-1] = _sums(model, bucket // buckets, seen, keys, n, spelled)
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("docs"), *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                             ["block", "docs", *ANSWERS])
    return answers


def _add_answers(table: pa.Table) -> pa.Table:
    """The texts of a block with all their sums."""
    docs = pa.concat_arrays([c.flatten() for c in table.column("docs").chunks])
    doc_id, n_words, base, own = docs.flatten()
    totals = np.zeros((len(ANSWERS) - 1, len(docs)), np.uint64)
    for texts, *sums in zip(*(table.column(c).to_pylist() for c in ANSWERS)):
        if texts:
            at = np.cumsum(unpack(texts)).astype(np.int64)
            for total, packed in zip(totals, sums):
                if packed is not None:
                    total[at] += unpack(packed)
    gain, less_own, less_base = totals[:3] / PARTS
    return pa.table({"doc_id": doc_id, "n_words": n_words, "base": base.to_numpy() - less_base, "own": own.to_numpy() + gain - less_own,
                     "unknown": totals[3].astype(np.int64)})


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every row of ``docs`` with models of ``training`` (both ``doc_id``, ``text``).

    ``n_tokens`` counts words and one end, ``n_known`` those seen in training, where
    ``train_tokens`` is their number. ``base_score`` is the baseline's and ``score`` the
    model's log10 probability of the text. A null text is empty: just an end.
    """
    folder = work_folder(docs.sparkSession, "suffix-tree")
    texts = lambda df: df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = stored(texts(training).mapInArrow(_counts, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")),
                    f"{folder}/counts")
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    total, distinct, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
                                             F.count_if(F.col("n") == 2)).first()
    frequent = words.where((F.col("n") >= FREQUENT_SHARE * total) & (F.col("n") > 1) & (F.col("key") != END_WORD)).orderBy("key").toArrow()
    keys, known = frequent.column("key").to_numpy(), frequent.column("n").to_numpy()
    ends = (words.where(F.col("key") == END_WORD).first() or (0, 0))[1]
    model = TextModel(train_tree(counts.where(F.col("kind") == GRAM).select("key", "n")), None, keys, known, total, distinct, once, twice)

    # Every word's symbol, with its share of all words, of which unseen ones have theirs.
    rare = words.where((F.col("key") != END_WORD) & ((F.col("n") < FREQUENT_SHARE * total) | (F.col("n") == 1)))
    shared = rare.groupBy(F.pmod("key", F.lit(SHARED_SYMBOLS)).alias("symbol")).agg(F.sum("n").alias("n")).toArrow()
    seen = np.append(known, np.zeros(SHARED_SYMBOLS, np.int64))
    seen[len(known) + shared.column("symbol").to_numpy()] = shared.column("n").to_numpy()
    share = (1 - model.unseen) * seen / max(total, 1)
    share[len(known):] += model.unseen / SHARED_SYMBOLS
    used = np.flatnonzero(seen)
    symbols = stored(docs.sparkSession.createDataFrame(pa.table({"symbol": used, "count": seen[used], "share": share[used]})), f"{folder}/symbols")
    buckets = total // BUCKET_WORDS + 1
    pairs = stored(add_up(texts(training).mapInArrow(_pair_counts(keys, buckets), COUNTS), buckets, LEAST_PAIRS), f"{folder}/pairs")
    each = pairs.mapInArrow(_each_count(buckets), "key long, n long")
    contexts, sent = learn_contexts(each, symbols).toArrow(), each.where(F.col("n") >= SENT_SHARE * total).orderBy("key").toArrow()
    log10, weight = np.zeros(len(seen)), np.zeros(len(seen))
    before = contexts.column("before").to_numpy()
    log10[before], weight[before] = contexts.column("log10").to_numpy(), contexts.column("weight").to_numpy()
    codes, n = sent.column("key").to_numpy(), sent.column("n").to_numpy()
    kept = weight[codes >> PLACE_BITS] > 0
    model.contexts = WordContexts(log10, weight, share, codes[kept], n[kept])

    rare = add_up(rare.mapInArrow(_word_counts(buckets), COUNTS), buckets, 1)
    tables = rare.union(pairs.withColumn("bucket", F.col("bucket") + buckets))
    lookups = (texts(docs).withColumn("row", F.monotonically_increasing_id())
               .mapInArrow(_lookups(model, buckets), f"bucket long, block long, keys binary, n binary, spelled binary, {DOCS}"))
    return (lookups.unionByName(tables.withColumn("block", F.lit(-1).cast("long")), allowMissingColumns=True)
            .repartition("bucket").sortWithinPartitions("bucket", "block")
            .mapInArrow(_answers(model, buckets), f"block long, {DOCS}, {' binary, '.join(ANSWERS)} binary").where("block >= 0")
            .groupBy("block").applyInArrow(_add_answers, "doc_id long, n_words long, base double, own double, unknown long")
            .select("doc_id", (F.col("n_words") + 1).alias("n_tokens"), (F.col("n_words") - F.col("unknown") + int(ends > 0)).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + float(model.base(ends))).alias("base_score"),
                    (F.col("own") + float(model.own(ends, 0))).alias("score")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language model scores of every document of a tables folder. A seventh of
    the documents is held out of training and marked ``held_out``."""
    docs = corpus_table(spark, tables_dir)
    return score_texts(docs, docs.where(~held_out(7, 2))).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
