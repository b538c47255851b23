"""Repeated lines in a document collection: headers, footers and notices that many
documents share stay in one of them.

Lines are known by two hashes. An index holds them in sorted runs, each bucketed by
hash, with the number of documents that a line was found in and the largest of their
ids. Documents are added in batches, from the largest ids down. A new batch is
anti-joined with the runs: lines that they already hold often enough are decided, and
only what is left becomes a run of its own. When a level has gathered enough runs, they
are merged into one of the next level, so each line is rewritten a few times at most and
a batch meets few runs. Joins with the runs merge sorted buckets where they lie.

Everything runs on built-in SQL functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.storage import if_small, stored, work_folder
from featureline.sources.buckets import read_buckets, write_buckets
from featureline.sources.tables import read_table

# Shorter lines, such as closing brackets, may repeat.
LEAST_LENGTH = 20
# Found in fewer documents, a line isn't boilerplate.
LEAST_DOCUMENTS = 3

BATCHES = 4
RUNS_PER_LEVEL = 3

BLANK = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE = ["hash", "check"]
RUN = "hash long, check int, documents long, keep long"


def stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANK))


def small_letters(text: Column) -> Column:
    """A to Z as a to z. ``lower`` would also change other letters, so it serves ASCII only."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_places(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (``doc``, ``row``, ``text``) that is long enough without the
    white space around it: its hashes (``hash``, ``check``), ``doc``, ``row`` and ``place`` (from 0)."""
    lines = docs.select("doc", "row", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.where(F.length(stripped(F.col("line"))) >= LEAST_LENGTH).withColumn("key", small_letters(stripped(F.col("line"))))
    return keys.select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), "doc", "row", "place")


class LineIndex:
    """Levelled sorted runs of lines under ``folder``: ``hash``, ``check``, the number
    of ``documents`` and the one to ``keep`` the line in."""

    def __init__(self, spark: SparkSession, folder: str, least_documents: int = LEAST_DOCUMENTS,
                 runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.folder = spark, folder
        self.least_documents, self.runs_per_level = least_documents, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _write(self, lines: DataFrame) -> str:
        self.written += 1
        run = f"{self.folder}/{self.written:05d}"
        write_buckets(lines, run, LINE, self.buckets)
        return run

    def _merged(self, runs: list[str]) -> DataFrame:
        return (self.spark.read.schema(RUN).parquet(*runs).groupBy(*LINE)
                .agg(F.sum("documents").alias("documents"), F.max("keep").alias("keep")))

    def add(self, places: DataFrame) -> None:
        """Adds the lines of a batch, whose ids are smaller than those of all batches before."""
        lines = (places.select(*LINE, "doc").distinct().groupBy(*LINE)
                 .agg(F.count("*").alias("documents"), F.max("doc").alias("keep")))
        for run in self.runs():
            decided = read_buckets(self.spark, run, RUN, LINE, self.buckets).where(F.col("documents") >= self.least_documents)
            lines = lines.join(decided, LINE, "left_anti")
        self.levels[0].append(self._write(lines))
        for level, runs in enumerate(self.levels):
            if len(runs) == self.runs_per_level:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merged(runs)))
                runs.clear()

    def repeated(self) -> DataFrame:
        """The lines found in enough documents."""
        return self._merged(self.runs()).where(F.col("documents") >= self.least_documents).select(*LINE, "keep")


def dedup_lines(docs: DataFrame, folder: str, batches: int = BATCHES) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``kept``, its text without the
    repeated lines, ``n_lines`` (before) and ``n_dropped``.

    Rows that share an id are one document. Those without an id are one, too, with the
    smallest id. A null text is empty, and an empty text has one line, which is empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows with equal id and text have equal lines; no other row has this key.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("row"))
    places = stored(line_places(keyed), f"{folder}/places")

    bounds = keyed.agg(F.percentile_approx("doc", [k / batches for k in range(1, batches)], F.lit(1000))).first()[0] or []
    ends = [None, *sorted(set(bounds), reverse=True), None]
    index = LineIndex(spark, f"{folder}/runs")
    for above, low in zip(ends, ends[1:]):
        batch = places if above is None else places.where(F.col("doc") <= above)
        index.add(batch if low is None else batch.where(F.col("doc") > low))

    repeated = stored(index.repeated(), f"{folder}/repeated")
    dropped = stored(places.join(if_small(repeated, repeated.count()), LINE).where("doc <> keep")
                     .groupBy("doc", "row").agg(F.sort_array(F.collect_set("place")).alias("places")), f"{folder}/dropped")
    # The lines between the dropped ones, in order.
    kept = F.expr("""array_join(flatten(transform(sequence(0, size(places)), k -> slice(lines,
        coalesce(get(places, k - 1), -1) + 2, coalesce(get(places, k), size(lines)) - coalesce(get(places, k - 1), -1) - 1))), '\n')""")
    return (keyed.join(dropped, ["doc", "row"], "left").withColumn("lines", F.split("text", "\n"))
            .select("doc_id", F.when(F.col("places").isNull(), F.col("text")).otherwise(kept).alias("kept"),
                    F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document of a tables folder loses, and a digest of what is left."""
    docs = dedup_lines(read_table(spark, tables_dir, "documents"), work_folder(spark, "lines"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
