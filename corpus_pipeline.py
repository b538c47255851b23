"""Prepares a document collection for training: what has no language, is toxic, repeats
another document or holds benchmark passages goes, and the rest is tokenized.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame. ``run``
writes each stage's result as Parquet to the shared folder and hands it, read again, to
the next one, so that a lost executor costs one stage's tasks at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm import bpe, decontamination, language, near_duplicates, toxicity
from featureline.llm.license_scan import words_of
from featureline.llm.storage import corpus_table, if_small, stored, work_folder
from featureline.llm.vocabulary import Vocabulary

# The column with a row's own key.
ROW = "_row"

# The columns with a text's language and its probability.
LANGUAGE = ("lang", "lang_score")

# A benchmark item with fewer words may be an ordinary phrase, and doesn't identify a passage.
PASSAGE_WORDS = 6


def _with_key(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a key for each row, since ids may repeat or be missing. The key is
    stored with the row: made anew in each pass, it could change between them."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{folder}/rows")


def _without(rows: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """The documents whose key is not in ``keys``."""
    out = stored(keys.select(ROW), f"{folder}/out")
    return rows.join(if_small(out, out.count()), ROW, "left_anti").drop(ROW)


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose text has a language: null texts and texts without letters go. The
    others carry the language found in their text, labelled or not, and its probability up to
    their tokens, so that a training mix can choose and weigh languages."""
    model = language.train(docs)
    docs = docs.withColumns({"lang": F.lit(None).cast("string"), "lang_score": F.lit(None).cast("double")})
    return docs.mapInArrow(language.without_language(model, *LANGUAGE), docs.schema)


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that the classifier, trained on the labelled ones among them, finds clean."""
    model = toxicity.train(docs, corpus_table(spark, tables_dir, "labels"))
    return docs.mapInArrow(toxicity.not_toxic(model), docs.schema)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, the one with the least id."""
    folder = work_folder(spark, "duplicates")
    rows = _with_key(docs, folder)
    groups = near_duplicates.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    groups = stored(groups.select(F.col("doc_id").alias(ROW), "component_id", "kept")
                    .join(rows.select(ROW, "doc_id"), ROW), f"{folder}/groups")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    chosen = stored(groups.groupBy("component_id").agg(least.alias(ROW), F.count("*").alias("n")).where("n > 1"), f"{folder}/chosen")
    # All rows of groups of several, but for the chosen ones.
    others = (groups.where("NOT kept").select(ROW).union(chosen.select("component_id"))
              .join(chosen.select(ROW), ROW, "left_anti"))
    return _without(rows, others, folder).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents without a passage of the benchmark. Items of a few words, such as
    short answers, also stand in texts that have nothing to do with the benchmark."""
    benchmark = corpus_table(spark, tables_dir, "benchmark").where(F.size(words_of("text")) >= PASSAGE_WORDS)
    folder = work_folder(spark, "leaks")
    rows = _with_key(docs, folder)
    found = decontamination.contaminated_documents(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    return _without(rows, found.where("contaminated").select(F.col("doc_id").alias(ROW)), folder).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of each document that is left: ``doc_id``, ``n_tokens``, ``ids`` and its language."""
    vocabulary = Vocabulary.from_tokenizer_json(bpe.tokenizer_file())
    return bpe.encode(docs, vocabulary, LANGUAGE).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", *LANGUAGE)


STAGES = [
    ("language", identify_languages),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a tables folder."""
    docs = corpus_table(spark, tables_dir)
    folder = work_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{k}")
    return docs
