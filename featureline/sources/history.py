"""The offline feature history: Snappy Parquet partitioned by UTC date.

Layout: ``<root>/history/date=YYYY-MM-DD/attempt=<id>/part-*.parquet``. The store's
commits (:mod:`featureline.sources.commits`) list the live folders. A write becomes
visible in one step, on all its dates, and replaces what an earlier write under the same
commit id left. Rewrites of several dates are one commit, too, so a reader never
sees half of one, and a failed one changes nothing.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.timeutil import floor_to, utc_date
from featureline.schemas import FEATURE_HISTORY, FEATURE_RECORD
from featureline.sources.commits import Folder, Store

TABLE = "history"

_FEATURE_COLS = [f.name for f in FEATURE_RECORD.fields]

# Streamed windows are stored with their start, and every row with the id of the write that brought it.
STORED = T.StructType([T.StructField(f.name, f.dataType) for f in FEATURE_RECORD.fields] + [
    T.StructField("window_start", T.LongType()), T.StructField("commit", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("attempt", T.StringType())])


def require_not_null(c: str, data_type: T.DataType) -> Column:
    """The column unchanged, failing the job at the first null, and typed as
    non-nullable so that Parquet declares it required. The fallback value is
    never used: the check raises before it could apply."""
    checked = F.when(F.col(c).isNull(), F.raise_error(F.lit(f"feature column {c} is required but null"))) \
        .otherwise(F.col(c))
    fallback = F.lit("") if isinstance(data_type, T.StringType) else F.lit(0).cast(data_type)
    return F.coalesce(checked, fallback).alias(c)


def as_feature_records(df: DataFrame, extra=()) -> DataFrame:
    """Feature records in history order and types, with every column required;
    ``extra`` columns are passed through after them."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_RECORD.fields], *extra)
    return typed.select(*[require_not_null(f.name, f.dataType) for f in FEATURE_RECORD.fields], *extra)


def new_commit_id() -> str:
    """A fresh commit id for a write that has no natural one."""
    return uuid.uuid4().hex


# The bounds of a folder without streamed windows.
NO_WINDOWS = {"low": 0, "high": -1}


def bounds(folders: list[Folder]) -> dict:
    """The bounds of the streamed windows of several folders, where all are known."""
    if any(f.low is None for f in folders):
        return {}
    some = [f for f in folders if f.low <= f.high]
    return {"low": min(f.low for f in some), "high": max(f.high for f in some)} if some else NO_WINDOWS


def write_folders(store: Store, rows: DataFrame, **about) -> list[Folder]:
    """Writes feature records (with ``commit``, and ``window_start`` or not) to new folders
    by date, which a commit then makes part of the history."""
    rest = [c for c in ("window_start", "commit") if c in rows.columns]
    out = as_feature_records(rows, rest).withColumn("date", utc_date(F.col("feature_timestamp")))
    return store.write_by("date", out, TABLE, **about)


def read_folders(store: Store, folders: list[Folder]) -> DataFrame:
    return store.read(folders, STORED, TABLE)


def live(store: Store) -> list[Folder]:
    return store.newest().tables.get(TABLE, [])


def write(records: DataFrame, root: str, commit_id: str | None = None, extra=()) -> str:
    """Append feature records under ``commit_id``; writing the same id again replaces
    the earlier write, so a retry adds nothing. ``extra`` may name ``window_start``,
    to be stored alongside. Returns the commit id used."""
    commit_id = commit_id or new_commit_id()
    store = Store(records.sparkSession, root)
    rows = records.select(*_FEATURE_COLS, *extra).withColumn("commit", F.lit(commit_id))
    added = write_folders(store, rows, label=commit_id, **({} if extra else NO_WINDOWS))
    store.commit({TABLE: added}, {TABLE: [f for f in live(store) if f.label == commit_id]})
    return commit_id


def read(spark: SparkSession, root: str, until=None, with_commit: bool = False, extra=()) -> DataFrame:
    """All stored feature records, optionally only partitions dated on or before
    ``until`` (a ``datetime.date`` or ISO string); later partitions are pruned
    and never read. ``extra`` may name ``window_start``, to return it too."""
    store = Store(spark, root)
    df = read_folders(store, live(store))
    if until is not None:
        df = df.where(F.col("date") <= F.lit(until).cast("date"))
    return df.select(*_FEATURE_COLS, *extra, "date", *(["commit"] if with_commit else []))


def _of_dates(folders: list[Folder], dates: DataFrame) -> list[Folder]:
    """The folders of some dates: one row per calendar day at most, whatever the history's size."""
    named = {f"date={r[0].isoformat()}" for r in dates.select("date").distinct().collect()}
    return [f for f in folders if f.path.split("/")[1] in named]


def compact(spark: SparkSession, root: str) -> list[str]:
    """Drop exact duplicate rows (all columns equal, floats compared exactly; the
    newest commit's row stays), rewriting only the dates that hold duplicates, in one
    commit. Rows that share entity and time but differ in a value are all kept.
    Returns the replaced folders."""
    store = Store(spark, root)
    folders = live(store)
    key = [*_FEATURE_COLS, "window_start"]
    repeated = read_folders(store, folders).groupBy(*key, "date").count().where("count > 1")
    old = _of_dates(folders, repeated)
    if old:
        rows = read_folders(store, old).groupBy(*key).agg(F.max("commit").alias("commit"))
        store.commit({TABLE: write_folders(store, rows, label="compacted-" + new_commit_id(), **bounds(old))}, {TABLE: old})
    return [f.path for f in old]


def merge_windows(spark: SparkSession, root: str, windows: DataFrame, size_ms: int) -> list[str]:
    """Upsert recomputed window results: a stored row whose (entity, window) has a new
    result is replaced by it; other rows stay as they are, repeats included. Only dates
    that hold replaced rows are rewritten; the new results are appended beside
    them, all in one commit. Returns the replaced folders."""
    def of_window(df):
        return df.withColumn("_w", floor_to(F.col("feature_timestamp"), size_ms))

    store, label = Store(spark, root), "merged-" + new_commit_id()
    folders = live(store)
    # The new windows serve three times: they are written first, and read from there.
    added = write_folders(store, windows.select(*_FEATURE_COLS).withColumn("commit", F.lit(label)), label=label, **NO_WINDOWS)
    keys = of_window(read_folders(store, added)).select("entity_id", "_w")
    old = _of_dates(folders, of_window(read_folders(store, folders)).join(keys, ["entity_id", "_w"], "left_semi"))
    kept = of_window(read_folders(store, old)).join(keys, ["entity_id", "_w"], "left_anti")
    store.commit({TABLE: added + (write_folders(store, kept, label="kept-" + new_commit_id(), **bounds(old)) if old else [])}, {TABLE: old})
    return [f.path for f in old]


def without_entities(store: Store, entities: list[str]) -> tuple[list[Folder], list[Folder]]:
    """The change that erases entities: folders to add and to remove. Only dates that
    hold them are written anew."""
    folders, gone = live(store), F.coalesce(F.col("entity_id").isin(entities), F.lit(False))
    old = _of_dates(folders, read_folders(store, folders).where(gone))
    return write_folders(store, read_folders(store, old).where(~gone), **bounds(old)) if old else [], old
