"""Keeping stored training data right: trailing features, late history and erased entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.timeutil import floor_to, utc_date
from featureline.operators import asof as A
from featureline.operators.trailing import trailing_features
from featureline.plans import common, ingest, training
from featureline.plans.serving import SNAPSHOT_TIME_MS
from featureline.schemas import FEATURE_RECORD, ONLINE_KEY_PREFIX, ONLINE_SNAPSHOT, WINDOW_MS
from featureline.session import new_work_dir
from featureline.sources import entity_bitmaps as B
from featureline.sources import history as H
from featureline.sources.commits import Folder, Store
from featureline.sources.tables import read_table

TRAILING_SPANS = {"1h": 1, "1d": 24, "7d": 168}


def training_set_trailing(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Raw records to training rows: every outcome label with the number and the amount of
    its entity's valid events in the hour, day and week before it. Rejected payloads go
    to the quarantine, and the training table under ``out`` is replaced."""
    out = out or new_work_dir(spark, "training-trailing")
    events, _ = ingest.split_and_store(spark, tables_dir, f"{out}/records")
    rows = trailing_features(common.outcomes(spark, tables_dir), ingest.read_valid_events(spark, events), TRAILING_SPANS)
    training.write_training(rows, f"{out}/training")
    return spark.read.parquet(f"{out}/training")


TRAINING = "training"
_TRAINING_SCHEMA = ("label_id long, entity_id string, label_ts long, label int, total_amount double, event_type int, "
                    "feature_timestamp long, day date, attempt string")


def store_training(store: Store, rows: DataFrame) -> list[Folder]:
    """Writes training rows to new folders by the day of their label."""
    return store.write_by("day", rows.select(*training.OUTCOME_TRAINING_COLS).withColumn("day", utc_date(F.col("label_ts"))), TRAINING)


def stored_training(store: Store, folders: list[Folder] | None = None) -> DataFrame:
    folders = store.newest().tables.get(TRAINING, []) if folders is None else folders
    return store.read(folders, store.spark.createDataFrame([], _TRAINING_SCHEMA).schema, TRAINING)


def changes_behind(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The training rows whose match may have been decided by some of the history ``changes``
    (``entity_id``, ``feature_timestamp``), with their number as ``changes``. These are in
    windows that begin no later than the label and end after the matched feature: an
    interval, so the difference of two running counts tells how many."""
    windows = changes.groupBy("entity_id", floor_to(F.col("feature_timestamp"), WINDOW_MS).alias("begins")).count()
    # One row for each window of an entity, however many changes it has.
    upto = windows.selectExpr("entity_id", "begins", "sum(count) OVER (PARTITION BY entity_id ORDER BY begins) AS upto")
    bounds = rows.selectExpr("label_id", "entity_id", "inline(array(struct(label_ts AS at, 1 AS sign), "
                             f"struct(feature_timestamp - {WINDOW_MS} AS at, -1 AS sign)))")
    counts = (A.asof_join(bounds, upto, label_time="at", feature_time="begins", value_cols=["upto"])
              .groupBy("label_id").agg(F.sum(F.col("sign") * F.col("upto")).alias("changes")).where("changes > 0"))
    return rows.join(counts, "label_id")


def refresh_training(store: Store, history: DataFrame, changes: DataFrame) -> DataFrame:
    """Brings the stored training rows up to date after ``changes`` to the ``history``, and
    returns the rows that these touched. Features are looked up for touched labels
    only, and only the days that hold some are written anew, in one commit."""
    def kept(rows: DataFrame) -> DataFrame:
        return store.read([store.write(rows, "touched")], rows.schema)

    folders, columns = store.newest().tables.get(TRAINING, []), training.OUTCOME_TRAINING_COLS
    labels = kept(changes_behind(stored_training(store, folders), changes).select("label_id", "entity_id", "label_ts", "label"))
    features = history.join(labels.select("entity_id").distinct(), "entity_id", "left_semi").select(*FEATURE_RECORD.fieldNames())
    matched = kept(A.asof_join(labels, features).select(*columns))
    # One row for each day of labels.
    days = {f"day={r[0].isoformat()}" for r in matched.select(utc_date(F.col("label_ts"))).distinct().collect()}
    old = [f for f in folders if f.path.split("/")[1] in days]
    touched = kept(changes_behind(matched, changes).select(*columns, "changes"))
    if old:
        others = stored_training(store, old).join(matched, "label_id", "left_anti").select(*columns)
        store.commit({TRAINING: store_training(store, others.unionByName(matched))}, {TRAINING: old})
    return touched


def training_refresh_incremental(spark: SparkSession, tables_dir: str, root: str | None = None,
                                 since_ms: int = SNAPSHOT_TIME_MS) -> DataFrame:
    """Brings a stored training set up to date after late writes to the history (those
    committed at or after ``since_ms``), and returns the rows of the touched labels.
    Without a training set under ``root``, one is stored first."""
    store = Store(spark, root or new_work_dir(spark, "training-refresh"))
    if not store.newest().tables.get(TRAINING):
        store.commit({TRAINING: store_training(store, training.asof_join(spark, tables_dir))})
    changes = read_table(spark, tables_dir, "history_changes").where(F.col("committed_at") >= F.timestamp_millis(F.lit(since_ms)))
    return refresh_training(store, common.history(spark, tables_dir), changes)


ERASED = ["user-3", "user-7"]
ONLINE, QUARANTINE = "online", "quarantine"


def _load_stores(spark: SparkSession, tables_dir: str, store: Store) -> None:
    """Fills the four stores from a tables folder."""
    _, rejected = ingest.split_and_store(spark, tables_dir, f"{store.root}/records")
    store.commit({
        H.TABLE: H.write_folders(store, common.history(spark, tables_dir), **H.NO_WINDOWS),
        ONLINE: [store.write(read_table(spark, tables_dir, "online_snapshot"), ONLINE)],
        QUARANTINE: [store.write(ingest.read_or_empty(spark, rejected, ingest.SPLIT), QUARANTINE)],
        TRAINING: store_training(store, training.asof_join(spark, tables_dir))})


def erase_entities(store: Store, entities: list[str]) -> DataFrame:
    """Erases entities (ids match exactly) from the history, the online store, the quarantine
    and the training set, in one commit. Returns how many rows each store lost for each of
    them, and how many it kept. A second run finds nothing more."""
    spark, tables = store.spark, store.newest().tables
    schemas = {ONLINE: ONLINE_SNAPSHOT, QUARANTINE: ingest.SPLIT}
    rows = {H.TABLE: H.read_folders(store, tables.get(H.TABLE, [])), TRAINING: stored_training(store, tables.get(TRAINING, [])),
            **{t: store.read(tables.get(t, []), schema) for t, schema in schemas.items()}}
    known = F.when(F.col("key").startswith(ONLINE_KEY_PREFIX), F.substring("key", len(ONLINE_KEY_PREFIX) + 1, 2**31 - 1))
    report, added, removed = [], {}, {}
    for table in (H.TABLE, ONLINE, QUARANTINE, TRAINING):
        entity = known if table == ONLINE else F.col("entity_id")
        # One row for each erased entity, and one for all others.
        counts = dict(rows[table].groupBy(F.when(entity.isin(entities), entity)).count().collect())
        report += [(table, e, counts.get(e, 0), counts.get(None, 0)) for e in entities]
        if not any(counts.get(e) for e in entities):
            continue
        kept = rows[table].where(~F.coalesce(entity.isin(entities), F.lit(False)))
        if table == H.TABLE:
            added[table], removed[table] = H.without_entities(store, entities)
        else:
            added[table] = store_training(store, kept) if table == TRAINING else [store.write(kept, table)]
            removed[table] = tables[table]
    added[B.NUMBERS], removed[B.NUMBERS] = B.without_entities(store, entities)
    if any(removed.values()):
        store.commit(added, removed)
    return spark.createDataFrame(report, "store string, entity_id string, removed long, kept long")


def entity_erasure(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Erases the entities that asked for it from all four stores (under ``root``, filled from
    the tables folder if there are none yet) and reports what was removed."""
    store = Store(spark, root or new_work_dir(spark, "erasure"))
    if not store.newest().tables:
        _load_stores(spark, tables_dir, store)
    return erase_entities(store, ERASED)
