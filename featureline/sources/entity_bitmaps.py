"""Exact distinct entities of the history, from one stored bitmap per date.

Every entity has a number, and each date of the history a bitmap of the numbers seen
on it, cut into pieces of a fixed size. Distinct entities over any set of dates are the
bits of their bitmaps' union, so a count reads a few bytes for each entity and date
instead of the rows. Bitmaps remember which folders of the history they were made
from: after a date is rewritten, only its own bitmap is made anew.
"""

import hashlib
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.schemas import ENTITY_BITMAP, ENTITY_NUMBER
from featureline.sources import history as H
from featureline.sources.commits import Folder, Store

NUMBERS, BITMAPS = "entity_numbers", "entity_bitmaps"

# Numbers are given out in this many groups of entities at once. They stay dense, as
# the groups are about equally large.
GROUPS = 1024


def _by_date(folders: list[Folder]) -> dict[str, list[Folder]]:
    found = defaultdict(list)
    for f in folders:
        found[f.path.split("/")[1]].append(f)
    return found


def _made_from(folders: list[Folder]) -> str:
    return hashlib.sha256(",".join(sorted(f.path for f in folders)).encode()).hexdigest()


def _numbered(known: DataFrame, entities: DataFrame) -> DataFrame:
    """Numbers for those of ``entities`` that have none yet, from 1 on."""
    group = F.pmod(F.xxhash64("entity_id"), F.lit(GROUPS))
    new = entities.join(known, "entity_id", "left_anti").withColumn("group", group)
    taken = known.groupBy(group.alias("group")).agg(F.max(F.floor((F.col("number") - 1) / GROUPS) + 1).alias("taken"))
    turn = F.row_number().over(Window.partitionBy("group").orderBy("entity_id")) - 1
    return (new.withColumn("turn", turn).join(F.broadcast(taken), "group", "left")
            .select("entity_id", ((F.coalesce("taken", F.lit(0)) + F.col("turn")) * GROUPS + F.col("group") + 1).cast("long").alias("number")))


def refresh(store: Store) -> list[str]:
    """Makes the bitmaps of dates that are new or were rewritten, and publishes them in one
    commit. Returns these dates' folder names. Run one refresh of a store at a time, since
    two could give out the same numbers."""
    tables = store.newest().tables
    history, bitmaps = _by_date(tables.get(H.TABLE, [])), _by_date(tables.get(BITMAPS, []))
    wanted = {date: _made_from(folders) for date, folders in history.items()}
    stale = [date for date in wanted if {f.label for f in bitmaps.get(date, [])} != {wanted[date]}]
    old = [f for date, folders in bitmaps.items() if date in stale or date not in wanted for f in folders]
    if not stale:
        if old:
            store.commit(remove={BITMAPS: old})
        return []
    rows = H.read_folders(store, [f for date in stale for f in history[date]]).groupBy("date", "entity_id").agg(F.count("*").alias("n"))
    numbers = tables.get(NUMBERS, [])
    added = store.write(_numbered(store.read(numbers, ENTITY_NUMBER), rows.select("entity_id").distinct()), NUMBERS)
    pieces = (rows.join(store.read([*numbers, added], ENTITY_NUMBER), "entity_id")
              .groupBy("date", F.bitmap_bucket_number("number").alias("piece"))
              .agg(F.sum("n").alias("records"), F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    made = [replace(f, label=wanted[f.path.split("/")[1]]) for f in store.write_by("date", pieces, BITMAPS)]
    store.commit({NUMBERS: [added], BITMAPS: made}, {BITMAPS: old})
    return stale


def pieces(store: Store) -> DataFrame:
    """The bitmaps, brought up to date: ``date``, ``piece``, ``records`` (rows of the history) and ``bits``."""
    refresh(store)
    return store.read(store.newest().tables.get(BITMAPS, []), ENTITY_BITMAP, BITMAPS)


def summary(store: Store) -> DataFrame:
    """Rows and exact distinct entities of the whole history."""
    return (pieces(store).groupBy("piece").agg(F.sum("records").alias("records"), F.bitmap_count(F.bitmap_or_agg("bits")).alias("entities"))
            .agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.coalesce(F.sum("entities"), F.lit(0)).alias("entities")))


def active(store: Store, periods: dict[str, int]) -> DataFrame:
    """For each date of the history, the exact distinct entities of the last so many days,
    that date included: one column for each of ``periods``."""
    each = pieces(store)
    days = F.explode(F.sequence(F.lit(0), F.lit(max(periods.values()) - 1)))
    # A piece counts for its own date and for those that it is still recent on.
    recent = each.select("date", "piece", "bits", days.alias("age")).withColumn("date", F.date_add("date", F.col("age")))
    union = {name: F.bitmap_count(F.bitmap_or_agg(F.when(F.col("age") < n, F.col("bits")))).alias(name) for name, n in periods.items()}
    return (recent.join(each.select("date").distinct(), "date", "left_semi").groupBy("date", "piece").agg(*union.values())
            .groupBy("date").agg(*[F.sum(name).alias(name) for name in periods]))


def without_entities(store: Store, entities: list[str]) -> tuple[list[Folder], list[Folder]]:
    """The change that forgets the numbers of erased entities: folders to add and to remove.
    Dates that held these entities are rewritten with the history, and their bitmaps after it."""
    old = store.newest().tables.get(NUMBERS, [])
    rows, gone = store.read(old, ENTITY_NUMBER), F.col("entity_id").isin(entities)
    return ([store.write(rows.where(~gone), NUMBERS)], old) if rows.where(gone).take(1) else ([], [])
