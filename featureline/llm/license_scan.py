"""License notices in documents: phrases, and a set-similarity join with notice templates.

Two searches run on built-in SQL functions alone. Phrases are found at every
place where their words stand consecutively. Templates are short license notices,
which may be wrapped: a document carries one where at least ``CONTAINMENT`` of the
template's distinct words stand close together, on one line or several. Documents are
cut into overlapping runs of words, so that each notice lies in one of them as a whole.
The join finds all runs (or lines) that hold a template without comparing each one
with each template:

* words are ordered from the rarest in the whole corpus;
* of a template with n words, k of them needed, one of its n - k + 1 rarest words
  must be in the line (prefix filter), and likewise among the line's own rarest;
* a line needs k template words (length filter), and enough of them must be left
  behind the shared word in both lists (positional filter);
* what passes is checked on all words.

In a run that holds a template, the shortest spans with enough of its words are notices.
"""

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]
CONTAINMENT = 0.9

# A notice spans at most this many times the words of its template, and a few more.
SPREAD = 2
MORE_WORDS = 4

# A run has the beginnings of notices in this many times the longest span.
RUN_SPANS = 8

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order: ASCII letters (small) and digits, and any
    other character beyond ASCII. ``lower`` also changes letters beyond ASCII,
    but never where a word begins or ends."""
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")


def _words(text: str) -> list[str]:
    return [w for w in re.split(NOT_WORD, text.lower()) if w]


def _telling(label: str, words: list[str], needed: int, sets: list[tuple[str, list[str]]]) -> list[str]:
    """The words without which a template might be taken for one of another license."""
    others = [set(ws) for other, ws in sets if other != label and len(set(words) & set(ws)) >= needed]
    return sorted({w for ws in others for w in set(words) - ws})


def _places(words: str, phrases: dict[str, str]) -> Column:
    """(start, label) of every place where a phrase stands in the array column ``words``."""
    # A first word decides early, so most places cost one comparison.
    tests = []
    for phrase, label in phrases.items():
        each = " AND ".join(f"get({words}, i + {k}) = '{w}'" if k else f"w = '{w}'" for k, w in enumerate(_words(phrase)))
        tests.append(f"WHEN {each} THEN '{label}'")
    found = f"transform({words}, (w, i) -> struct(i AS start, CASE {' '.join(tests)} END AS label))"
    return F.expr(f"filter({found}, p -> p.label IS NOT NULL)")


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Adds ``n_words`` and ``places``: (start, label) of every phrase of each text."""
    last_words = sorted({_words(p)[-1] for p in phrases})
    may_have = F.lit(False)
    for w in last_words:
        may_have |= F.array_contains("words", w)
    none = F.expr("CAST(array() AS array<struct<start:int,label:string>>)")
    return (docs.withColumn("words", words_of("text"))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("places", F.when(may_have, _places("words", phrases)).otherwise(none))
            .drop("words"))


def lines(docs: DataFrame) -> DataFrame:
    """The words of each line of ``docs`` (``doc_key``, ``text``)."""
    return (docs.select("doc_key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
            .select("doc_key", "line", words_of("content").alias("words")))


def word_runs(span: int) -> Callable[[DataFrame], DataFrame]:
    """Cuts texts into runs of words, whatever their lines. Each run has ``span`` words
    before the part where its own notices begin, and two spans behind it: one for the
    notice, and one for a longer notice around it."""
    def cut(docs: DataFrame) -> DataFrame:
        step = RUN_SPANS * span
        runs = F.expr(f"transform(sequence(0, greatest(size(words) - 1, 0) div {step}), "
                      f"k -> slice(words, greatest(int(k) * {step} - {span}, 0) + 1, {step + 2 * span} + if(k = 0, 0, {span})))")
        return (docs.select("doc_key", words_of("text").alias("words"))
                .select("doc_key", F.posexplode(runs).alias("line", "words")))
    return cut


def template_matches(docs: DataFrame, templates: list[tuple[str, str]], containment: float = CONTAINMENT,
                     blocks: Callable[[DataFrame], DataFrame] = lines) -> DataFrame:
    """Every line of ``docs`` (``doc_key``, ``text``), or other block that ``blocks``
    makes, that holds the share ``containment`` of a template's words: ``doc_key``,
    ``line`` (from 0), ``label``, how many words are ``shared`` and the share
    ``contained`` (of the best template of that label), the block's ``words`` and the
    ``held`` templates, each with the number of words ``needed`` and the ``telling`` ones."""
    spark = docs.sparkSession
    sets = [(label, sorted(set(_words(text)))) for label, text in templates]
    vocabulary = sorted({w for _, ws in sets for w in ws})
    if not vocabulary:
        return docs.select("doc_key", F.lit(0).alias("line"), F.lit("").alias("label"),
                           F.lit(0).alias("shared"), F.lit(0.0).alias("contained"), words_of("text").alias("words"),
                           F.expr("array(struct(0 AS needed, array('') AS template, array('') AS telling))").alias("held")).limit(0)
    known = F.array(*map(F.lit, vocabulary))
    # One row for each word of the templates at most.
    counts = dict(docs.select(F.explode(F.array_intersect(known, words_of("text"))).alias("w")).groupBy("w").count().collect())
    by_rarity = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: k for k, w in enumerate(by_rarity)}

    prefixes, least = [], min(math.ceil(containment * len(ws) - 1e-9) for _, ws in sets if ws)
    for label, ws in sets:
        ordered = sorted(ws, key=rank.get)
        needed = math.ceil(containment * len(ws) - 1e-9)
        telling = _telling(label, ws, needed, sets)
        prefixes += [(w, k, needed, label, ordered, telling) for k, w in enumerate(ordered[:len(ws) - needed + 1])] if ws else []
    index = spark.createDataFrame(prefixes, "word string, place int, needed int, label string, template array<string>, telling array<string>")

    ordered = F.array(*map(F.lit, by_rarity))
    owned = (blocks(docs).select("doc_key", "line", "words", F.array_intersect(ordered, "words").alias("own"))
             .where(F.size("own") >= least))
    posted = owned.select("*", F.posexplode(F.expr(f"slice(own, 1, size(own) - {least - 1})")).alias("own_place", "word"))
    # The index has a few rows for each template, whatever the size of the corpus.
    return (posted.join(F.broadcast(index), "word")
            .where("size(own) >= needed AND least(size(own) - own_place, size(template) - place) + least(own_place, place) >= needed")
            .withColumn("shared", F.size(F.array_intersect("template", "own")))
            .where("shared >= needed")
            .groupBy("doc_key", "line", "label")
            .agg(F.max("shared").alias("shared"), F.max(F.expr("shared / size(template)")).alias("contained"),
                 F.first("words").alias("words"), F.collect_set(F.struct("needed", "template", "telling")).alias("held")))


def notices(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """The notices of each run of ``docs`` (``doc_key``, ``text``) that has any:
    ``doc_key``, ``begun`` (those that begin in the run's own part) and ``found`` (all that
    can be seen in it), arrays of ``label``, ``start`` and ``stop`` (the first
    and last word, from 1), the ``own`` words of the template in between, their share
    ``contained``, the ``template`` and how many words of it may be ``missing``."""
    span = SPREAD * max((len(_words(text)) for _, text in templates), default=1) + MORE_WORDS
    step = RUN_SPANS * span
    # For each template word as the last one, how far back each of the words stands.
    tails = f"""transform(filter(sequence(1, size(words)), j -> array_contains(template, words[j - 1])),
                          j -> struct(j AS stop, reverse(slice(words, greatest(j - {span - 1}, 1), least(j, {span}))) AS tail))"""
    spans = """filter(transform(tails, x -> struct(x.stop - int(get(array_sort(filter(
                   transform(template, w -> array_position(x.tail, w)), d -> d > 0)), needed - 1)) + 1 AS start, x.stop AS stop)),
                   x -> x.start IS NOT NULL)"""
    # A later start means that no shorter span lies inside.
    shortest = "filter(spans, (x, i) -> i = 0 OR spans[greatest(i - 1, 0)].start < x.start)"
    held = (template_matches(docs, templates, blocks=word_runs(span))
            .select("doc_key", "line", "label", "words", F.inline("held"))
            .withColumn("tails", F.expr(tails)).withColumn("spans", F.expr(spans))
            .select("doc_key", "line", "label", "words", "needed", "template", "telling", F.inline(F.expr(shortest)))
            .where(f"stop - start < {SPREAD} * size(template) + {MORE_WORDS}")
            .withColumn("own", F.expr("array_intersect(template, slice(words, start, stop - start + 1))"))
            .where(F.size(F.array_except("telling", "own")) == 0))
    return (held.groupBy("doc_key", "line")
            .agg(F.collect_list(F.expr("""struct(label, start, stop, own, size(own) / size(template) AS contained,
                                                 template, size(template) - needed AS missing)""")).alias("found"))
            .withColumn("lead", F.expr(f"if(line = 0, 0, {span})"))
            .select("doc_key", "found", F.expr(f"filter(found, x -> x.start > lead AND x.start <= lead + {step})").alias("begun")))


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License labels of every row of ``docs`` (``doc_id``, ``text``).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell about phrases
    (null or empty where there are none), ``labels`` has those of templates too, and
    ``score`` is 1 where a phrase stands, else the largest share of a template that a
    notice holds, or 0. A null text has no words. Equal rows get equal results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = texts.withColumn("doc_key", F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("text")))
    # A notice may hold all words of a shorter one of another license, which then isn't
    # a notice of its own. Where the longer one may miss words, it may also reach further.
    named = notices(keyed, templates).select("doc_key", F.explode(F.expr("""filter(begun, x -> NOT exists(found, y ->
        y.label != x.label AND size(y.own) > size(x.own) AND y.start - y.missing <= x.start AND x.stop <= y.stop + y.missing
        AND size(array_except(x.own, y.template)) = 0))""")).alias("m"))
    found = named.groupBy("doc_key").agg(F.collect_set("m.label").alias("more"), F.max("m.contained").alias("contained"))
    base = phrase_places(keyed, phrases).select(
        "doc_id", "doc_key", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"), F.array_max("places.start").cast("long").alias("last_word"),
        F.array_sort(F.array_distinct("places.label")).alias("base"))
    return base.join(found, "doc_key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", F.expr("CAST(array() AS array<string>)")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document of a tables folder."""
    return license_scan(read_table(spark, tables_dir, "documents"))
