"""License scan: text blocks that contain most of a known notice, and exact phrases.

The notices are joined to the text blocks of all documents by set similarity. Blocks are lines, and
the words around every line break, as notices are often wrapped. Words are ordered by how many
documents hold them, rarest first. A block that holds at least ``threshold`` of a notice's
words must hold one of the notice's few rarest, so only those join (prefix filter); a block with too
few of the words drops out (length filter), and so does one in which too few words follow the shared
one in the order (positional filter). What remains is counted exactly, and must name the license:
notices of different licenses share most of their words.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.llm import tables

# Notices by label, with the words that name the license and must stand together in a block.
# Every notice is one sentence, on one line or wrapped over several.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "released under the apache license", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    ("bsd", "released under the bsd license", "bsd license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "attribution 4"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "by nc 4"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "by sa 4"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike 4"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
]
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
THRESHOLD = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def raw_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, in their own case."""
    return F.regexp_extract_all(text, F.lit(f"[^{GAP}]+"), F.lit(0))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def any_of(phrases) -> str:
    """Pattern that finds one of the phrases in a raw text, whatever stands between its words."""
    choices = "|".join(phrase.replace(" ", f"[{GAP}]+") for phrase in phrases)
    return f"(?i)(?<![^{GAP}])(?:{choices})(?![^{GAP}])"


def phrase_places(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per document its number of words and where it holds the phrases, word for word.

    ``n_base`` counts all places; ``first_word`` and ``last_word`` are the word positions at which
    the first and last begin, null without one; ``base_labels`` has the distinct sorted labels.
    The words, joined by one space, are cut just before every phrase, so positions are word counts.
    """
    here = r"(?<= )(?=(?:" + "|".join(phrases) + ") )"
    spaced = F.concat(F.lit(" "), lower_ascii(F.array_join("words", " ")), F.lit(" "))
    length = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    found = F.filter(
        F.array(*(F.when(F.contains("spaced", F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in phrases.items())),
        lambda label: label.isNotNull(),
    )
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", raw_words(F.col("text")).alias("words"), F.col("text").rlike(any_of(phrases)).alias("hit"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("hit"), spaced).alias("spaced"))
        .select("doc_id", "n_words", "spaced", F.split("spaced", here, -1).alias("parts"))
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.array_size("parts") - 1, F.lit(0)).cast("long").alias("n_base"),
            (length(F.get("parts", F.lit(0))) - 1).cast("long").alias("first_word"),
            (F.col("n_words") - length(F.element_at("parts", -1))).cast("long").alias("last_word"),
            F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<string>")).alias("base_labels"),
        )
    )


def rarest_first(documents: DataFrame, notices: list[tuple[str, str, str]]) -> list[str]:
    """The words of the notices by how many documents hold them, counted over all documents."""
    known = sorted({word for _, notice, _ in notices for word in notice.split()})
    # One row per word of the notices, whatever the corpus.
    counts = dict(documents.select(F.explode(held_words(F.col("text"), known)).alias("word")).groupBy("word").count().collect())
    return sorted(known, key=lambda word: (counts.get(word, 0), word))


def notice_index(notices: list[tuple[str, str, str]], order: list[str], threshold: float) -> list[tuple]:
    """``notice, label, name, notice_words, needed, place, word`` per notice and word of its prefix."""
    rows = []
    for number, (label, notice, name) in enumerate(notices):
        words = [word for word in order if word in notice.split()]
        needed = ceil(len(words) * threshold - 1e-9)
        rows += [(number, label, name, words, needed, place, words[place]) for place in range(len(words) - needed + 1)]
    return rows


def held_words(text: Column, words: list[str]) -> Column:
    """Those of ``words`` that a text holds, in their order there; ASCII letters of any case are equal."""
    return F.array_intersect(F.array(*map(F.lit, words)), F.split(lower_ascii(text), f"[{GAP}]+"))


def text_blocks(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, line, block``: every line with words, and the words around the break that ends it.

    Those are up to ``width - 1`` on either side, over as many lines as they take, so every run of
    ``width`` words is in a block of the line it begins in.
    """
    first_words = lambda text: F.regexp_extract(text, f"^(?:[{GAP}]*+[^{GAP}]++){{0,{width - 1}}}", 0)
    numbered = F.transform(F.split("text", "\n", -1), lambda text, i: F.struct(i.alias("line"), text.alias("text")))
    following = lambda i: first_words(F.array_join(F.slice("heads", i + 2, width - 1), " "))
    around = lambda text, i: F.concat_ws(" ", F.reverse(first_words(F.reverse(text))), following(i))
    return (
        documents.select("doc_id", F.filter(numbered, lambda own: own.text.rlike(f"[^{GAP}]")).alias("lines"))
        .select("doc_id", "lines", F.transform("lines", lambda own: first_words(own.text)).alias("heads"))
        .select("doc_id", F.explode(F.transform("lines", lambda own, i: F.struct(own.line.alias("line"), F.array(own.text, around(own.text, i)).alias("blocks")))).alias("own"))
        .select("doc_id", "own.line", F.explode("own.blocks").alias("block"))
    )


def similar_blocks(documents: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """Every pair of a document's text block and a notice that it names and of whose words it holds
    at least ``threshold``.

    Returns ``doc_id, line, label, notice, containment``, with the line the block begins in. Null
    texts have no blocks; rows of one ``doc_id`` count as one document.
    """
    order = rarest_first(documents, notices)
    rows = notice_index(notices, order, threshold)
    index = documents.sparkSession.createDataFrame(
        rows, "notice int, label string, name string, notice_words array<string>, needed int, place int, word string"
    )
    prefixes = sorted({row[-1] for row in rows})
    rare = any_of(prefixes)
    names = sorted({name for *_, name in notices})
    named = F.filter(F.array(*(F.when(F.col("block").rlike(any_of([name])), F.lit(name)) for name in names)), lambda name: name.isNotNull())
    blocks = (
        text_blocks(documents.where(F.col("text").rlike(rare)), max(len(notice.split()) for _, notice, _ in notices))
        .where(F.col("block").rlike(rare))
        .where(F.col("block").rlike(any_of(names)))
        .select("doc_id", "line", named.alias("named"), held_words(F.col("block"), order).alias("known"))
        .where(F.size("known") >= min(row[4] for row in rows))
    )
    follow = lambda words, place: F.size(words) - place
    return (
        blocks.select("*", F.posexplode("known").alias("at", "word"))
        .where(F.col("word").isin(prefixes))
        .join(F.broadcast(index), "word")
        .where(F.size("known") >= F.col("needed"))
        .where(F.least(follow("notice_words", F.col("place")), follow("known", F.col("at"))) >= F.col("needed"))
        .withColumn("shared", F.size(F.array_intersect("notice_words", "known")))
        .where((F.col("shared") >= F.col("needed")) & F.array_contains("named", F.col("name")))
        .groupBy("doc_id", "line", "notice", "label")
        .agg(F.max(F.col("shared") / F.size("notice_words")).alias("containment"))
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document in the folder ``root``.

    ``score`` is the largest share of a notice's words that one text block holds, 0 without a notice.
    """
    documents = tables.read(spark, root, "documents", "doc_id", "text")
    notices = (
        similar_blocks(documents)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("more"), F.max("containment").alias("score"))
    )
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    return (
        phrase_places(documents)
        .join(notices, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            F.array_join("base_labels", ",").alias("base_labels"),
            F.array_join(labels, ",").alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
