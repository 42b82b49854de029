"""License scan: phrases that name a license, and text blocks that hold a license notice.

Phrases are counted where their words stand next to each other.  Notices are found by an exact
set-similarity join between blocks of the texts and a few notice templates: a block matches when it
holds at least ``CONTAINMENT`` of a template's distinct words.  Every line is a block, and a short
line also forms one with the lines after it, since notices are often wrapped.  Tokens are ordered by
how rare they are in the corpus, so any matching block must share one of the template's few rarest
tokens (prefix filter), must be long enough (length filter), and must have enough tokens left after
the first shared one (positional filter).  Only blocks that pass are compared in full.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.llm.text import lower_ascii

# A word is a run of ASCII letters, digits and non-ASCII characters (text in lower case).
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same in text of any case, and what stands between words.
_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"

# Phrases that name a license, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices by label, as they appear above files or below articles.
TEMPLATES = {
    "notice:gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "notice:apache-2.0": "Licensed under the Apache License, Version 2.0",
    "notice:mit": "Released under the MIT License",
    "notice:mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files",
    "notice:cc-by-4.0": "Licensed under CC BY 4.0",
    "notice:cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "notice:bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "notice:mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
CONTAINMENT = 0.8
# Lines of at most so many characters may be wrapped; a notice spans at most so many of them.
WRAPPED_CHARS = 120
WRAPPED_LINES = 3


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(_WORD), F.lit(0))


def _count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_ANY_CASE + "++"))


def phrase_places(documents: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Add ``n_words``, ``n_base`` (places of any phrase), ``first_word``, ``last_word`` (their
    smallest and largest start) and ``base_labels`` (array) to ``doc_id``.

    No phrase may start inside another one's place; a NULL text counts as empty.
    """
    spelled = [_GAP.join(p.split()) for p in phrases]
    pattern = f"(?i)(?<!{_ANY_CASE})(?:{'|'.join(spelled)})(?!{_ANY_CASE})"
    text = F.coalesce("text", F.lit(""))
    hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    parts = documents.select(
        "doc_id",
        _count(text).cast("long").alias("n_words"),
        F.when(text.rlike(pattern), F.struct(hits.alias("hits"), F.split("text", pattern, -1).alias("gaps"))).alias("p"),
    )
    hit = F.transform("p.hits", lambda h: F.array_join(_words(h), " "))
    label = F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])
    return parts.withColumn("hits", hit).select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("p.hits"), F.lit(0)).cast("long").alias("n_base"),
        _count(F.element_at("p.gaps", 1)).cast("long").alias("first_word"),
        (F.col("n_words") - _count(F.element_at("p.gaps", -1)) - F.size(F.split(F.element_at("hits", -1), " ")))
        .cast("long")
        .alias("last_word"),
        F.coalesce(F.transform(F.array_distinct("hits"), lambda h: label[h]), F.array().cast("array<string>")).alias(
            "base_labels"
        ),
    )


def token_order(documents: DataFrame, tokens: list[str]) -> list[str]:
    """``tokens`` from rarest to most common by the number of documents holding them."""
    known = F.array(*[F.lit(t) for t in tokens])
    found = documents.select(F.explode(F.array_intersect(known, _words(F.col("text")))).alias("token"))
    counts = {row["token"]: row["count"] for row in found.groupBy("token").count().collect()}
    return sorted(tokens, key=lambda t: (counts.get(t, 0), t))


def find_notices(documents: DataFrame, templates: dict[str, str], containment: float) -> DataFrame:
    """(doc_id, line, label, score): the first line of every block that holds at least
    ``containment`` of a template's distinct words; ``score`` is the share it holds.

    Templates that match the same block compete when one holds so much of the other that a notice
    of the one always matches the other too.  The higher score wins, then the longer template.
    """
    spark = documents.sparkSession
    template_words = {
        label: set("".join(c if c.isalnum() else " " for c in text.lower()).split()) for label, text in templates.items()
    }
    order = token_order(documents, sorted(set().union(*template_words.values())))
    ranked = F.array(*[F.lit(t) for t in order])
    # (token, label, words of the template, how many must match, how many follow the token)
    prefixes = []
    for label, words in template_words.items():
        tokens = [t for t in order if t in words]
        need = math.ceil(containment * len(tokens) - 1e-9)
        for i, token in enumerate(tokens[: len(tokens) - need + 1]):
            prefixes.append((token, label, tokens, need, len(tokens) - i - 1))
    entry = [
        F.struct(
            F.lit(token).alias("token"),
            F.lit(label).alias("label"),
            F.array(*[F.lit(t) for t in tokens]).alias("words"),
            F.lit(need).alias("need"),
            F.lit(after).alias("after"),
        )
        for token, label, tokens, need, after in prefixes
    ]
    index = spark.range(1).select(F.explode(F.array(*entry)).alias("e")).select("e.*")
    starts = F.array(*[F.lit(t) for t in sorted({p[0] for p in prefixes})])
    boundary = "|".join(sorted({p[0] for p in prefixes}))
    # A matching block holds one of these tokens, so the words of others are never split.
    telling = f"(?i)(?<!{_ANY_CASE})(?:{boundary})(?!{_ANY_CASE})"
    lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            line.alias("text"), line.rlike(telling).alias("tells"), (F.length(line) <= WRAPPED_CHARS).alias("wrapped")
        ),
    )

    def with_next(every: Column) -> Column:
        """Each line, and the block of a short line with those after it; NULL if it can't match."""

        def block(own: Column, i: Column) -> Column:
            parts = [own, *(F.get(every, i + n) for n in range(1, WRAPPED_LINES))]
            tells = reduce(lambda a, b: a | b, (F.coalesce(part["tells"], F.lit(False)) for part in parts))
            joined = F.concat_ws("\n", *(part["text"] for part in parts))
            blocks = F.array(F.when(own["tells"], own["text"]), F.when(own["wrapped"] & tells, joined))
            return F.struct(i.alias("line"), blocks.alias("blocks"))

        return F.filter(F.transform(every, block), lambda b: F.exists(b["blocks"], lambda text: text.isNotNull()))

    # As the argument of a lambda function the lines are searched once, however often it uses them.
    starting = F.get(F.transform(F.array(lines), with_next), F.lit(0))
    blocks = (
        documents.filter(F.col("text").rlike(telling))
        .select("doc_id", F.inline(starting))
        .select("doc_id", "line", F.posexplode("blocks").alias("wrap", "block"))
        .filter("block IS NOT NULL")
        # Tokens that occur in any template, rarest first; others cannot match.
        .select("doc_id", "line", "wrap", F.array_intersect(ranked, _words(F.col("block"))).alias("tokens"))
    )
    shared = blocks.filter(F.arrays_overlap("tokens", starts)).select(
        "doc_id", "line", "wrap", "tokens", F.posexplode("tokens").alias("at", "token")
    )
    size = F.size("tokens")
    survivors = shared.join(F.broadcast(index), "token").filter(
        (size >= F.col("need")) & (1 + F.least(F.col("after"), size - F.col("at") - 1) >= F.col("need"))
    )
    held = F.size(F.array_intersect("words", "tokens"))
    match = F.struct((held / F.size("words")).alias("score"), F.size("words").alias("size"), "label")
    matches = survivors.filter(held >= F.col("need")).groupBy("doc_id", "line", "wrap").agg(
        F.collect_set(match).alias("matches")
    )
    rivals = F.array(*(F.lit(f"{a}\n{b}") for a, b in competing(template_words, containment)), F.lit(""))
    beaten = lambda m, other: (other > m) & F.array_contains(rivals, F.concat(m["label"], F.lit("\n"), other["label"]))
    best = F.filter("matches", lambda m: ~F.exists("matches", lambda other: beaten(m, other)))
    return matches.select("doc_id", "line", F.inline(best)).select("doc_id", "line", "label", "score").distinct()


def competing(templates: dict[str, set[str]], containment: float) -> list[tuple[str, str]]:
    """Ordered pairs of templates of which one holds enough of the other's words to match it."""
    return [
        (a, b) for a in templates for b in templates
        if a != b and len(templates[a] & templates[b]) >= containment * min(len(templates[a]), len(templates[b]))
    ]


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License phrases and notices per document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns the columns of
    :func:`phrase_places` plus ``labels`` (array, phrases and notices) and ``score``: 1 when a
    phrase occurs, else the best containment of a notice, else 0.  Documents without any license
    keep a row with empty labels.  Rows that repeat a ``doc_id`` share their notices.
    """
    documents = documents.select("doc_id", "text")
    notices = (
        find_notices(documents, templates, containment)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("notices"), F.max("score").alias("best"))
    )
    none = F.array().cast("array<string>")
    return (
        phrase_places(documents, phrases)
        .join(notices, "doc_id", "left")
        .withColumn("labels", F.array_union("base_labels", F.coalesce("notices", none)))
        .withColumn("score", F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))))
        .drop("notices", "best")
    )
