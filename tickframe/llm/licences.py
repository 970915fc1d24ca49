"""Licence notices in documents, found by a positional index of rare words.

A licence is known by a template: the words of its usual notice, with the key
phrase that a document must hold at the right place. The index posts, for each
template, its words of the highest inverse document frequency over the whole
corpus, with their positions. Each document looks up the posted words that it
holds; postings that agree on where the template would begin support each
other, and the key phrase is then compared word by word.

Everything runs in built-in expressions on one row per document. Frequencies are
counted over all documents; only the templates' own words, a fixed list, reach
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table

#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that the index posts for each template.
POSTED = 4
#: Share of the posted words' weight that must stand at their places.
ALIGNED = 0.5


@dataclass(frozen=True)
class Template:
    label: str
    notice: str
    #: Part of the notice that decides.
    key: str


#: Phrases that name a licence by themselves.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]

#: Usual notices of public licences, lower-case and without punctuation.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge to any person obtaining a copy"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "www apache org licenses license 2 0"),
    Template("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc0", "cc0 1 0 universal", "cc0 1 0"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike 4 0"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial 4 0"),
    Template("proprietary", "all rights reserved", "all rights reserved"),
]


def words_of(text: Column) -> Column:
    """Words of a text in order, with A-Z in lower case; none if it is null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), SEPARATORS), "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def inverse_frequencies(texts: DataFrame, text_col: str, templates: list[Template]) -> dict[str, float]:
    """Inverse document frequency of every template word over all texts."""
    known = sorted({w for t in templates for w in t.notice.split()})
    held = texts.select(F.array_intersect(words_of(F.col(f"`{text_col}`")), F.array(*map(F.lit, known))).alias("held"))
    counts = held.select(F.explode("held").alias("word")).groupBy("word").count()
    found = dict(counts.collect())
    return {w: math.log(1 + (1 + sum(found.values())) / (1 + found.get(w, 0))) for w in known}


def _literal_words(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def scan_licences(docs: DataFrame, templates: list[Template], text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``licences`` of (total words, and the matches: the
    template's number, the place of its key phrase, and the aligned share).

    A null or empty text has no words and no matches. Places count words from 0.
    Every occurrence is found, in texts of any length, since the rarest word of
    a template is always posted. Rows are judged by themselves, so repeated
    rows get equal results.
    """
    weight = inverse_frequencies(docs, text_col, templates)
    postings: dict[str, list[Column]] = {}
    keys = []
    for n, t in enumerate(templates):
        words, key = t.notice.split(), t.key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rare = sorted(range(len(words)), key=lambda i: (-weight[words[i]], words[i], i))[:POSTED]
        total = sum(weight[words[i]] for i in rare)
        for i in rare:
            post = F.struct(F.lit(n).alias("template"), F.lit(i).alias("place"), F.lit(weight[words[i]] / total).alias("share"))
            postings.setdefault(words[i], []).append(post)
        keys.append(F.struct(F.lit(at).alias("at"), F.lit(len(key)).alias("length"), _literal_words(key).alias("words")))
    index = F.create_map(*[c for w, posts in postings.items() for c in (F.lit(w), F.array(*posts))])
    keys = F.array(*keys)

    def looked_up(words: Column) -> Column:
        """Each posting of each word, as the template's number and start."""
        places = F.array_compact(
            F.transform(words, lambda w, i: F.when(w.isin(*postings), F.struct(w.alias("word"), i.alias("at"))))
        )
        votes = lambda h: F.transform(
            F.element_at(index, h["word"]),
            lambda p: F.struct(p["template"].alias("template"), (h["at"] - p["place"]).alias("start"), p["place"].alias("place"), p["share"].alias("share")),
        )
        return F.array_sort(F.flatten(F.transform(places, votes)))

    def supported(votes: Column) -> Column:
        """One row for each (template, start), with the share of its votes."""

        def same(vote: Column, i: Column) -> Column:
            other = F.get(votes, i)
            return (other["template"] == vote["template"]) & (other["start"] == vote["start"])

        def total(vote: Column, i: Column) -> Column:
            more = [F.when(same(vote, i + k), F.get(votes, i + k)["share"]).otherwise(0.0) for k in range(1, POSTED)]
            return sum(more, vote["share"])

        return F.array_compact(
            F.transform(
                votes,
                lambda vote, i: F.when(
                    (i == 0) | ~F.coalesce(same(vote, i - 1), F.lit(False)),
                    F.struct(vote["template"].alias("template"), vote["start"].alias("start"), total(vote, i).alias("share")),
                ),
            )
        )

    def verified(words: Column, found: Column) -> Column:
        """Those whose key phrase stands at its place."""

        def holds(match: Column) -> Column:
            key = F.get(keys, match["template"])
            at = match["start"] + key["at"]
            return F.when(at < 0, False).otherwise(F.slice(words, at + 1, key["length"]) == key["words"])

        kept = F.filter(found, lambda m: (m["share"] >= ALIGNED) & holds(m))
        return F.transform(
            kept,
            lambda m: F.struct(
                m["template"].alias("template"),
                (m["start"] + F.get(keys, m["template"])["at"]).alias("at"),
                F.least(m["share"], F.lit(1.0)).alias("share"),
            ),
        )

    scan = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        verified(words, _let(looked_up(words), supported)).alias("matches"),
    )
    return docs.withColumn("licences", _let(words_of(F.col(f"`{text_col}`")), scan))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents.

    The base columns tell the places of the short phrases; ``labels`` adds the
    licences whose notices the document holds. ``score`` is the greatest aligned
    share of any match, 0 without one.
    """
    templates = PHRASES + NOTICES
    docs = scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"), templates)
    labels = _literal_words([t.label for t in templates])
    matches = F.col("licences.matches")
    base = F.filter(matches, lambda m: m["template"] < len(PHRASES))
    places = F.transform(base, lambda m: m["at"].cast("long"))
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: F.get(labels, m["template"])))), ",")
    return docs.select(
        "doc_id",
        F.col("licences.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(matches).alias("labels"),
        F.coalesce(F.array_max(F.transform(matches, lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
