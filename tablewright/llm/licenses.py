"""Paragraphs of documents that place text under a known licence.

A logistic regression over the wording of the notices below names the licence family of every
paragraph, or says that it is none. It learns from the notices, in altered wordings, and from
all lines of the corpus that are none, half of which set how sure it must be. Lines with the
same of these words and word pairs are one case with a weight, so that training stays small. A
prediction counts once the paragraph shares enough wording with a notice of that family.
Paragraphs are the lines of a text and, as notices are often wrapped, neighbouring lines
taken together.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import materialize
from tablewright.sources.tables import read_table

#: Typical notices by licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is distributed under the terms of the Apache License 2.0.",
    ],
    "BSD": [
        "This software is released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC BY-SA": [
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0 for noncommercial use only.",
    ],
    "CC0": [
        "This work has been dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GPL v2 or later.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "Licensed under the LGPL v2.1 or later.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "This project is licensed under the terms of the MIT license.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
}
#: Sentences that share words with notices and grant nothing.
OTHER = [
    "All rights reserved.",
    "Copyright 2024 by the authors. All rights reserved.",
    "You need a driving license to rent a car.",
    "The license was revoked by the court last year.",
    "Released under pressure from the public, the report names no source.",
    "The general public is free to use the library.",
    "The software is free of charge for students.",
    "Version 2.0 of the program was released in May.",
]
NONE = "none"

#: Training cases that all ordinary lines together weigh as much as.
ORDINARY_WEIGHT = 2000.0
#: Share of a notice's neighbouring word pairs that must occur in the paragraph.
SHARED_PAIRS = 0.5
#: Share of ordinary paragraphs that may pass the classifier's limit.
FALSE_SHARE = 0.001
#: Neighbouring lines read as one paragraph, besides pairs: how many, and how far apart these
#: windows start.
WIDE = (6, 3)
#: Longer lines are no part of the wider windows: they hold more characters than any notice
#: above, so they aren't what wrapping a notice leaves.
WRAPPED_CHARS = 240
#: Of longer lines, pairs take the end of the first and the start of the second. A notice that
#: reaches farther into one of them has most of its wording there and is found in that line.
END_CHARS = 128


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """One row per line of text, with its ``number`` in the text."""
    return docs.select("*", F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), r"[\r\n]+")).alias("number", "paragraph"))


def _with_windows(docs: DataFrame, text: str) -> DataFrame:
    """One row per line of text and per window of neighbouring lines, with the ``number`` of
    the first line and how many ``lines`` it spans."""
    split = docs.select("*", F.split(F.coalesce(F.col(text), F.lit("")), r"[\r\n]+").alias("all"))
    short = F.transform("all", lambda x: F.when(F.length(x) <= WRAPPED_CHARS, x).otherwise(""))

    def passage(number: Column, lines: int, paragraph: Column) -> Column:
        return F.struct(number.cast("int").alias("number"), F.lit(lines).alias("lines"), paragraph.alias("paragraph"))

    def windows(size: int, step: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("all") - size + step - 1, F.lit(0)), F.lit(step))
        joined = F.transform(starts, lambda i: passage(i, size, F.array_join(F.filter(F.slice("short", i + 1, size), lambda x: F.trim(x) != ""), "\n")))
        return F.filter(joined, lambda x: F.contains(x["paragraph"], F.lit("\n")))

    def pair(i: Column) -> Column:
        one, two = F.get("all", i), F.get("all", i + 1)
        end = F.when(F.length(one) <= WRAPPED_CHARS, one).otherwise(F.right(one, F.lit(END_CHARS)))
        start = F.when(F.length(two) <= WRAPPED_CHARS, two).otherwise(F.left(two, F.lit(END_CHARS)))
        return passage(i, 2, F.concat_ws("\n", end, start))

    pairs = F.when(F.size("all") > 1, F.transform(F.sequence(F.lit(0), F.size("all") - 2), pair)).otherwise(F.array())
    found = F.concat(F.transform("all", lambda x, i: passage(i, 1, x)), pairs, windows(*WIDE))
    return split.withColumn("short", short).select(*docs.columns, F.inline(found))


def _with_words(lines: DataFrame, least_pairs: int = 0) -> DataFrame:
    """Lines that hold a word, with the notices' ``words`` and neighbouring ``pairs`` of words in
    them, each once and in order. Lines with fewer than ``least_pairs`` pairs are left out."""
    words = F.array_remove(F.split(F.lower("paragraph"), r"[^\p{L}\p{N}]+"), "")
    # Later filters are not moved below an explode, where each would split the line again.
    found = lines.select("*", F.explode(F.array(words)).alias("words")).filter(F.size("words") > 0)
    known, known_pairs = _wording()

    def among(column: str, terms: list[str]) -> Column:
        return F.array_sort(F.array_distinct(F.filter(column, lambda x: x.isin(terms))))

    if least_pairs:
        found = found.filter(F.size(F.filter("words", lambda x: x.isin(known))) > least_pairs)
    found = NGram(n=2, inputCol="words", outputCol="all_pairs").transform(found)
    found = found.select("*", F.explode(F.array(among("all_pairs", known_pairs))).alias("pairs")).filter(F.size("pairs") >= least_pairs)
    return found.drop("all_pairs").withColumn("words", among("words", known))


def paragraphs(docs: DataFrame, text: str) -> DataFrame:
    """One row per line or window of lines with enough wording for a notice, with its ``number``
    in the text."""
    least = min(ceil(SHARED_PAIRS * len(_word_pairs(text))) for texts in NOTICES.values() for text in texts)
    return _with_words(_with_windows(docs, text), least)


def _best_places(found: DataFrame) -> DataFrame:
    """Of the paragraphs of a ``row`` that name one family and share lines, the best: single
    lines first, then by the wording shared with a notice."""
    order = F.struct((F.col("lines") > 1).alias("window"), (-F.col("shared")).alias("apart"), "lines", "number", "doc_id", "family", "probability", "shared", "paragraph")
    hits = found.groupBy("row").agg(F.array_sort(F.collect_list(order)).alias("hits"))

    def same(a: Column, b: Column) -> Column:
        return (a["family"] == b["family"]) & (a["number"] < b["number"] + b["lines"]) & (b["number"] < a["number"] + a["lines"])

    best = F.aggregate(
        "hits", F.slice("hits", 1, 0), lambda kept, x: F.when(F.exists(kept, lambda k: same(k, x)), kept).otherwise(F.concat(kept, F.array(x)))
    )
    return hits.select(F.inline(best))


def _templates(families: Iterable[str]) -> Column:
    """The distinct word pairs of each notice of the families, as an array of arrays."""
    return F.array(*[F.array(*map(F.lit, _word_pairs(text))) for family in families for text in NOTICES[family]])


def _words(text: str) -> list[str]:
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


def _word_pairs(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _wording() -> tuple[list[str], list[str]]:
    """The words and the word pairs of all notices and of the sentences beside them."""
    texts = [text for texts in [*NOTICES.values(), OTHER] for text in texts]
    return sorted({w for text in texts for w in _words(text)}), sorted({p for text in texts for p in _word_pairs(text)})


def _shared(templates: Column) -> Column:
    """Largest share of a notice's word pairs that occurs among ``pairs``, over the notices."""
    return F.array_max(F.transform(templates, lambda t: F.size(F.array_intersect("pairs", t)) / F.size(t)))


def _training_rows(spark: SparkSession) -> DataFrame:
    """``(family, words, pairs)``: the notices whole, with words left out, and among other words."""
    rows = []
    for family, texts in {**NOTICES, NONE: OTHER}.items():
        for words in map(str.split, texts):
            thinned = [[w for i, w in enumerate(words) if (i + k) % 7] for k in range(7)]
            around = [["Note:", *words], ["The text of this page:", *words], [*words, "See the file for details."]]
            rows += [(family, " ".join(x)) for x in [words, *thinned, *around]]
    return _with_words(spark.createDataFrame(rows, "family string, paragraph string")).select("family", "words", "pairs")


def train_license_model(docs: DataFrame, text: str = "text") -> tuple[PipelineModel, list[str], float]:
    """The fitted classifier, its family names by class, and the probability of being any
    licence that a paragraph must exceed."""
    spark = docs.sparkSession
    lines = _with_words(_lines(docs.select(F.col(f"`{text}`").alias("text")), "text").select("paragraph"))
    cases = lines.groupBy("words", "pairs").agg(F.count(F.lit(1)).alias("n"))
    ordinary = materialize(
        cases.filter((F.size("pairs") == 0) | (_shared(_templates(NOTICES)) < SHARED_PAIRS / 2))
        .select("words", "pairs", "n", (F.xxhash64("words", "pairs") % 2 == 0).alias("fitted"))
    )
    total = ordinary.filter("fitted").agg(F.sum("n")).first()[0] or 1
    names = [NONE, *NOTICES]
    label = F.array_position(F.lit(names), F.col("family")).cast("double") - 1
    rows = _training_rows(spark).select(label.alias("label"), F.lit(1.0).alias("weight"), "words", "pairs").unionByName(
        ordinary.filter("fitted").select(F.lit(0.0).alias("label"), (F.col("n") * min(1.0, ORDINARY_WEIGHT / total)).alias("weight"), "words", "pairs")
    )
    words, pairs = _wording()
    terms = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    counts = CountVectorizerModel.from_vocabulary(words + pairs, inputCol="terms", outputCol="features", binary=True)
    regression = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, standardization=False, weightCol="weight")
    model = Pipeline(stages=[terms, counts, regression]).fit(rows)
    # Rounded, so that however many lines there are, few values are ranked.
    sure = F.round(1 - vector_to_array("probability")[0], 4)
    rest = model.transform(ordinary.filter("not fitted")).groupBy(sure.alias("sure")).agg(F.sum("n").alias("n"))
    limit = rest.agg(F.percentile("sure", F.lit(1 - FALSE_SHARE), F.col("n"))).first()[0]
    return model, names, max(limit or 0.0, 0.5)


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, number, family, probability, shared, paragraph)``: every paragraph of
    ``docs`` that holds a licence notice, on one line or wrapped over several.

    ``number`` counts the lines of the text from 0 (the first one of several) and ``shared`` is the share of the
    closest notice's word pairs found in the paragraph. Null and empty texts have no
    paragraphs; repeated rows are reported as often as they occur. Of overlapping paragraphs of
    one family the closest to a notice is reported, then the shortest and first. Other columns
    of ``docs`` are not read.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    model, names, limit = train_license_model(source)
    chance = vector_to_array("probability")
    templates = F.create_map(*[x for family in NOTICES for x in (F.lit(family), _templates([family]))])
    found = (
        model.transform(paragraphs(source.withColumn("row", F.monotonically_increasing_id()), "text").select("row", "doc_id", "number", "lines", "paragraph", "words", "pairs"))
        .select("row", "doc_id", "number", "lines", "paragraph", "pairs", chance.alias("chance"))
        .filter(1 - F.col("chance")[0] > limit)
        .withColumn("probability", F.array_max(F.slice("chance", 2, len(names) - 1)))
        .withColumn("family", F.get(F.lit(names), F.array_position("chance", F.col("probability")).cast("int") - 1))
        .withColumn("shared", _shared(F.element_at(templates, F.col("family"))))
        .filter(F.col("shared") >= SHARED_PAIRS)
    )
    return _best_places(found).select("doc_id", "number", "family", "probability", "shared", "paragraph")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, base_dir, "documents"))
