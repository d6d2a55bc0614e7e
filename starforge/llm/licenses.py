"""Licence notices in documents, found by known wordings and a trained classifier.

Notices are compared by their word pairs, also over line ends, as source files wrap them.  A
run of neighbouring lines holds a notice when it has most of the word pairs of a known wording,
among them one that names the licence family.  So a text can name several families.

A multinomial logistic regression on word pairs tells licence families and "no licence" apart.
It is trained on the notices below, whole and in parts, against lines of the corpus, with an
elastic net that leaves few weights.  A temperature fitted on held-back examples turns scores
into probabilities; a notice that more likely is none does not count.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.staging import corpus_table, staged

#: Notices as they appear in files and pages, by licence family: sentences, titles, short forms.
NOTICES = {
    "MIT": ["Released under the MIT License.",
            "Licensed under the MIT License. See the LICENSE file for details.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "MIT License", "under the MIT licence", "under MIT", "License: MIT", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                   "except in compliance with the License.",
                   "Apache License", "Apache 2.0", "Apache Licence"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation",
            "GNU General Public License", "GNU GPL", "under the GPL", "under GPL", "under the GPLv3",
            "under the GPLv2", "under GPLv3", "under GPLv2", "SPDX-License-Identifier: GPL"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 3.",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "GNU Lesser General Public License", "GNU LGPL", "under the LGPL", "under LGPL",
             "SPDX-License-Identifier: LGPL"],
    "BSD": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"],
    "MPL-2.0": ["Released under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution 3.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "CC0": ["Released under CC0 1.0 Universal.",
            "To the extent possible under law, the author has waived all copyright and related rights to this work.",
            "CC0 1.0"],
}
#: Word pairs that name a family; a notice of the family must hold one of them.
NAMES = {
    "MIT": ["mit license", "mit licence", "under mit", "license mit", "identifier mit", "hereby granted"],
    "Apache-2.0": ["apache license", "apache licence", "apache 2"],
    "GPL": ["gnu general", "gnu gpl", "the gpl", "under gpl", "the gplv3", "the gplv2", "under gplv3", "under gplv2",
            "identifier gpl"],
    "LGPL": ["gnu lesser", "gnu lgpl", "the lgpl", "under lgpl", "identifier lgpl"],
    "BSD": ["the bsd", "bsd license", "bsd 3", "bsd 2", "bsd style", "binary forms"],
    "MPL-2.0": ["mozilla public", "mpl 2"],
    "CC-BY": ["by 4", "by 3", "attribution 4", "attribution 3"],
    "CC-BY-SA": ["by sa", "attribution sharealike"],
    "CC-BY-NC": ["by nc", "attribution noncommercial"],
    "CC0": ["cc0 1", "waived all"],
}
NONE = "none"
#: Corpus paragraphs that the classifier sees as examples without a licence, about this many.
PLAIN_ROWS = 2000
#: Training examples per notice; in half of them a sixth of the word pairs is missing.
COPIES = 40
REG, ELASTIC_NET, ITERATIONS = 0.0005, 0.5, 60
#: Share of a notice's word pairs that a text must hold.
TEMPLATE_SHARE = 0.7
#: Neighbouring lines that a notice may be wrapped over.
WRAPPED_LINES = 10
_TEMPERATURES = [0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0]


def word_pairs(text: Column) -> Column:
    """Neighbouring words of a text, lower-cased, without other characters."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (from 0) and text of every line that is not blank."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
            .where(F.trim("text") != ""))


def notices(spark: SparkSession) -> DataFrame:
    """The notices as rows (family, text)."""
    rows = json.dumps([{"family": f, "text": t} for f, texts in NOTICES.items() for t in texts])
    return spark.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<family: string, text: string>>")))


def _templates(spark: SparkSession) -> list[list[str]]:
    """The word pairs of each notice."""
    return [r.pairs for r in notices(spark).select(word_pairs(F.col("text")).alias("pairs")).collect()]


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _examples(spark: SparkSession, plain: DataFrame) -> DataFrame:
    """Training rows (family, pairs, late): the notices, whole and with some pairs missing, and
    the pairs that corpus paragraphs without a notice share with them."""
    templates = _templates(spark)
    wordings = F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    holds = F.exists(wordings, lambda t: F.size(F.array_intersect("pairs", t)) >= F.size(t) * TEMPLATE_SHARE)
    plain = (plain.select(word_pairs(F.col("text")).alias("pairs"), F.xxhash64("text").alias("draw"))
             .where(~holds)
             .withColumn("pairs", F.array_intersect("pairs", _texts(sorted({p for t in templates for p in t})))))
    known = (notices(spark).withColumn("pairs", word_pairs(F.col("text")))
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))
             .withColumn("draw", F.xxhash64("text", "copy"))
             .withColumn("pairs", F.filter("pairs", lambda p: (F.pmod(F.xxhash64(p, "draw"), F.lit(6)) > 0)
                                           | (F.col("copy") <= COPIES / 2))))
    rows = known.select("family", "pairs", "draw").unionByName(
        plain.select(F.lit(NONE).alias("family"), "pairs", "draw"))
    return rows.withColumn("late", F.pmod(F.xxhash64(F.lit(1), "draw"), F.lit(4)) == 0)


@dataclass(frozen=True)
class LicenceModel:
    """Per word pair the weights of all classes, the classes' biases, and the temperature."""

    classes: list[str]
    pairs: list[dict]
    bias: list[float]
    temperature: float

    def weights(self, spark: SparkSession) -> DataFrame:
        return spark.range(1).select(F.inline(F.from_json(
            F.lit(json.dumps(self.pairs)), "array<struct<pair: string, weights: array<double>>>")))


def _sum_of(weights: str, classes: int) -> list[Column]:
    return [F.sum(F.col(weights)[i]).alias(f"s{i}") for i in range(classes)]


def _log_sum(scores: list[Column]) -> Column:
    top = F.greatest(*scores)
    return top + F.log(sum((F.exp(s - top) for s in scores[1:]), F.exp(scores[0] - top)))


def train_licence_model(spark: SparkSession, docs: DataFrame, plain_rows: int = PLAIN_ROWS) -> LicenceModel:
    """Fits the classifier with about ``plain_rows`` paragraphs of ``docs`` as counter-examples."""
    sizes = docs.agg(F.count(F.lit(1))).first()[0]
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    few = docs.where(draw < F.lit(min(1.0, plain_rows / max(1, sizes)))).select("doc_id", "text")
    lines = paragraphs(few).where(F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    examples = staged(_examples(spark, lines), "licence-examples")
    early = examples.where(~F.col("late"))
    vectors = CountVectorizer(inputCol="pairs", outputCol="features", binary=True, minDF=1.0).fit(early)
    index = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(examples)
    fitted = LogisticRegression(family="multinomial", regParam=REG, elasticNetParam=ELASTIC_NET, maxIter=ITERATIONS)
    fitted = fitted.fit(index.transform(vectors.transform(early)).select("features", "label"))
    matrix, classes = fitted.coefficientMatrix.toArray().T, list(index.labels)
    pairs = [{"pair": p, "weights": [round(float(w), 6) for w in row]}
             for p, row in zip(vectors.vocabulary, matrix, strict=True) if abs(row).max() > 1e-6]
    bias = [float(b) for b in fitted.interceptVector]
    model = LicenceModel(classes, pairs, bias, 1.0)
    return LicenceModel(classes, pairs, bias, _temperature(spark, model, examples.where("late")))


def _temperature(spark: SparkSession, model: LicenceModel, examples: DataFrame) -> float:
    """The temperature with the least log loss on examples that the fit did not see."""
    examples = examples.withColumn("row", F.monotonically_increasing_id())
    held = examples.select("row", "family", F.explode_outer("pairs").alias("pair"))
    summed = (held.join(F.broadcast(model.weights(spark)), "pair", "left").groupBy("row", "family")
              .agg(*_sum_of("weights", len(model.classes))))
    tried = summed.withColumn("t", F.explode(F.array(*[F.lit(t) for t in _TEMPERATURES])))
    scores = [(F.coalesce(f"s{i}", F.lit(0.0)) + b) / F.col("t") for i, b in enumerate(model.bias)]
    own = F.element_at(F.array(*scores), F.array_position(F.array(*map(F.lit, model.classes)), F.col("family")).cast("int"))
    best = tried.groupBy("t").agg(F.avg(_log_sum(scores) - own).alias("loss")).orderBy("loss", "t").first()
    return best.t if best else 1.0


def _lines_with_joints(text: Column) -> Column:
    """The lines of a text, each after the last word of the line before."""
    lines = F.split(text, "\n")
    last = lambda line: F.substring_index(F.rtrim(F.substring(line, -64, 64), F.lit(" \t\r*/#;|-")), " ", -1)
    return F.zip_with(lines, F.concat(F.array(F.lit("")), lines), lambda line, before: F.concat(last(before), F.lit(" "), line))


def _wordings(spark: SparkSession) -> DataFrame:
    """Rows (pair, notice, family, pairs, names): the word pairs of each notice, with how many
    it has and whether the pair names the family."""
    known = notices(spark).select("family", F.array_distinct(word_pairs(F.col("text"))).alias("all")).collect()
    rows = json.dumps([{"pair": p, "notice": i, "family": r.family, "pairs": len(r.all), "names": p in NAMES[r.family]}
                       for i, r in enumerate(known) for p in r.all])
    return spark.range(1).select(F.inline(F.from_json(
        F.lit(rows), "array<struct<pair: string, notice: int, family: string, pairs: int, names: boolean>>")))


def _held_notices(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, family, start, end, share, held): runs of lines that hold a known notice."""
    enough = F.col("count") >= F.col("pairs") * TEMPLATE_SHARE
    notice = ["doc_id", "notice", "family", "pairs"]
    lines = docs.select("doc_id", F.posexplode(_lines_with_joints(F.col("text"))).alias("line", "text"))
    pairs = lines.select("doc_id", "line", F.explode(F.array_distinct(word_pairs(F.col("text")))).alias("pair"))
    whole = (pairs.join(F.broadcast(_wordings(docs.sparkSession)), "pair").groupBy(*notice)
             .agg(F.collect_set(F.struct("line", "pair", "names")).alias("hits"))
             .withColumn("count", F.size(F.array_distinct("hits.pair")))
             .where(enough & F.exists("hits", lambda h: h["names"])))
    starts = F.sequence(F.greatest(F.lit(0), F.col("line") - WRAPPED_LINES + 1), F.col("line"))
    runs = (whole.select(*notice, F.inline("hits")).withColumn("start", F.explode(starts))
            .groupBy(*notice, "start", "pair").agg(F.min("line").alias("line"), F.first("names").alias("names"))
            .groupBy(*notice, "start").agg(F.count(F.lit(1)).alias("count"), F.min("line").alias("first"), F.max("line").alias("end"),
                                           F.max("names").alias("named"), F.sort_array(F.collect_list("pair")).alias("held")))
    return (runs.where(enough & F.col("named") & (F.col("first") == F.col("start")))
            .select("doc_id", "family", "start", "end", (F.col("count") / F.col("pairs")).alias("share"), "held"))


def _without_overlaps(held: DataFrame) -> DataFrame:
    """Of a family's notices that share lines, the one with the most word pairs on the fewest lines."""
    ranked = F.struct(F.size("held").alias("count"), (F.col("start") - F.col("end")).alias("tight"), "share", "start", "end", "held")
    best = held.groupBy("doc_id", "family").agg(F.sort_array(F.collect_set(ranked), asc=False).alias("all"))
    apart = F.aggregate("all", F.slice("all", 1, 0), lambda kept, x: F.when(
        F.exists(kept, lambda k: (k["start"] <= x["end"]) & (x["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(x))))
    return best.select("doc_id", "family", F.inline(apart)).select("doc_id", "family", "start", "share", "held")


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and licences, an array of (paragraph, family,
    probability, template_share) in order of paragraphs, paragraph being the line, from 0, on
    which the notice starts.  Null and empty texts have none; rows with the same doc_id share
    their findings; other columns are ignored."""
    spark = docs.sparkSession
    single = _without_overlaps(_held_notices(docs))
    summed = (single.select("doc_id", "family", "start", "share", F.explode("held").alias("pair"))
              .join(F.broadcast(model.weights(spark)), "pair", "left").groupBy("doc_id", "family", "start", "share")
              .agg(*_sum_of("weights", len(model.classes))))
    scores = [(F.coalesce(f"s{i}", F.lit(0.0)) + b) / model.temperature for i, b in enumerate(model.bias)]
    odds = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    family = F.array_position(_texts(model.classes), F.col("family")).cast("int")
    none = F.element_at("odds", model.classes.index(NONE) + 1) if NONE in model.classes else F.lit(0.0)
    confirmed = (summed.select("doc_id", "family", "start", "share", F.array(*scores).alias("scores"))
                 .withColumn("odds", odds).where(F.element_at("odds", family) > none)
                 .withColumn("probability", F.element_at("odds", family) / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)))
    found = confirmed.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
        F.col("start").alias("paragraph"), "family", "probability", F.col("share").alias("template_share")))).alias("licences"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast(found.schema["licences"].dataType)).alias("licences"))


def licences_in_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document of the corpus."""
    docs = corpus_table(spark, folder)
    found = find_licences(docs, train_licence_model(spark, docs))
    return found.select("doc_id", F.size("licences").alias("n_licences"),
                        F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")
