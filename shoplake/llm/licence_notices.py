"""Licence notices in documents: a trained paragraph classifier, confirmed by comparison with templates.

Lines without a letter or digit part a text into blocks.  A block that holds most of a template's pairs of adjacent
words is searched for passages that hold them close together, however the lines are wrapped; one line may hold
passages of several licences.  A passage, with a few words around it, is described by its word pairs.
A multinomial logistic regression with sparse weights gives each licence family, and the class of everything else,
a probability.  The passage is a notice of a family when its probability exceeds the lowest
level at which held-out passages are nearly always what the regression says, and LEAST_SHARE of a template of
that family stands in it; else it is unknown.

Training uses the templates with words left out, and passages of about SAMPLE_DOCS documents that resemble a template more or
less, labelled by how much of it they hold.  The vocabulary has the word pairs of the templates and those
common around them in the sample.  Everything, training included, is DataFrame work on the JVM.

Defined results: a NULL or blank text has no notices; a document with several notices has all
their families; equal rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.rows import stored
from shoplake.sources.tables import read_table

SAMPLE_DOCS = 2000
VARIANTS = 60  # of each template, each with about a tenth of its words left out
LEAST_SHARE = 0.7  # of a template's word pairs that confirm it
RESEMBLING_SHARE = 0.35  # that make a passage worth learning from
UNKNOWN = 0
SPREAD = 4  # a notice has at most so many times the words of its template
AROUND = 3  # words before and after a passage that the classifier sees too
COMMON_PAIRS = 2000  # most word pairs of the vocabulary that no template has
LEAST_RIGHT = 0.99  # of held-out passages above the probability that a notice needs

# Usual notices of each family, as projects and authors write them.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   "you may not use this file except in compliance with the License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007",
                "either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991",
                "either version 2 of the License, or (at your option) any later version"],
    "LGPL": ["Licensed under the GNU Lesser General Public License", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "BSD": ["Licensed under the BSD 3-Clause License", "Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, version 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["Released under CC0 1.0", "dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication"],
}
FAMILIES = [None, *TEMPLATES]


def words_of(text: Column) -> Column:
    """Words in lower case; what isn't a letter or digit parts them."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Pairs of adjacent words."""
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))


def templates(spark: SparkSession) -> DataFrame:
    rows = [(FAMILIES.index(family), text) for family, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "family int, template string").withColumn("pairs", word_pairs(words_of(F.col("template"))))


def telling_words(known: list[tuple[int, list[str]]], least_share: float) -> list[str]:
    """Words of which every text with that share of a template has at least one."""
    chosen: set[str] = set()
    for _, parts in known:
        pairs = {tuple(p.split(" ")) for p in parts}
        for word in sorted({w for p in pairs for w in p}, key=lambda w: (-len(w), w)):
            if sum(not chosen & set(p) for p in pairs) < least_share * len(pairs):
                break
            chosen.add(word)
    return sorted(chosen)


def has_one_of(text: str | Column, words: list[str]) -> Column:
    lower = F.lower(text)
    return reduce(or_, (F.contains(lower, F.lit(w)) for w in words))


def passages(docs: DataFrame, known: list[tuple[int, list[str]]], least_share: float) -> DataFrame:
    """Passages that hold ``least_share`` of a template: row, doc_id, block, family, share, first and last word, and their ``words``.

    A passage begins at each of a template's word pairs from which enough of the others are near, and ends with the last new one."""
    telling = telling_words(known, least_share)
    texts = docs.filter(has_one_of("text", telling)).select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    blocks = texts.select("row", "doc_id", F.posexplode(F.split("text", r"(?:\n[^A-Za-z0-9\n]*)+\n")).alias("block", "paragraph"))
    worded = blocks.filter(has_one_of("paragraph", telling)).withColumn("words", words_of(F.col("paragraph"))).withColumn("pairs", word_pairs(F.col("words")))
    sets = [(family, sorted(set(parts))) for family, parts in known]
    shared = worded.withColumn("shared", F.array_intersect("pairs", F.array(*map(F.lit, sorted({p for _, parts in sets for p in parts})))))
    like = [F.when(F.size(F.array_intersect("shared", F.array(*map(F.lit, parts)))) >= least_share * len(parts), F.lit(k)) for k, (_, parts) in enumerate(sets)]
    alike = stored(shared.select("row", "doc_id", "block", "words", "pairs", F.explode(F.array_compact(F.array(*like))).alias("template")), "blocks")

    of_template = F.get(F.array(*(F.array(*map(F.lit, parts)) for _, parts in sets)), F.col("template"))
    hits = F.filter(F.transform("pairs", lambda p, k: F.struct(k.alias("at"), p.alias("pair"))), lambda h: F.array_contains("wanted", h["pair"]))
    found = alike.withColumn("wanted", of_template).withColumn("reach", F.size("wanted") * SPREAD).withColumn("hits", hits)

    def passage(near: Column) -> Column:
        pairs = F.transform(near, lambda h: h["pair"])
        different = F.array_distinct(pairs)
        last = F.array_max(F.transform(different, lambda p: F.array_position(pairs, p)))
        return F.struct((F.size(different) / F.size("wanted")).alias("share"), F.get(near, F.lit(0))["at"].alias("first"),
                        (F.element_at(near, last.cast("int"))["at"] + 1).alias("last"))

    near = F.transform("hits", lambda h, k: F.filter(F.slice("hits", k + 1, F.col("reach")), lambda x: x["at"] < h["at"] + F.col("reach")))
    enough = F.filter(F.transform(near, passage), lambda p: p["share"] >= least_share)
    family = F.get(F.array(*(F.lit(f) for f, _ in sets)), F.col("template"))
    each = found.select("row", "doc_id", "block", "words", family.alias("family"), F.explode(enough).alias("p")).select("row", "doc_id", "block", "family", "p.*", "words")
    begin = F.greatest(F.col("first") - AROUND, F.lit(0))
    return each.withColumn("words", F.slice("words", begin + 1, F.col("last") + 1 + AROUND - begin))


def _scored(rows: DataFrame, counts: CountVectorizerModel, model: LogisticRegressionModel) -> DataFrame:
    """Add ``chances``, a probability for every family."""
    rows = model.transform(counts.transform(rows.withColumn("pairs", word_pairs(F.col("words")))))
    return rows.withColumn("chances", vector_to_array("probability")).drop("pairs", "features", "rawPrediction", "probability", "prediction")


def lowest_sure_level(judged: DataFrame) -> float:
    """The lowest of some levels above which LEAST_RIGHT of the probabilities in ``judged`` (chance, right) belong to what is right."""
    levels = [k / 20 for k in range(10, 20)]
    rows = judged.agg(*(F.avg(F.when(F.col("chance") > level, F.col("right").cast("int"))) for level in levels)).first()
    return next((level for level, right in zip(levels, rows, strict=True) if right is None or right >= LEAST_RIGHT), levels[-1])


def trained(docs: DataFrame, known: list[tuple[int, list[str]]]) -> tuple[CountVectorizerModel, LogisticRegressionModel, float]:
    """Word-pair counts, the regression, and the probability that a notice must exceed."""
    spark = docs.sparkSession
    some = docs.select("doc_id", "text").sample(min(1.0, SAMPLE_DOCS / max(docs.count(), 1)), seed=3)
    # Of one passage, the template of which it holds most gives the label.
    best = F.max_by(F.struct("family", "words"), F.struct("share", (F.col("first") - F.col("last")).alias("less"), "family"))
    found = passages(some, known, RESEMBLING_SHARE).groupBy("row", "doc_id", "block").agg(best.alias("best"), F.max("share").alias("share"))
    label = F.when(F.col("share") >= 0.9, F.col("best.family")).otherwise(UNKNOWN)
    sample = stored(found.filter("share < 0.6 or share >= 0.9").select("best.words", label.alias("family"), (F.pmod(F.xxhash64("best.words"), F.lit(4)) == 0).alias("held")), "passages")

    own = {p for _, parts in known for p in parts}
    common = sample.filter("not held").select(F.explode(F.array_distinct(word_pairs(F.col("words")))).alias("pair")).groupBy("pair").count().filter("count >= 5")
    around = {r["pair"] for r in common.orderBy(F.col("count").desc(), "pair").limit(COMMON_PAIRS).collect()}
    counts = CountVectorizerModel.from_vocabulary(sorted(own | around), "pairs", "features")

    varied = templates(spark).select("family", words_of(F.col("template")).alias("all"), F.explode(F.sequence(F.lit(1), F.lit(VARIANTS))).alias("variant"))
    words = F.filter("all", lambda w, k: (F.col("variant") == 1) | (F.pmod(F.xxhash64(w, k, "variant"), F.lit(10)) > 0))
    nothing = spark.range(50).select(F.array().cast("array<string>").alias("words"), F.lit(UNKNOWN).alias("family"))
    rows = sample.filter("not held").select("words", "family").union(varied.select(words.alias("words"), "family")).union(nothing)
    rows = stored(rows.withColumn("pairs", word_pairs(F.col("words"))).repartition(4), "training")
    model = LogisticRegression(labelCol="family", regParam=1e-4, elasticNetParam=0.5, maxIter=60, family="multinomial").fit(counts.transform(rows))
    chance = F.array_max(F.slice("chances", 2, len(FAMILIES)))
    judged = _scored(sample.filter("held"), counts, model).select(chance.alias("chance"), (F.get("chances", F.col("family")) == chance).alias("right"))
    return counts, model, lowest_sure_level(judged)


def apart(notices: str) -> Column:
    """Of passages in order of their first word, those that remain when of two that overlap the one with the greater share stays."""
    def add(kept: Column, new: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return (F.when(last.isNull() | (last["last"] < new["first"]), F.concat(kept, F.array(new)))
                .when(new["share"] >= last["share"], F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(new))).otherwise(kept))
    return F.aggregate(notices, F.slice(notices, 1, 0), add)


def licence_notices(docs: DataFrame) -> DataFrame:
    """The confirmed notices: doc_id, block, passage, family, probability and the share of the template that it holds."""
    known = [(r["family"], r["pairs"]) for r in templates(docs.sparkSession).collect()]
    counts, model, least = trained(docs, known)
    scored = _scored(passages(docs, known, LEAST_SHARE), counts, model).withColumn("probability", F.get("chances", F.col("family")))
    notice = F.struct("first", "last", "share", "probability", F.array_join("words", " ").alias("passage"))
    by_family = scored.filter(F.col("probability") > least).groupBy("row", "doc_id", "block", "family").agg(F.sort_array(F.collect_list(notice)).alias("all"))
    names = F.array(*map(F.lit, FAMILIES))
    return by_family.select("doc_id", "block", F.get(names, F.col("family")).alias("family"), F.explode(apart("all")).alias("notice")).select(
        "doc_id", "block", "notice.passage", "family", "notice.probability", "notice.share")


def licences_query(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document names, and the number of its notices."""
    docs = read_table(spark, folder, "documents")
    by_doc = licence_notices(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("family")).alias("licences"), F.count("*").alias("n_notices"))
    named = by_doc.withColumnRenamed("doc_id", "id")
    return docs.select("doc_id").join(named, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), F.coalesce("n_notices", F.lit(0).cast("bigint")).alias("n_notices"))
