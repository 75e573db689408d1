"""Licence statements in texts, by a trained paragraph classifier.

Lines, and overlapping word windows that run on into the paragraph's next lines, are scored
by a logistic regression over hashed word pairs and single words.  What names several
families is read once for each, without the others' names.  The classifier learns from the notices below, in several wordings, and from ordinary lines.  A family
is reported when its probability passes a limit calibrated on lines that name none of
the families, and when the words also match one of the family's notices word by word.
A statement that fails this, but still reads like a licence, is ``unknown``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Usual notices of each family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0", "Licensed under Apache-2.0.", "This project is released under the Apache 2.0 license."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT", "Licensed under MIT.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted", "SPDX-License-Identifier: BSD-3-Clause", "Licensed under the BSD 2-Clause license."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License version 2 or later", "SPDX-License-Identifier: GPL-3.0-or-later", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "See the GNU General Public License for more details.", "You should have received a copy of the GNU General Public License along with this program."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0", "Licensed under the Mozilla Public License 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Text is available under CC BY 4.0."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC-SA 4.0."],
    "cc0": ["To the extent possible under law, the author has dedicated all copyright to the public domain.", "Released into the public domain under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"],
    "reserved": ["All rights reserved.", "Copyright 2020 Example Ltd. All rights reserved.", "No part of this publication may be reproduced without prior written permission of the publisher."],
    "unknown": ["Licensed under the terms of the agreement between the parties.", "This work is licensed under the Open Gamma Terms, version 4.", "Released under a custom license, see the file for details.", "Use of this text is subject to the license of its owner.", "Licensed under the Example Community License."],
}
#: Words that name a family.
NAMES = {
    "apache": "^apache", "mit": "^mit$", "bsd": "^bsd|^[234]-clause$", "gpl": "^gnu$|^gpl", "mpl": "^mozilla$|^mpl", "cc-by": r"^cc-by(-[0-9.]+)?$|^attribution$",
    "cc-by-sa": "^cc-by-sa|^attribution-sharealike$", "cc-by-nc": "^cc-by-nc|^attribution-noncommercial", "cc0": "^cc0", "reserved": "^reserved$",
}
#: Every notice has one of these, so a text without any states no licence.
CUES = r"(?i)licen[sc]|copyright|spdx|reserved|permi|redistribut|public\s+domain|apache|\bmit\b|\bbsd|\bgnu\b|\bgpl|mozilla|\bmpl|\bcc|creative|attribution"
#: Letters that every cue has; looking for them first is far quicker than the pattern.
CUE_PARTS = ("licen", "copyright", "spdx", "reserved", "permi", "redistribut", "public", "apache", "mit", "bsd", "gnu", "gpl", "mozilla", "mpl", "cc", "creative", "attribution")
#: Words in a window and between the starts of two; any notice lies whole in one of them.  Lines that a window may reach.
WINDOW, STEP, REACH = 48, 20, 24
NONE = "none"
FEATURES = 1 << 14
#: Words of other lines that stand beside a notice in the training lines, and ordinary lines to learn from and to calibrate on.
ORDINARY = 2_000
LEAST_MATCH = 0.6


def line_words(line: Column) -> Column:
    """Lower-case words and numbers; dots and hyphens join, as in 4.0 and by-nc."""
    return F.filter(F.split(F.regexp_replace(F.regexp_replace(F.lower(line), r"\bcc\s+by\b", "cc-by"), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)", " "), " +"), lambda w: w != "")


def _terms(words: Column) -> Column:
    """Single words and word pairs."""
    pairs = F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b)))
    return F.concat(words, F.coalesce(pairs, F.array().cast("array<string>")))


def has_cue(text: Column) -> Column:
    lowered = F.lower(text)
    return reduce(or_, (lowered.contains(part) for part in CUE_PARTS)) & text.rlike(CUES)


def lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word, as (doc_id, line, words, terms); lines count from 0."""
    split = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "content"))
    return split.select("doc_id", "line", line_words(F.col("content")).alias("words")).where(F.size("words") > 0).withColumn("terms", _terms(F.col("words")))


def train(ordinary: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """Fit on the notices and on ordinary lines; returns the model, its families and the calibrated limit.

    ``ordinary`` holds up to a few thousand rows of terms.  Half of them are only used to
    calibrate: a family's probability must exceed what any of those lines reaches.
    """
    spark = ordinary.sparkSession
    families = [NONE, *NOTICES]
    notices = spark.createDataFrame([(float(families.index(f)), n) for f, notices in NOTICES.items() for n in notices], "label double, content string")
    notices = notices.select("label", F.explode(F.array_repeat(_terms(line_words(F.col("content"))), 20)).alias("terms"))
    half = F.pmod(F.xxhash64("terms"), F.lit(2)) == 0
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    rows = hashing.transform(notices.union(ordinary.where(half).select(F.lit(0.0), "terms")))
    model = PipelineModel([hashing, LogisticRegression(maxIter=40, regParam=0.002, family="multinomial").fit(rows)])
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(families) - 2))
    reached = model.transform(ordinary.where(~half)).agg(F.max(best)).first()[0]
    return model, families, max(0.5, reached or 0.0)


def passages(docs: DataFrame) -> DataFrame:
    """What is read of each text that may state a licence: doc_id, line, wrapped and words.

    Each line is read alone, and in windows that start in it and run on to the paragraph's
    end.  Of a window only words that notices use are kept, so the text around doesn't count.
    Lines from which no window reaches a cue are passed over.
    """
    split = docs.where(has_cue(F.col("text"))).select("doc_id", F.split("text", "\n").alias("all"))
    split = split.withColumn("cued", F.filter(F.transform("all", lambda line, i: F.when(line.rlike(CUES), i)), lambda i: i.isNotNull()))
    # Line numbers before each cue, in reach of it.
    near = F.array_distinct(F.flatten(F.transform("cued", lambda i: F.sequence(F.greatest(i - REACH + 1, F.lit(0)), i))))
    around = F.transform(near, lambda i: F.struct(i.alias("line"), F.get("all", i).alias("own"), F.get(F.split(F.array_join(F.slice("all", i + 1, F.lit(REACH)), "\n"), r"\n\s*\n"), F.lit(0)).alias("on")))
    each = split.select("doc_id", F.explode(around).alias("at")).select("doc_id", "at.line", line_words(F.col("at.own")).alias("own"), line_words(F.col("at.on")).alias("on")).where(F.size("own") > 0)
    known = docs.sparkSession.createDataFrame([(n,) for ns in NOTICES.values() for n in ns], "notice string").select(F.explode(line_words(F.col("notice")))).distinct()
    known = sorted(r[0] for r in known.collect())
    windows = F.transform(F.sequence(F.lit(1), F.size("own"), F.lit(STEP)), lambda at: F.struct(F.lit(True).alias("wrapped"), F.filter(F.slice("on", at, F.lit(WINDOW)), lambda w: w.isin(known)).alias("words")))
    alone = F.array(F.struct(F.lit(False).alias("wrapped"), F.col("own").alias("words")))
    return each.select("doc_id", "line", F.explode(F.concat(alone, windows)).alias("read")).select("doc_id", "line", "read.*").where(F.size("words") > 0)


def readings(read: DataFrame) -> DataFrame:
    """Add ``asked`` and terms: one row for each family named if there are several, else one with a null."""
    each, joined = [], F.concat_ws(" ", "words")
    for family, name in NAMES.items():
        others = "|".join(n for f, n in NAMES.items() if f != family)
        without = F.filter("words", lambda w: ~w.rlike(others))
        # One search in the joined words is far quicker than one for each word.
        among = name.replace("^", "(?<![^ ])").replace("$", "(?![^ ])")
        each.append(F.when(joined.rlike(among), F.struct(F.lit(family).alias("asked"), without.alias("words"))))
    read = read.withColumn("named", F.array_compact(F.array(*each)))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("asked"), F.col("words")))
    asked = read.select("doc_id", "line", "wrapped", F.explode(F.when(F.size("named") > 1, F.col("named")).otherwise(whole)).alias("one"))
    return asked.select("doc_id", "line", "wrapped", "one.*").withColumn("terms", _terms(F.col("words")))


def licence_statements(docs: DataFrame) -> DataFrame:
    """Licence statements of every document: one row per statement and family (doc_id, line, family, probability, match)."""
    # Ids are chosen first, so that only the chosen texts are gathered.
    chosen = docs.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(ORDINARY)
    sample = docs.join(F.broadcast(chosen.distinct()), "doc_id")
    plain = lines(sample).where(~F.exists("words", lambda w: w.rlike("licen[sc]|copyright|spdx|reserved|permi"))).select("terms").limit(ORDINARY)
    model, families, limit = train(plain)
    scored = model.transform(readings(passages(docs))).withColumn("chance", vector_to_array("probability")).drop("probability").where(F.get("chance", F.lit(0)) < 0.5)
    top = F.array_max(F.slice("chance", 2, len(families) - 1))
    named = scored.withColumn("probability", top).withColumn("family", F.get(F.array(*map(F.lit, families)), (F.array_position("chance", F.col("probability")) - 1).cast("int")))
    notices = docs.sparkSession.createDataFrame([(f, n) for f, ns in NOTICES.items() for n in ns], "family string, notice string")
    notices = notices.groupBy("family").agg(F.collect_list(F.array_distinct(line_words(F.col("notice")))).alias("notices"))
    compared = named.join(F.broadcast(notices), "family")
    compared = compared.withColumn("match", F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect("words", n)) / F.size(n))))
    sure = (F.col("match") >= LEAST_MATCH) & (F.col("probability") >= limit) & (F.col("asked").isNull() | (F.col("asked") == F.col("family"))) & ~(F.col("wrapped") & (F.col("family") == "unknown"))
    speaks = ~F.col("wrapped") & F.exists("words", lambda w: w.rlike("^licen[sc]|^copyright|^spdx"))
    found = compared.where(sure | speaks).select("doc_id", "line", "wrapped", F.when(sure, F.col("family")).otherwise("unknown").alias("family"), "probability", "match")
    return _once(found)


def _once(found: DataFrame) -> DataFrame:
    """Each statement once: windows count where no line alone states the family, at the best start of those that overlap.

    A line that is only known to speak of a licence belongs to the statement whose window reaches it.
    """
    found = found.groupBy("doc_id", "line", "wrapped", "family").agg(F.max("probability").alias("probability"), F.max("match").alias("match"))
    of_family, of_doc = Window.partitionBy("doc_id", "family").orderBy("line"), Window.partitionBy("doc_id").orderBy("line")
    alone = F.max(~F.col("wrapped")).over(of_family.rangeBetween(0, REACH - 1))
    found = found.withColumn("alone", alone).where(~F.col("wrapped") | ~F.col("alone"))
    best = F.max(F.when(F.col("wrapped"), F.struct("match", "line"))).over(of_family.rangeBetween(1 - REACH, REACH - 1))
    found = found.withColumn("best", best).where(~F.col("wrapped") | (F.col("best.line") == F.col("line")))
    known = F.col("family") != "unknown"
    part = F.max(known & F.col("wrapped")).over(of_doc.rangeBetween(1 - REACH, 0)) | F.max(known).over(of_doc.rangeBetween(0, 0))
    return found.withColumn("part", part).where(known | ~F.col("part")).select("doc_id", "line", "family", "probability", "match")


def licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, families (sorted, distinct), n_statements and the statements' lines."""
    found = licence_statements(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("family")).alias("families"), F.count_distinct("line").alias("n_statements"), F.array_sort(F.collect_set("line")).alias("lines"))
    joined = docs.select("doc_id").join(found, "doc_id", "left")
    return joined.select("doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), F.coalesce("n_statements", F.lit(0)).alias("n_statements"), F.coalesce("lines", F.array().cast("array<int>")).alias("lines"))
