"""Licence notices in documents, by a trained paragraph classifier.

A logistic regression over hashed runs of one to three words tells the family
of a paragraph that speaks of a licence. It learns from common wordings of
each family and from paragraphs that belong to none. The probability a family
needs is calibrated on wordings kept out of the training; below it, and where
the words don't match the family's wordings, a paragraph is "unknown".
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common wordings of each family: short notices, opening sentences and the
#: paragraphs of the standard texts.
WORDINGS = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
        "Released under the Apache 2.0 license.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation.",
        "Released under the GPL, version 2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public "
        "License for more details.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
        "Licensed under the 2-clause BSD license.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Available under the Creative Commons Attribution-ShareAlike license, CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available under CC BY-NC-SA 4.0 for noncommercial use.",
    ],
}
#: Paragraphs that speak of licences and permissions but belong to no family.
OTHERS = [
    "All rights reserved. No part of this publication may be reproduced without permission.",
    "He lost his driving license after the accident.",
    "A fishing licence costs ten pounds for the season.",
    "Copyright by the authors.",
    "You need permission from the owner to enter the building.",
    "The warranty covers parts and labour for two years.",
    "Use of this text is subject to the terms of the publisher's licence agreement.",
    "The software is provided under a proprietary license.",
    "Please contact us for licensing questions and a version of the terms.",
]
#: A paragraph is classified if it has one of these stems. Every wording above has.
STEMS = (r"(?i)licen[cs]|copyright|©|rights? reserved|public domain|permission|permitted|warrant|redistribut|"
         r"creative commons|\bCC[ -]?(?:BY|0)|\b[AL]?GPL|\bSPDX\b")

UNKNOWN = "unknown"
FEATURES, PENALTY = 1 << 14, 1e-4
#: A paragraph must hold this share of the word pairs of one of its family's
#: wordings, and this share of calibration paragraphs must keep their family.
LIKENESS, KEPT_SHARE = 0.5, 0.98


def _features() -> list:
    return [
        RegexTokenizer(inputCol="paragraph", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        NGram(n=3, inputCol="_words", outputCol="_triples"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs, _triples) AS _runs FROM __THIS__"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="_runs", outputCol="_features"),
    ]


def examples(spark: SparkSession) -> DataFrame:
    """(paragraph, family, held_out): each wording whole, with words before or
    after it, and cut to its first part; the last kind is kept for calibration."""
    rows = [(t, f) for f, texts in [*WORDINGS.items(), (UNKNOWN, OTHERS)] for t in texts]
    wordings = spark.createDataFrame(rows, "wording string, family string")
    words = F.split("wording", " ")
    most = lambda share: F.array_join(F.slice(words, F.lit(1), F.ceil(F.size(words) * share).cast("int")), " ")
    kinds = [
        (F.col("wording"), False),
        (F.concat(F.lit("Notice: "), "wording"), False),
        (F.concat("wording", F.lit(" See the file for details.")), False),
        (most(0.8), False),
        (F.concat(F.lit("The text below is "), F.lower("wording")), True),
        (most(0.9), True),
    ]
    variants = F.array(*(F.struct(p.alias("paragraph"), F.lit(h).alias("held_out")) for p, h in kinds))
    return wordings.select("family", F.inline(variants))


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The fitted classifier, its classes, and the probability a family needs."""
    classes = [*WORDINGS, UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    rows = examples(spark).withColumn("label", number).coalesce(1)
    model = Pipeline(stages=[*_features(), LogisticRegression(
        featuresCol="_features", labelCol="label", probabilityCol="_p", predictionCol="_class",
        rawPredictionCol="_raw", regParam=PENALTY, maxIter=30)]).fit(rows.where("not held_out"))
    p = vector_to_array("_p")
    own = model.transform(rows.where("held_out")).where(F.col("family") != UNKNOWN).select(
        F.get(p, F.col("label").cast("int")).alias("p"))
    bar = own.agg(F.percentile("p", 1 - KEPT_SHARE)).first()[0]
    return model, classes, min(bar, 0.9)


def _confirmed(classes: list[str]):
    """Share that a paragraph holds of the word pairs of the wording of its
    class that it holds most of."""
    words = lambda t: [w for w in "".join(c if c.isalnum() else " " for c in t.lower()).split()]
    pairs = lambda t: F.array(*map(F.lit, sorted({f"{a} {b}" for a, b in zip(words(t), words(t)[1:])} or {""})))
    held = F.create_map(*(x for c in classes for x in (F.lit(c), F.array(*map(pairs, WORDINGS.get(c, [""]))))))
    return F.array_max(F.transform(F.element_at(held, F.col("_family")), lambda wording: F.size(
        F.array_intersect(wording, F.col("_pairs"))) / F.size(wording)))


def find_licences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per paragraph (line) that speaks of a licence: doc_id, place
    (from 0), paragraph, family, probability of the family and likeness.

    docs: doc_id and text; other columns are ignored. Family is "unknown" if
    no family is probable enough or its wordings don't confirm it. Null and
    empty texts have no paragraphs; repeated rows give repeated results.
    """
    model, classes, bar = train(spark)
    text = F.col("text").cast("string")
    lines = (
        docs.where(text.rlike(STEMS))
        .select("doc_id", F.posexplode(F.split(text, "\n")).alias("place", "paragraph"))
        .where(F.col("paragraph").rlike(STEMS))
    )
    p = vector_to_array("_p")
    scored = model.transform(lines).withColumns({
        "_family": F.get(F.array(*map(F.lit, classes)), F.col("_class").cast("int")),
        "probability": F.array_max(p)}).withColumn("likeness", _confirmed(classes))
    sure = (F.col("probability") >= bar) & (F.col("likeness") >= LIKENESS)
    return scored.select(
        "doc_id", "place", "paragraph", F.when(sure, F.col("_family")).otherwise(UNKNOWN).alias("family"),
        "probability", "likeness")


def licences_by_document(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per doc_id: families (distinct, in order; empty without a
    notice), n_notices, and n_unknown of them."""
    notices = find_licences(spark, docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("family") != UNKNOWN, F.col("family")))).alias("families"),
        F.count("*").alias("n_notices"), F.count_if(F.col("family") == UNKNOWN).alias("n_unknown"))
    notices = notices.withColumnRenamed("doc_id", "_id")
    ids = docs.select("doc_id").distinct()
    return ids.join(notices, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"))
