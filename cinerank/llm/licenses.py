"""Licence notices in documents: a trained passage classifier, confirmed against templates.

Documents are cut into passages at blank lines and sentence ends, so that notices
wrapped over several lines stay whole. Passages that
use a word of licensing or repeat a template are classified into licence families
by logistic regression on word n-grams. The model learns from notices written out from the
licences' names, and from passages of the corpus that resemble none of them. A
family counts only above the probability that nearly all such ordinary passages
stay within, and only if the passage also repeats a template of that family and less of
any other family's: names like "GNU Lesser General Public License" hold others. The rest is
``unknown``. Everything runs in Spark's own expressions and its ML library.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.stopwords import ENGLISH_STOP_WORDS
from cinerank.session import materialize

UNKNOWN = "unknown"
MAX_ORDINARY = 2_000
FEATURES = 2 ** 12
CONFIRMED = 0.6
ORDINARY_SIMILARITY = 0.3
ORDINARY_SHARE = 0.99

# A passage with any of these gets a row, whether or not it names a licence.
LICENSING_WORDS = ("licen", "lizenz", "copyright", "permission", "redistribut", "public domain", "rights reserved",
                   "creative commons", "cc by", "cc-by", "cc0", "warrant", "liability", "be liable")

# Names by which notices refer to each licence family, and sentences typical of its text.
FAMILIES = {
    "MIT": ["MIT License", "MIT/X11 License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache Software License",
               "you may not use this file except in compliance with the License"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License", "GNU GPL", "GPL v2", "GPLv3", "GPL"],
    "LGPL": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License", "GNU LGPL", "LGPL v2",
             "LGPL"],
    "AGPL": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "BSD": ["BSD License", "3-Clause BSD License", "BSD 2-Clause License", "BSD 3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL": ["Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0 license", "MPL 2.0"],
    "EPL": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC0": ["CC0 1.0 Universal", "CC0 public domain dedication", "Creative Commons Zero license"],
    "all rights reserved": ["All rights reserved", "Copyright 2020. All rights reserved"],
}
OPENINGS = ("{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}",
            "Distributed under the terms of the {}", "See the {} for details")
# Ordinary sentences that merely use a word of licensing or of a licence name.
ORDINARY = ("The driver had no licence with him", "She works as a licensed electrician", "Permission to land was refused",
            "The court heard a copyright case", "They asked for permission to leave", "Funds were redistributed to the poor",
            "The city issued licenses to taxi companies", "Her fishing license expired in May",
            "All rights went to the heirs", "Software prices rose by 4.5 percent")


def terms(text: Column) -> Column:
    """Distinct words and word pairs of a passage; case and punctuation are dropped, numbers become 0."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), r"\d+", "0"), r"[^\p{L}0]+", " "))
    words = F.split(plain, " ")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def _has_licensing_word(text: Column) -> Column:
    found = F.lit(False)
    for word in LICENSING_WORDS:
        found = found | F.contains(text, F.lit(word))
    return found


def telling_words(template: list[str]) -> set[str]:
    """Words of a template's terms, of which a passage that repeats CONFIRMED of it holds one, or else a word of licensing.

    Bare numbers and stop words tell nothing: "rose by 4.5" is not taken for "CC BY 4.0".
    """
    words = [w for w in template if " " not in w]
    # Written with other digits, a word of licensing may not be one.
    absent = {w for w in words if "0" not in w and any(part in w for part in LICENSING_WORDS)}
    telling: set[str] = set()
    # Rare words first: letters with digits, then long ones.
    for word in sorted(words, key=lambda w: ("0" not in w, -len(w))):
        if sum(absent.isdisjoint(t.split(" ")) for t in template) < CONFIRMED * len(template):
            break
        if word not in absent and word.strip("0") and word not in ENGLISH_STOP_WORDS:
            telling.add(word)
            absent.add(word)
    return telling


def passages(docs: DataFrame, templates: list[list[str]]) -> DataFrame:
    """(doc_id, passage, text, terms) of passages with a word of licensing or CONFIRMED of a template's terms.

    Passages are numbered from 0 in their document.
    """
    telling = sorted(set().union(*map(telling_words, templates)))
    first = "".join(sorted({w[0] for w in telling})).replace("0", r"\d")  # tested before all else: most letters fail here
    pattern = rf"(?=[{first}])" + r"(?<![\p{L}\d])(?:" + "|".join(re.escape(w).replace("0", r"\d+") for w in telling) + r")(?![\p{L}\d])"
    lower = F.lower("text")
    # Inside exists, the lower-cased text is made once for all tests.
    possible = F.exists(F.array(lower), lambda t: _has_licensing_word(t) | F.rlike(t, F.lit(pattern)))
    cut = F.posexplode(F.split("text", r"\n\s*\n|(?<=[.!?])\s+")).alias("passage", "text")
    # Likewise a passage's terms are made once, and only those of any template meet every template.
    shared = F.array_intersect(F.lit(sorted(set().union(*templates))), F.col("terms"))
    repeated = F.exists(F.array(shared), lambda own: _similarity(F.array(*map(F.lit, templates)), own) >= CONFIRMED)
    return (docs.where(possible).select("doc_id", cut).where(possible).withColumn("terms", terms(F.col("text")))
            .where(_has_licensing_word(lower) | repeated))


def _similarity(templates: Column, words: Column) -> Column:
    """Largest share of a template's terms that a passage repeats."""
    return F.array_max(F.transform(templates, lambda t: F.size(F.array_intersect(t, words)) / F.size(t)))


def license_notices(docs: DataFrame, max_ordinary: int = MAX_ORDINARY) -> DataFrame:
    """(doc_id, passage, family, probability, similarity, text): every passage with a word of licensing or of a template.

    ``family`` is one of FAMILIES or ``unknown``. The model learns from at most
    ``max_ordinary`` passages unlike any template; the probability that a family must
    exceed is the ORDINARY_SHARE quantile over all of them. Null and empty texts have no
    passages; repeated rows give repeated rows.
    """
    spark = docs.sparkSession
    written = spark.createDataFrame([(f, t) for f, texts in FAMILIES.items() for t in texts], "family string, text string")
    by_family: dict[str, list[list[str]]] = {f: [] for f in FAMILIES}
    for row in written.select("family", terms(F.col("text")).alias("terms")).collect():  # the constants above
        by_family[row["family"]].append(row["terms"])
    templates = F.array(*(F.lit(t) for t in by_family.values()))
    found = materialize(passages(docs, [t for family in by_family.values() for t in family]))
    notices = spark.createDataFrame([(f, o.format(t)) for f, texts in FAMILIES.items() for t in texts for o in OPENINGS]
                                    + [(UNKNOWN, t) for t in ORDINARY], "family string, text string")
    ordinary = found.where(_similarity(F.flatten(templates), F.col("terms")) < ORDINARY_SIMILARITY).select("text", "terms")
    # Distinct texts with the smallest hashes.
    sample = ordinary.select("text").distinct().orderBy(F.xxhash64("text"), "text").limit(max_ordinary)
    families = [UNKNOWN, *FAMILIES]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    training = materialize(notices.unionByName(sample.select(F.lit(UNKNOWN).alias("family"), "text"))
                           .select(label.cast("double").alias("label"), terms(F.col("text")).alias("terms")))

    hashed = HashingTF(inputCol="terms", outputCol="counts", numFeatures=FEATURES, binary=True)
    scaled = Normalizer(inputCol="counts", outputCol="features")
    features = lambda rows: scaled.transform(hashed.transform(rows))
    model = LogisticRegression(regParam=0.001, maxIter=60, family="multinomial").fit(features(training))

    def classified(rows: DataFrame) -> DataFrame:
        chances = F.slice(vector_to_array("probability"), 2, len(FAMILIES))
        return (model.transform(features(rows)).withColumn("chances", chances)
                .withColumn("chance", F.array_max("chances"))
                .withColumn("likeliest", F.array_position("chances", F.col("chance")).cast("int")))

    written_ordinary = notices.where(F.col("family") == UNKNOWN).select("text", terms(F.col("text")).alias("terms"))
    ordinary_chance = (classified(ordinary.unionByName(written_ordinary))
                       .agg(F.percentile_approx("chance", ORDINARY_SHARE, 10_000)).first()[0])
    named = classified(found).withColumn("similarity", _similarity(F.element_at(templates, F.col("likeliest")), F.col("terms")))
    # By family, the most terms that the passage shares with a template it resembles at all.
    alike = lambda t: F.filter(F.array(F.size(F.array_intersect(t, "terms"))), lambda n: n >= ORDINARY_SIMILARITY * F.size(t))
    shared = F.transform(templates, lambda family: F.coalesce(F.array_max(F.flatten(F.transform(family, alike))), F.lit(0)))
    as_much = F.filter("shared", lambda n: n >= F.element_at("shared", F.col("likeliest")))  # the family itself, alone at best
    named = named.withColumn("shared", shared)
    sure = (F.col("chance") > ordinary_chance) & (F.col("similarity") >= CONFIRMED) & (F.size(as_much) == 1)
    return named.select("doc_id", "passage", F.when(sure, F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("likeliest"))).otherwise(UNKNOWN)
                        .alias("family"),
                        F.col("chance").alias("probability"), "similarity", "text")
