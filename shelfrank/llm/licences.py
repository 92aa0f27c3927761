"""Finding licence names and notices in texts.

Diagonal voting: every pair of neighbouring words is hashed and joined to the places of
the same pair in the licence phrases.  A match votes for its diagonal, the text position
minus the phrase position, since a phrase copied into a text has all its votes on one
diagonal.  A word added or dropped in a copy moves the rest to a neighbouring diagonal,
so neighbours are merged before a span is accepted by the share of the phrase it covers.
Merged diagonals lie close together, so the phrase's words in another order are no copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.tables import corpus_table

# Names of licences, which count wherever their words stand in a row.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Clauses of licence texts and usual notices, which may differ in a few words.  Each has 64
# words at most, so longer clauses are cut; any one of them tells the licence.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    # further clauses of the MIT licence
    "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so subject to the "
    "following conditions": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in "
    "an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
    "other dealings in the software": "mit",
    # of the BSD licences
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed": "bsd",
    "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special "
    "exemplary or consequential damages including but not limited to procurement of substitute goods or services "
    "loss of use data or profits or business interruption": "bsd",
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence "
    "or otherwise arising in any way out of the use of this software even if advised of the possibility of such "
    "damage": "bsd",
    # of the GPL's notice
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
    "warranty of merchantability or fitness for a particular purpose see the gnu general public license for more "
    "details": "gpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    # of the Apache licence's notice
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "see the license for the specific language governing permissions and limitations under the license": "apache",
    # of the ISC licence
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "the software is provided as is and the author disclaims all warranties with regard to this software including "
    "all implied warranties of merchantability and fitness": "isc",
    "in no event shall the author be liable for any special direct indirect or consequential damages or any damages "
    "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other "
    "tortious action arising out of or in connection with the use or performance of this software": "isc",
    # of the MPL's notice
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
}

# Share of a notice's word pairs that a span must have.
COVER = 0.8

# Words that a copy may add or drop at one place, and in all.
SLIP = 3
DRIFT = 8

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case: runs of a-z, digits and characters beyond ASCII."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), upper, lower), NOT_WORDS)
    return F.array_remove(parts, "")


def phrase_pairs(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each pair of neighbouring words in each phrase."""
    rows = []
    for exact, phrases in ((True, names), (False, notices)):
        for phrase, label in phrases.items():
            w = phrase.split()
            rows += [(phrase, label, exact, len(w) - 1, i, 1 << i, w[i], w[i + 1]) for i in range(len(w) - 1)]
    table = spark.createDataFrame(
        rows, "phrase string, label string, exact boolean, pairs int, at int, vote long, first string, second string"
    )
    return table.withColumn("pair", F.xxhash64("first", "second"))


def licence_spans(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Spans of licence phrases: ``doc_id``, ``n_words``, ``phrase``, ``label``, ``exact``, ``start``, ``cover``.

    Every document has at least one row; ``phrase`` is null where no word pair matches.
    Rows with equal ids count as one document.
    """
    listed = docs.select("doc_id", words(F.col("text")).alias("_w"))
    pairs = listed.select(
        "doc_id",
        F.size("_w").cast("long").alias("n_words"),
        F.posexplode_outer(
            F.transform("_w", lambda w, i: F.xxhash64(w, F.try_element_at("_w", i + 2)))
        ).alias("_at", "_pair"),
    )
    phrases = phrase_pairs(docs.sparkSession, names, notices)
    hits = (
        pairs.join(F.broadcast(phrases), F.col("_pair") == F.col("pair"), "left")
        .where("phrase is not null or _at is null or _at = 0")
        .groupBy("doc_id", "phrase", "label", "exact", "pairs", (F.col("_at") - F.col("at")).alias("start"))
        .agg(F.bit_or("vote").alias("votes"), F.max("n_words").alias("n_words"))
    )
    by_start = Window.partitionBy("doc_id", "phrase").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(by_start) > SLIP)
    merged = F.bit_or("votes").over(by_start.rangeBetween(0, DRIFT))
    votes = F.when(F.col("exact"), F.col("votes")).otherwise(merged)
    return (
        hits.withColumn("_span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_start))
        .withColumn("_cover", F.bit_count(votes) / F.col("pairs"))
        .groupBy("doc_id", "phrase", "label", "exact", "_span")
        .agg(F.max(F.struct("_cover", (-F.col("start")).alias("_before"))).alias("_best"), F.max("n_words").alias("n_words"))
        .select("doc_id", "n_words", "phrase", "label", "exact", (-F.col("_best._before")).cast("long").alias("start"),
                F.col("_best._cover").alias("cover"))
    )


def licence_report(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in each document of ``docs`` (``doc_id``, ``text``).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of licence names alone,
    ``labels`` and ``score`` (largest share of a phrase that was found) also of notices.
    """
    spans = licence_spans(docs)
    named = F.coalesce(F.col("exact") & (F.col("cover") == 1), F.lit(False))
    found = named | F.coalesce(~F.col("exact") & (F.col("cover") >= COVER), F.lit(False))
    labels = lambda which: F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(named, 1)).alias("n_base"),
        F.min(F.when(named, F.col("start"))).alias("first_word"),
        F.max(F.when(named, F.col("start"))).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("cover"))), F.lit(0.0)).alias("score"),
    )


def licence_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document, with the places of their names."""
    return licence_report(corpus_table(spark, data_dir, "documents"))
