"""Licence scan of files: headers and licence files are matched to templates, and directories pass licences down.

A file's passages are its header (the comment at its top), its paragraphs and
lines that hold a licence term, and the whole text of a licence file. The sparse
TF-IDF vector of each is compared by cosine with those of full licence texts,
of the headers that licences prescribe, and of short notices. A file that matches
none but reserves all rights states that. A file without a statement inherits
from the nearest directory above it that has a licence: that of its licence
file, or else the one most of its own files state. Everything is DataFrame
operations.
"""

from __future__ import annotations

from importlib.resources import files as packaged

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.storage import stored, table
from tripyard.operators.lookups import bounded_broadcast

# Short notices and prescribed headers by which files state common licences, with SPDX names.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
# A line or paragraph without any of these is no statement.
LICENCE_TERM = r"(?i)licen[sc]e|creative\s+commons|public\s+domain"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|copyright|notice)(\W.*)?$"
LEAST_COSINE = 0.6
RESERVATION = r"(?i)\ball(\s|&nbsp;|<[^>]*>)+rights(\s|&nbsp;|<[^>]*>)+reserved\b"
# What stands for a licence where all rights are reserved, in the form that SPDX gives to names outside its list.
RESERVED = "LicenseRef-All-Rights-Reserved"

# What opens a comment line in common languages.
COMMENT = r"^[ \t]*(#+|//+|/\*+|\*+/?|;+|--+|%+|<!--+)[ \t]*"
# Elements that end a paragraph of a web page.
BLOCK = r"(?i)</?(p|div|li|ul|ol|dl|dt|dd|td|th|tr|table|h[1-6]|section|article|aside|header|footer|nav|main|br|hr)\b[^>]*>"


def templates(spark: SparkSession) -> DataFrame:
    """template, licence and text of the full licence texts, prescribed headers and notices."""
    texts = sorted((t for t in packaged(__package__).joinpath("licence_texts").iterdir()), key=lambda t: t.name)
    full = [(t.name.removesuffix(".txt"), t.read_text("utf-8")) for t in texts]
    rows = [(i, *row) for i, row in enumerate(NOTICES + full)]
    return spark.createDataFrame(rows, "template int, licence string, text string")


def _terms(line: Column) -> Column:
    words = F.split(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}.]+", " "), " ")
    return F.filter(F.transform(words, lambda w: F.trim(w.cast("string"), F.lit("."))), lambda w: w != "")


def _name(path: Column) -> Column:
    return F.element_at(F.split(F.rtrim(path, F.lit("/")), "/"), -1)


def statements(files: DataFrame) -> DataFrame:
    """key and passage of everything in a file that may state its licence."""
    text = F.col("text")
    stated = text.rlike(LICENCE_TERM)
    lines = F.split(text, r"\r?\n")
    code = F.array_position(F.transform(lines, lambda x: ~(x.rlike(COMMENT) | (F.trim(x) == ""))), True)
    header = F.when(code == 0, lines).otherwise(F.slice(lines, 1, F.greatest(code - 1, F.lit(0)).cast("int")))
    header = F.array_join(F.transform(header, lambda x: F.regexp_replace(x, COMMENT, "")), "\n")
    plain = F.regexp_replace(F.regexp_replace(text, BLOCK, "\n\n"), r"<[^>]*>", " ")
    plain = F.regexp_replace(plain, "(?m)" + COMMENT, "")
    pieces = F.concat(
        F.split(plain, r"\n[ \t\r]*\n"), F.split(F.regexp_replace(text, r"<[^>]*>", "\n"), r"[\r\n]+")
    )
    pieces = F.when(stated, F.filter(pieces, lambda x: x.rlike(LICENCE_TERM))).otherwise(F.array().cast("array<string>"))
    whole = F.when(_name(F.col("path")).rlike(LICENCE_FILE), plain)
    passages = F.concat(pieces, F.array_compact(F.array(header, whole)))
    tidy = F.transform(passages, lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))
    return files.where("text is not null").select(
        "key", F.explode(F.array_distinct(F.filter(tidy, lambda x: x != ""))).alias("passage")
    )


def matched(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """key, licence and cosine of each file's best statement; ties go to the first name."""
    # Equal passages are compared once, however many files hold them, and go by their digest.
    stated = stored(statements(files).select("key", F.sha2("passage", 256).alias("id"), "passage"), "statements")
    passages = stated.groupBy("id").agg(F.count("*").alias("files"), F.any_value("passage").alias("passage"))
    known = templates(files.sparkSession)
    words = stored(
        passages.select("id", "files", F.explode(_terms(F.col("passage"))).alias("term")).groupBy("id", "files", "term").count(),
        "terms",
    )
    of_templates = known.select("template", F.explode(_terms(F.col("text"))).alias("term")).groupBy("template", "term").count()
    # Templates count as passages too, so that each of their terms has a weight.
    seen = words.select("term", "files").union(of_templates.select("term", F.lit(1).cast("long")))
    total = stated.count() + known.count()
    weights = seen.groupBy("term").agg(F.log(1 + total / F.sum("files")).alias("weight"))

    def vectors(counts: DataFrame, key: str) -> DataFrame:
        weighed = counts.join(weights, "term").select(key, "term", (F.col("count") * F.col("weight")).alias("x"))
        norms = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("norm"))
        return weighed.join(norms, key).select(key, "term", (F.col("x") / F.col("norm")).alias("x"))

    compared = vectors(of_templates, "template").withColumnRenamed("x", "y")
    best = (
        vectors(words, "id")
        .join(bounded_broadcast(compared), "term")
        .groupBy("id", "template")
        .agg(F.sum(F.col("x") * F.col("y")).alias("cosine"))
        .where(F.col("cosine") >= least)
        .join(bounded_broadcast(known.select("template", "licence")), "template")
        .groupBy("id")
        .agg(F.min(F.struct((-F.round("cosine", 9)).alias("c"), "licence")).alias("best"))
    )
    return stated.select("key", "id").join(best, "id").groupBy("key").agg(F.min("best").alias("best")).select(
        "key", F.col("best.licence").alias("licence"), (-F.col("best.c")).alias("cosine")
    )


def licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """key, licence, cosine and directory for every row of ``files``.

    ``files`` needs a unique ``key``, ``path`` (parts joined by ``/``) and
    ``text``. ``directory`` is null for a file's own statement, else it names
    the directory that the licence comes from. A file that reserves all rights
    and states no licence has ``RESERVED`` without a cosine, and directories
    pass that down like a licence. Files without any of these have null in all
    three. Null texts state nothing, null paths inherit nothing, and no
    rows give no rows.
    """
    own = stored(matched(files, least), "licences")
    parts = F.filter(F.split("path", "/"), lambda p: p != "")
    reserved = F.when(F.col("text").rlike(RESERVATION), F.lit(RESERVED))
    placed = stored(
        files.select("key", parts.alias("parts"), reserved.alias("reserved"))
        .join(own, "key", "left")
        .select("key", F.coalesce("licence", "reserved").alias("licence"), "cosine", "parts"),
        "files",
    )
    name, depth = F.element_at("parts", -1), F.size("parts")
    counts = (
        placed.where("licence is not null and size(parts) > 0")
        .groupBy(F.array_join(F.slice("parts", 1, depth - 1), "/").alias("directory"), "licence")
        .agg(F.count_if(name.rlike(LICENCE_FILE)).alias("named"), F.count("*").alias("stated"))
    )
    order = W.partitionBy("directory").orderBy(F.desc("named"), F.desc("stated"), "licence")
    directories = (
        counts.withColumn("place", F.row_number().over(order))
        .where("place = 1")
        .select("directory", F.col("licence").alias("inherited"))
    )
    above = F.transform(F.sequence(F.lit(0), F.greatest(depth - 1, F.lit(0))), lambda n: F.array_join(F.slice("parts", 1, n), "/"))
    nearest = (
        placed.where("licence is null and size(parts) > 0")
        .select("key", F.posexplode(above).alias("depth", "directory"))
        .join(bounded_broadcast(directories), "directory")
        .groupBy("key")
        .agg(F.max(F.struct("depth", "directory", "inherited")).alias("from"))
    )
    return placed.join(nearest, "key", "left").select(
        "key",
        F.coalesce("licence", "from.inherited").alias("licence"),
        "cosine",
        F.col("from.directory").alias("directory"),
    )


def page_licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of web pages; a page's path is its host and the path of its address."""
    path = F.regexp_replace(F.regexp_replace("url", r"^[a-zA-Z]+://", ""), r"[?#].*$", "")
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("key"), path.alias("path"), F.col("html").alias("text"))
    return licences(pages).withColumnRenamed("key", "page_id")
