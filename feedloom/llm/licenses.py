"""Find the licence that each file of a source tree is under.

Lines of all files, runs of as many words as a template has, and the whole text of licence files are compared with
licence templates by the cosine of their TF-IDF vectors. The runs find notices that are spread over several lines or lie
inside a long one. Only units that hold one of a template's weightiest words can be similar enough, so most are put aside
before any vector is built. A file that names no licence inherits that of the nearest directory above it with a licence
file; if that file's licence is unknown, so is the one inherited.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_COSINE = 0.7
LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)[^/]*$"

#: Files that are about the licence of their folder even if no template is like them.
UNKNOWN_LICENSE = r"(?i)(^|/)(un)?(licen[cs]e|copying)([.](txt|md|rst|html?))?$"


def terms(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def parent(path: Column) -> Column:
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def template_vectors(files: DataFrame, templates: DataFrame) -> tuple[DataFrame, float]:
    """(license, term, weight, idf) with weights of length 1 for each template, and the idf of a word in no file.

    How rare a template's word is, is counted over all files.
    """
    counts = templates.dropna(subset=["license", "text"]).select("license", F.explode(terms(F.col("text"))).alias("term"))
    counts = counts.groupBy("license", "term").agg(F.count("*").alias("tf"))
    vocabulary = F.lit([r[0] for r in counts.select("term").distinct().orderBy("term").collect()]).cast("array<string>")
    used = files.select(F.explode(F.array_intersect(terms(F.col("text")), vocabulary)).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    n = files.count()
    idf = F.log((F.lit(n) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 0.01
    weighted = counts.join(used, "term", "left").withColumn("idf", idf).withColumn("weight", F.col("tf") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("license")))
    return weighted.select("license", "term", (F.col("weight") / length).alias("weight"), "idf"), math.log(n + 1) + 0.01


def needed_terms(vectors: DataFrame, least: float) -> list[str]:
    """Words of which every text with a cosine of at least least to some template holds one.

    A template's words are taken by falling weight until those left are too light to reach the cosine by themselves.
    """
    lighter = Window.partitionBy("license").orderBy("weight", "term").rowsBetween(Window.unboundedPreceding, 0)
    needed = vectors.withColumn("rest", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(lighter)))
    return [r[0] for r in needed.where(F.col("rest") >= least - 1e-9).select("term").distinct().orderBy("term").collect()]


def file_licenses(files: DataFrame, templates: DataFrame, least: float = LEAST_COSINE, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per distinct path: its ``license``, the ``cosine`` to the template, and ``found_in``: the path itself or the
    licence file that it is inherited from; all null if there is none.

    files has a path with slashes and a text; templates has license and text, a list of modest size. Null paths give no
    row. A null or empty text names no licence, but the file may inherit one. Of equally similar licences the last by
    name is taken. Other columns are ignored.
    """
    source = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where("path is not null")
    vectors, rare = template_vectors(source, templates)
    vectors = vectors.persist()
    needed = needed_terms(vectors, least)
    sizes = [r[0] for r in templates.select(F.size(terms(F.col("text"))).alias("n")).where("n > 0").distinct().orderBy("n").collect()]
    own = named_licenses(source, vectors, needed, sizes, rare, least) if needed else None
    paths = source.select("path").distinct()
    if own is None:
        return paths.select("path", *[F.lit(None).cast(t).alias(c) for c, t in (("license", "string"), ("cosine", "double"), ("found_in", "string"))])

    given = own.where(F.col("path").rlike(LICENSE_FILE)).withColumn("found_in", F.col("path"))
    unknown = paths.where(F.col("path").rlike(UNKNOWN_LICENSE))
    by_folder = given.unionByName(unknown, allowMissingColumns=True).groupBy(parent(F.col("path")).alias("folder"))
    by_folder = by_folder.agg(F.max(F.struct("cosine", "license", "found_in")).alias("given"))  # nulls come first
    steps = F.split("path", "/")
    above = F.transform(steps, lambda _, i: F.struct(i.alias("depth"), F.array_join(F.slice(steps, 1, i), "/").alias("folder")))
    bare = paths.join(own, "path", "left_anti").select("path", F.inline(above))
    inherited = bare.join(by_folder, "folder").groupBy("path").agg(F.max_by("given", "depth").alias("given"))
    known = own.withColumn("found_in", F.col("path")).unionByName(inherited.select("path", "given.license", "given.cosine", "given.found_in"))
    return paths.join(known, "path", "left")


def named_licenses(files: DataFrame, vectors: DataFrame, needed: list[str], sizes: list[int], rare: float, least: float) -> DataFrame:
    """(path, license, cosine) of the files with a line, a run of words, or of licence files the text, that is similar to a
    template. Runs have one of the given sizes and begin an eighth of it apart."""
    lines = F.concat(F.split("text", "\n"), F.when(F.col("path").rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>")))
    holds = r"(?iu)(?<![\p{L}\p{N}])(" + "|".join(needed) + r")(?![\p{L}\p{N}])"

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)), F.lit(max(1, n // 8)))
        return F.transform(starts, lambda i: F.array_join(F.slice("words", i, n), " "))

    files = files.where(F.col("text").rlike(holds)).withColumn("words", terms(F.col("text")))
    units = files.select("path", F.posexplode(F.concat(lines, *map(runs, sizes))).alias("unit", "line")).where(F.col("line").rlike(holds))
    counts = units.select("path", "unit", F.explode(terms(F.col("line"))).alias("term")).groupBy("path", "unit", "term").agg(F.count("*").alias("tf"))
    rarity = vectors.select("term", "idf").distinct()
    weighted = counts.join(rarity, "term", "left").withColumn("own", F.col("tf") * F.coalesce("idf", F.lit(rare))).drop("idf")
    lengths = weighted.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"))
    dots = weighted.join(vectors.drop("idf"), "term").groupBy("path", "unit", "license").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    scored = dots.join(lengths, ["path", "unit"]).withColumn("cosine", F.round(F.col("dot") / F.col("length"), 9)).where(F.col("cosine") >= least)
    best = scored.groupBy("path").agg(F.max(F.struct("cosine", "license")).alias("best"))
    return best.select("path", "best.license", "best.cosine")
