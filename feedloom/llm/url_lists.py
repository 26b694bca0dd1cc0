"""Judge web captures by the URL lists that were in force on the day of the fetch.

List entries are dated: a scope, a domain or a path below a host, is added to a list and may be removed and added again.
They become intervals of days, and a capture is matched with the intervals of all scopes it falls under that hold its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[^?#]*?://[^/?#]*/([^?#]*)"
ADDED, REMOVED = "add", "remove"


def url_scopes(url: Column) -> Column:
    """Every scope a URL falls under: its host, the domains above it, and the host with each leading part of the path."""
    host = F.lower(F.rtrim(F.regexp_extract(url, HOST, 1), F.lit(".")))
    names = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda s: s != "")
    domains = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.slice(steps, 1, i + 1)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def month_of(day: Column) -> Column:
    return F.trunc(day, "month")


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (list, scope, day, action) into (list, scope, since, until); until is exclusive, null if open.

    Entries with a null or another action than add and remove are ignored. Of several entries for one scope and day, a
    removal wins. Days are ordered within months and months within a scope, so a busy scope is dealt over many tasks.
    """
    known = entries.where(F.col("action").isin(ADDED, REMOVED)).dropna(subset=["list", "scope", "day"])
    scope = F.lower(F.rtrim(F.regexp_extract("scope", "^[^/]*", 0), F.lit(".")))
    scope = F.concat(scope, F.regexp_extract("scope", "/.*?(?=/*$)", 0))
    days = known.select("list", scope.alias("scope"), F.col("day").cast("date").alias("day"), "action")
    days = days.groupBy("list", "scope", "day").agg((F.max("action") == ADDED).alias("listed"))
    days = days.withColumn("month", month_of(F.col("day")))
    months = days.groupBy("list", "scope", "month").agg(F.min("day").alias("first"))
    months = months.select("list", "scope", "month", F.lead("first").over(Window.partitionBy("list", "scope").orderBy("month")).alias("later"))
    following = F.lead("day").over(Window.partitionBy("list", "scope", "month").orderBy("day"))
    days = days.withColumn("following", following).join(months, ["list", "scope", "month"])
    return days.where("listed").select("list", "scope", F.col("day").alias("since"), F.coalesce("following", "later").alias("until"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", day_col: str = "fetched") -> DataFrame:
    """One row per distinct id of captures: ``listed`` (was it on any list when fetched), ``lists`` and ``scopes`` that
    matched, sorted, and ``since``, the day from which the first of them had held.

    A capture with a null or malformed URL or without a day is on no list. Rows that repeat an id are judged together.
    Other columns are ignored.
    """
    source = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(day_col).cast("date").alias("day"))
    scoped = source.where("day is not null").select("id", "day", month_of(F.col("day")).alias("month"), F.explode(url_scopes(F.col("url"))).alias("scope"))

    # Long intervals are repeated for each month in which anything was fetched, so that the join has equal keys.
    first, last = source.agg(month_of(F.min("day")), month_of(F.max("day"))).first()
    begin = month_of(F.greatest("since", F.lit(first)))
    end = month_of(F.least(F.coalesce("until", F.lit(last)), F.lit(last)))
    monthly = entry_intervals(entries).where(begin <= end).withColumn("month", F.explode(F.sequence(begin, end, F.expr("interval 1 month"))))
    held = scoped.join(monthly, ["scope", "month"]).where("since <= day and (until is null or day < until)")
    found = held.groupBy("id").agg(
        F.sort_array(F.collect_set("list")).alias("lists"), F.sort_array(F.collect_set("scope")).alias("scopes"), F.min("since").alias("since")
    )
    none = F.array().cast("array<string>")
    out = source.select("id").distinct().join(found, "id", "left")
    return out.select(F.col("id").alias(id_col), F.col("lists").isNotNull().alias("listed"), F.coalesce("lists", none).alias("lists"), F.coalesce("scopes", none).alias("scopes"), "since")
