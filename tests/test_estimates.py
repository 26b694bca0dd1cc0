"""The estimating queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from feedloom.operators import messages as M
from feedloom.plans import backlog, profiles
from feedloom.plans.inputs import Inputs


def _rel(a, b):
    return abs(a - b) / max(abs(b), 1e-9)


def test_distinct_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    fp = backlog.fingerprint(spark, folder).where(F.col("table_name").isNotNull() & (F.col("table_name") != ""))
    exact = {r[0]: r[1] for r in fp.groupBy("table_name").agg(F.countDistinct("sha_key")).collect()}
    est = {r["table_name"]: r["est_distinct"] for r in profiles.approx_distinct_fingerprints(spark, folder).collect()}
    assert set(est) == set(exact) and all(_rel(est[t], exact[t]) <= 0.05 for t in exact)
    recs = profiles.record_versions(spark, folder).groupBy("table_name").count().collect()
    est_r = {r["table_name"]: r["est_records"] for r in profiles.approx_distinct_records(spark, folder).collect()}
    assert all(_rel(est_r[r["table_name"]], r["count"]) <= 0.05 for r in recs)


def test_size_quantiles_within_two_percent(spark):
    folder = data_dir("sf0.01")
    p = M.routed(M.parse_envelopes(Inputs(spark, folder).messages_all))
    lengths = {}
    for r in p.select("table_name", F.length("raw").alias("n")).collect():
        lengths.setdefault(r["table_name"], []).append(r["n"])
    est = {r["table_name"]: (r["p50"], r["p90"], r["p99"]) for r in profiles.approx_size_quantiles(spark, folder).collect()}
    for t, vals in lengths.items():
        vals.sort()
        for q, e in zip((0.5, 0.9, 0.99), est[t]):
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert _rel(e, exact) <= 0.02, (t, q, e, exact)


def test_hot_records_meet_the_share_bounds(spark):
    folder = data_dir("sf0.01")
    rv = profiles.record_versions(spark, folder)
    totals = {r[0]: r[1] for r in rv.groupBy("table_name").agg(F.sum("n_messages")).collect()}
    share = {(r["table_name"], r["record_id"]): r["n_messages"] / totals[r["table_name"]] for r in rv.collect()}
    got = {(r["table_name"], r["record_id"]): r["est_messages"] for r in profiles.approx_hot_records(spark, folder).collect()}
    assert all(k in got for k, s in share.items() if s >= 0.01)
    assert all(share[k] >= 0.005 for k in got)
