"""Physical plan checks: classification stays in the JVM, shuffles no texts, and prunes history columns."""

import contextlib
import io

from conftest import data_dir
from feedloom.operators import classify
from feedloom.operators import messages as M
from feedloom.plans import backlog, profiles
from feedloom.plans.inputs import Inputs
from feedloom.sources.tables import session_setting


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_classification_plan(spark):
    plan = _plan(backlog.classify_messages(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Window" not in plan and "from_json" not in plan
    history_scans = [line for line in plan.splitlines() if "ReadSchema: struct<sha_key:string>" in line]
    assert len(history_scans) == 2


def test_first_messages_are_found_without_shuffling_texts(spark):
    parsed = backlog.parsed_once(Inputs(spark, data_dir("sf0.01")).parsed_pending)
    plan = _plan(classify.first_by_id(parsed, "batch_dir", list(M.POSITION)))
    assert "partial_min" in plan and "Window" not in plan
    shuffled = [part.split("\n")[1] for part in plan.split("\n\n") if ") Exchange\n" in part]
    assert shuffled and not any("raw#" in columns for columns in shuffled)


def test_partitions_grow_with_the_text(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert M.partitions_for(spark, 0) == least
    assert M.partitions_for(spark, 100 * 10**12) > 700_000
    assert M.partitions_for(spark, 1 << 30) >= 32  # the parsed rows of a task are sorted, which must fit into its memory


def test_flatten_broadcasts_only_the_counted_column_list(spark):
    plan = _plan(backlog.flatten_payload(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan


def test_positional_fingerprints_are_made_without_shuffling_texts(spark):
    # Stored first, as the audit does, so that the plan has only the shuffles of this step.
    parsed = backlog.parsed_once(Inputs(spark, data_dir("sf0.01")).parsed_pending, "payload", "entitydata")
    named = parsed.where("payload_ok and table_name is not null")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = _plan(profiles.positional_keys(named))
    shuffled = [part.split("\n")[1] for part in plan.split("\n\n") if ") Exchange\n" in part]
    assert shuffled and not any("entitydata#" in columns for columns in shuffled)
