"""Run configuration and run identity."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

# Envelope fields with a fixed meaning; every other envelope field is an extra that passes through.
KNOWN_ENVELOPE_FIELDS = ("entitydata", "entitylogicalname", "eventtype", "messageid")

# Columns every entity table starts with, in this order, and the two hash columns after the payload keys.
LEADING_COLUMNS = ("entitylogicalname", "eventtype", "message__id", "process__id", "load_ts")
HASH_COLUMNS = ("sha_key", "sha_key2")

# Side tables and the ledger, with their fixed column lists.
BAD_RECORDS = "bad_records"
DUPLICATE_RECORDS = "duplicate_records"
LEDGER = "load_ledger"
BAD_RECORDS_COLUMNS = ("entitystring", "process__id", "load_ts", "reason")
DUPLICATE_RECORDS_COLUMNS = (
    "entitystring", "process__id", "load_ts", "reason",
    "message__id", "entitylogicalname", "sha_key", "sha_key2",
)
LEDGER_COLUMNS = ("id", "date_", "process__id", "load_ts")

# Dispositions, in the order they are decided: the first that applies wins.
BAD_ENVELOPE = "bad_envelope"
NO_ENTITY = "no_entity"
BAD_PAYLOAD = "bad_payload"
DUP_BATCH = "dup_batch"
DUP_HISTORY = "dup_history"
LOADED = "loaded"
DISPOSITIONS = (BAD_ENVELOPE, NO_ENTITY, BAD_PAYLOAD, DUP_BATCH, DUP_HISTORY, LOADED)
BAD_DISPOSITIONS = (BAD_ENVELOPE, NO_ENTITY, BAD_PAYLOAD)
DUPLICATE_DISPOSITIONS = (DUP_BATCH, DUP_HISTORY)

# Prefix that marks the stored column of an extra envelope field, so it never clashes with a payload key.
EXTRA_FIELD_PREFIX = "env__"

LOAD_TS_FORMAT = "%Y-%m-%d %H:%M:%S"


@dataclass(frozen=True)
class IngestConfig:
    """What a load run needs to know besides its input.

    record_marker: the literal text that starts every envelope; lines are cut before each occurrence.
    max_batches: directories one run loads at most, oldest first.
    hash_mode: "canonical" (default, independent of other rows) or "positional" (the legacy rule).
    hash_extra_columns: envelope columns appended to the canonical fingerprint.
    write_threads: table writes of one run submitted concurrently as separate Spark jobs.
    null_token: when set, JSON null values are stored (and hashed in positional mode) as this text, as
        older loads did with ``"None"``; by default they stay SQL NULL.
    """

    record_marker: str = '{"entitydata":'
    max_batches: int = 3
    hash_mode: str = "canonical"
    hash_extra_columns: tuple[str, ...] = ("eventtype",)
    write_threads: int = 8
    null_token: str | None = None


@dataclass(frozen=True)
class RunContext:
    """Identity stamped on every row a run writes."""

    run_id: str
    load_ts: str = field(default_factory=lambda: datetime.now(timezone.utc).strftime(LOAD_TS_FORMAT))

    @staticmethod
    def for_directories(directories, load_ts: str | None = None, salt: str = "") -> "RunContext":
        """A run id derived from the chosen directories, so that a retry over the same input reuses it."""
        key = "feedloom-run:" + salt + "\n" + "\n".join(sorted(directories))
        run_id = str(uuid.uuid5(uuid.NAMESPACE_URL, key))
        if load_ts is None:
            return RunContext(run_id)
        return RunContext(run_id, load_ts)
