"""Safe, stable storage names for tables and columns.

A lower-cased name is kept when it matches ``[a-z_][a-z0-9_]*`` and is not reserved. Otherwise it becomes
``x_`` + the name with every character outside ``[a-z0-9_]`` replaced by ``_`` + ``_`` + the first eight
hex digits of the SHA-256 of the name. The rule depends on the name alone, so it is stable across runs.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.config import (
    BAD_RECORDS,
    DUPLICATE_RECORDS,
    EXTRA_FIELD_PREFIX,
    HASH_COLUMNS,
    KNOWN_ENVELOPE_FIELDS,
    LEADING_COLUMNS,
    LEDGER,
)

PLAIN_NAME = "[a-z_][a-z0-9_]*"

# Names no entity table may take: the side tables and the ledger.
RESERVED_TABLE_NAMES = (BAD_RECORDS, DUPLICATE_RECORDS, LEDGER)

# Names no payload key may take as a column: envelope, lineage and hash columns.
RESERVED_COLUMN_NAMES = tuple(sorted(set(KNOWN_ENVELOPE_FIELDS + LEADING_COLUMNS + HASH_COLUMNS)))


def _safe_expr(name: Column, reserved: tuple[str, ...], reserved_prefix: str | None) -> Column:
    legal = name.rlike(rf"\A{PLAIN_NAME}\z") & ~name.isin(*reserved)
    if reserved_prefix:
        legal = legal & ~name.startswith(reserved_prefix)
    hashed = F.concat(
        F.lit("x_"),
        F.regexp_replace(name, "[^a-z0-9_]", "_"),
        F.lit("_"),
        F.substring(F.sha2(name, 256), 1, 8),
    )
    return F.when(name.isNull(), F.lit(None)).when(legal, name).otherwise(hashed)


def storage_table(table_name: Column) -> Column:
    """Table a lower-cased entity name is stored in."""
    return _safe_expr(table_name, RESERVED_TABLE_NAMES, None)


def storage_column(key: Column) -> Column:
    """Column a lower-cased payload key is stored in."""
    return _safe_expr(key, RESERVED_COLUMN_NAMES, EXTRA_FIELD_PREFIX)


def storage_extra_column(field_name: Column) -> Column:
    """Column an extra envelope field is stored in: ``env__`` + its lower-cased name if that is legal, else made safe."""
    name = F.lower(field_name)
    safe = _safe_expr(name, RESERVED_COLUMN_NAMES, EXTRA_FIELD_PREFIX)
    return F.when(safe == name, F.concat(F.lit(EXTRA_FIELD_PREFIX), name)).otherwise(safe)


def safe_name_py(name: str, reserved: tuple[str, ...] = (), reserved_prefix: str | None = None) -> str:
    """The same rule in plain Python, for names built on the Spark driver (table DDL, tests)."""
    if re.fullmatch(PLAIN_NAME, name) and name not in reserved and not (reserved_prefix and name.startswith(reserved_prefix)):
        return name
    digest = hashlib.sha256(name.encode("utf-8")).hexdigest()[:8]
    return "x_" + re.sub(r"[^a-z0-9_]", "_", name) + "_" + digest
