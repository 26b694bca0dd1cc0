"""Content fingerprints of messages, the key of duplicate detection.

canonical (default): write a text x as ``-`` when NULL, else as ``<code points>:<x>``. Join, for each
lower-cased key in code point order, ``<key>=<value>`` with both parts written that way, with ``||``
between pairs, then append ``##<value>`` for each extra column (by default eventtype). sha_key is the
lower-case hex SHA-256 of that text. It depends on the message alone: not on other rows, key order,
JSON white space or the message id.

positional (legacy): over the table's run-wide sorted key union, each message's value text (empty text
for a missing key, NULL values skipped with their separator), then the raw payload text, joined with
``||``. It changes when other messages of the run bring new keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def written(x: Column) -> Column:
    """``-`` for NULL, else ``<length in code points>:<text>``."""
    return F.coalesce(F.concat(F.length(x).cast("string"), F.lit(":"), x), F.lit("-"))


def canonical_text(entries: Column, extras: Sequence[Column]) -> Column:
    """sha_key2 of the canonical mode; ``entries`` are unique lower-cased keys sorted by key."""
    pairs = F.array_join(
        F.transform(entries, lambda e: F.concat(F.length(e["key"]).cast("string"), F.lit(":"), e["key"], F.lit("="), written(e["value"]))),
        "||",
    )
    parts = [pairs] + [F.concat(F.lit("##"), written(c)) for c in extras]
    return F.concat(*parts)


def positional_text(payload: Column, key_union: Column, raw_payload: Column) -> Column:
    """sha_key2 of the positional mode; ``payload`` is a map, ``key_union`` the table's sorted keys."""
    values = F.transform(
        key_union,
        lambda k: F.when(F.map_contains_key(payload, k), F.element_at(payload, k)).otherwise(F.lit("")),
    )
    return F.concat_ws("||", values, raw_payload)


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(text, 256)
