"""Find credentials in texts: known forms by pattern, unknown ones by how random their characters look.

Known forms are assignments to a name such as ``password``, access keys and long hexadecimal strings. Any other
unbroken run of encoding characters is tested for randomness: an encoding is inferred from the characters it uses,
and three tests compare the run with ordinary text (how evenly the alphabet is used, how often the kind of character
changes, how strongly neighbours resemble each other). A run counts as random only as far as all three agree; the third
says nothing about alphabets without both cases and digits, since neighbours hardly resemble each other there. The
runs of one text are then judged together, so that of the reported ones at most a given share is expected to be
ordinary text; longer runs get more of that allowance, since the tests say little about short ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import sliced

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: What is left of a run without the signs of either base64 alphabet.
PARTS = (re.compile(r"[A-Za-z0-9+/]{20,}"), re.compile(r"[A-Za-z0-9_-]{20,}"))
#: Finds every text in which one of the patterns above can give a result.
ANY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}|AKIA[A-Z0-9]{12}|[A-Za-z0-9+/_-]{20}"""

KINDS = ("assign", "access", "hex", "random")
MIN_VALUE, MIN_ACCESS = 8, 16

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "hex upper": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "lower and digits": DIGITS + LOWER,
    "upper and digits": DIGITS + UPPER,
    "letters and digits": DIGITS + UPPER + LOWER,
    "base64": DIGITS + UPPER + LOWER + "+/",
    "base64 for urls": DIGITS + UPPER + LOWER + "-_",
}

#: Ordinary text: chance that two of its letters agree, that the kind of character changes from one to the next, and
#: the correlation of neighbours when capitals, small letters and digits share one scale.
TEXT_AGREE, TEXT_CHANGE, TEXT_SERIAL = 0.066, 0.2, 0.6
FALSE_SHARE = 0.01

SPANS = "array<struct<kind: string, start: int, value_start: int, end: int>>"


def encoding_of(run: str) -> str | None:
    """The smallest known alphabet that holds all characters; None for digits only, which have no ordinary text."""
    used = set(run)
    if used <= set(DIGITS):
        return None
    return next((name for name, alphabet in ENCODINGS.items() if used <= set(alphabet)), None)


def parts_of(start: int, run: str) -> list[tuple[int, int]]:
    """Where to test a run that starts at start: as a whole, or if no alphabet holds it, every long enough part that one
    of the base64 alphabets holds. Parts of different alphabets may overlap."""
    if encoding_of(run) or set(run) <= set(DIGITS):
        return [(start, start + len(run))]
    return sorted({(start + m.start(), start + m.end()) for part in PARTS for m in part.finditer(run)})


def normal_below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def binomial_above(n: int, p: float, k: int) -> float:
    """Chance of k or more successes in n trials."""
    if n > 500:
        return normal_below((n * p - k + 0.5) / math.sqrt(n * p * (1 - p)))
    return min(1.0, sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1)))


def text_chance(run: str, encoding: str) -> float:
    """Chance that ordinary text would look at least as random as run to each of the tests: their largest."""
    alphabet = ENCODINGS[encoding]
    n, k = len(run), len(alphabet)
    uneven = k / n * sum(c * c for c in Counter(run).values()) - n
    excess = n * (k * max(TEXT_AGREE, 1.7 / k) - 1)
    even = normal_below((uneven - (k - 1) - excess) / math.sqrt(2 * (k - 1) + 4 * excess))

    kinds = ["a" if c in LOWER else "A" if c in UPPER else "0" if c in DIGITS else "-" for c in run]
    changes = binomial_above(n - 1, TEXT_CHANGE, sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)))
    if k < 62:
        return max(even, changes)

    place = {c: i - (k - 1) / 2 for i, c in enumerate(alphabet)}
    x = [place[c] for c in run]
    serial = sum(a * b for a, b in zip(x, x[1:], strict=False)) / (n - 1) / ((k * k - 1) / 12)
    return max(even, changes, normal_below((serial - TEXT_SERIAL) * math.sqrt(n - 1)))


def random_runs(runs: list[str], false_share: float = FALSE_SHARE) -> list[bool]:
    """Which of a text's runs are random, with the expected share of ordinary text among them held to false_share.

    Benjamini and Hochberg's step-up rule on chances weighted by length.
    """
    found = [(i, encoding_of(r)) for i, r in enumerate(runs)]
    tested = [(i, text_chance(runs[i], e)) for i, e in found if e]
    if not tested:
        return [False] * len(runs)
    mean = sum(len(runs[i]) for i, _ in tested) / len(tested)
    ranked = sorted((p * mean / len(runs[i]), i) for i, p in tested)
    last = max((k for k, (p, _) in enumerate(ranked, 1) if p <= false_share * k / len(ranked)), default=0)
    chosen = {i for _, i in ranked[:last]}
    return [i in chosen for i in range(len(runs))]


def find_secrets(text: str, false_share: float = FALSE_SHARE) -> list[dict]:
    """Spans of all credentials by start, then kind; value_start is where the part to hide begins."""
    spans = [("assign", m.start(), m.start(2), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    spans += [("access", m.start(), m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [("hex", m.start(), m.start(), m.end()) for m in HEX.finditer(text)]
    known = sorted((s[1], s[3]) for s in spans)
    runs, k, reach = [], 0, 0
    for m in RUN.finditer(text):
        while k < len(known) and known[k][0] < m.end():
            reach = max(reach, known[k][1])
            k += 1
        if reach <= m.start():
            runs += parts_of(m.start(), m[0])
    end = 0
    for (a, b), is_random in zip(runs, random_runs([text[a:b] for a, b in runs], false_share), strict=True):
        if is_random and a < end:  # overlapping parts are one secret
            a, b = spans.pop()[1], max(b, end)
        if is_random:
            spans.append(("random", a, a, b))
            end = b
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "value_start", "end"), s, strict=True)) for s in spans]


def hide(text: str, spans: list[dict], mark: str) -> str:
    """Put mark in place of every secret value; overlapping values are hidden as one."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: s["value_start"]):
        if s["value_start"] >= at:
            out += [text[at : s["value_start"]], mark]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = FALSE_SHARE, mark: str = "[secret]"
) -> DataFrame:
    """One row per row of docs: its id, ``spans`` (positions in code points) and ``clean_text`` without the secrets.

    A null or empty text has no spans and stays as it is. Repeated rows each give a row; other columns are ignored.
    """
    key = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("value_start", pa.int32()), ("end", pa.int32())]))
        for batch in sliced(batches, "text"):
            texts = batch.column("text")
            spans: list[list[dict]] = [[]] * batch.num_rows
            hits = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, ANY), False)).to_pylist()
            clean = {}
            for i in hits:
                text = texts[i].as_py()
                spans[i] = find_secrets(text, false_share)
                if spans[i]:
                    clean[i] = hide(text, spans[i], mark)
            if clean:
                changed = pa.array([i in clean for i in range(batch.num_rows)])
                texts = pc.replace_with_mask(texts, changed, pa.array(list(clean.values()), texts.type))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind), texts], ["id", "spans", "clean_text"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = found.mapInArrow(scan, f"id {key}, spans {SPANS}, clean_text string")
    return found.select(F.col("id").alias(id_col), "spans", "clean_text")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and their positions as text and as a digest of the known forms."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [number(kind) for kind in KINDS]
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[3]
    )
