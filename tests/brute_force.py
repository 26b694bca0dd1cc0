"""A plain-Python classifier of landing messages, written independently of Spark, for comparisons."""

from __future__ import annotations

import hashlib
import json
import math
import re

MARKER = '{"entitydata":'
WS = " \t\r\n"
KNOWN = ("entitydata", "entitylogicalname", "eventtype", "messageid")


class _Bad(ValueError):
    pass


def _reject_constant(name):
    raise _Bad(name)


def _java_double(x: float) -> str:
    """Text of a double as Java's Double.toString prints it."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        r = repr(x)
        if "e" in r or "E" in r:
            r = format(x, "f")
        return r if "." in r else r + ".0"
    digits, exp = _shortest_digits(a)
    mant = digits[0] + "." + (digits[1:] or "0")
    return ("-" if x < 0 else "") + mant + "E" + str(exp)


def _shortest_digits(a: float) -> tuple[str, int]:
    r = repr(a)
    m = re.match(r"^(\d+)(?:\.(\d*))?(?:e([+-]?\d+))?$", r)
    whole, frac, e = m.group(1), m.group(2) or "", int(m.group(3) or 0)
    digits = (whole + frac).lstrip("0")
    exp = e + len(whole) - 1 - (len(whole + frac) - len((whole + frac).lstrip("0")))
    return digits.rstrip("0") or "0", exp


class _Num:
    def __init__(self, text, is_int):
        self.text, self.is_int = text, is_int


def _loads(text: str):
    return json.loads(
        text,
        object_pairs_hook=lambda pairs: ("obj", pairs),
        parse_float=lambda s: _Num(s, False),
        parse_int=lambda s: _Num(s, True),
        parse_constant=_reject_constant,
    )


def _compact(v) -> str:
    if isinstance(v, tuple) and v and v[0] == "obj":
        d = {}
        for k, x in v[1]:
            d[k] = x
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in d.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if isinstance(v, _Num):
        return str(int(v.text)) if v.is_int else _java_double(float(v.text))
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    return json.dumps(v, ensure_ascii=False)


def value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return _compact(v)


def strict_object(text):
    """Pairs (key, value) of the single JSON object in text, in order, or None."""
    if text is None or text.strip(WS) == "":
        return None
    try:
        v = _loads(text.strip(WS))
    except (ValueError, _Bad, RecursionError):
        return None
    if not (isinstance(v, tuple) and v and v[0] == "obj"):
        return None
    return v[1]


def split_line(value: str):
    parts, start = [], 0
    idx = value.find(MARKER, 1)
    while idx != -1:
        parts.append(value[start:idx])
        start = idx
        idx = value.find(MARKER, idx + 1)
    parts.append(value[start:])
    kept = [p.strip(WS) for p in parts]
    return [p for p in kept if p != ""]


def _written(x):
    return "-" if x is None else f"{len(x)}:{x}"


def classify(messages, history):
    """messages: dicts with file_path, batch_dir, line_no, piece_no, raw; history: {(table, sha_key)}."""
    out = {}
    competing = []
    for m in messages:
        key = (m["file_path"], m["line_no"], m["piece_no"])
        env = strict_object(m["raw"])
        if env is None:
            out[key] = ("bad_envelope", None, None)
            continue
        fields = {}
        for k, v in env:
            fields[k] = value_text(v)
        name = fields.get("entitylogicalname")
        payload = strict_object(fields.get("entitydata"))
        sha = None
        if payload is not None:
            norm = {}
            for k, v in payload:
                norm[k.lower()] = value_text(v)
            text = "||".join(_written(k) + "=" + _written(norm[k]) for k in sorted(norm)) + "##" + _written(fields.get("eventtype"))
            sha = hashlib.sha256(text.encode("utf-8")).hexdigest()
        if name is None or name == "":
            out[key] = ("no_entity", None, sha)
            continue
        table = name.lower()
        if payload is None:
            out[key] = ("bad_payload", table, None)
            continue
        mid = fields.get("messageid")
        order = (m["batch_dir"], mid is not None, mid or "", m["raw"], m["file_path"], m["line_no"], m["piece_no"])
        competing.append((table, sha, order, key))
    first = {}
    for table, sha, order, key in competing:
        g = (table, sha)
        if g not in first or order < first[g][0]:
            first[g] = (order, key)
    for table, sha, order, key in competing:
        if first[(table, sha)][1] != key:
            out[key] = ("dup_batch", table, sha)
        elif (table, sha) in history:
            out[key] = ("dup_history", table, sha)
        else:
            out[key] = ("loaded", table, sha)
    return out


def json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, _Num):
        return "integer" if v.is_int else "decimal"
    if isinstance(v, list):
        return "array"
    return "object"


def parsed_messages(messages):
    """Per message: envelope fields (or None), normalized payload {key: text} (or None), payload types."""
    out = []
    for m in messages:
        env = strict_object(m["raw"])
        rec = dict(m, envelope=None, payload=None, types=None, extra_types=None)
        if env is not None:
            fields, types = {}, {}
            for k, v in env:
                fields[k] = value_text(v)
                types[k] = json_type(v)
            rec["envelope"] = fields
            rec["extra_types"] = {k: t for k, t in types.items() if k not in KNOWN}
            pl = strict_object(fields.get("entitydata"))
            if pl is not None:
                norm, ptypes = {}, {}
                for k, v in pl:
                    norm[k.lower()] = value_text(v)
                    ptypes[k.lower()] = json_type(v)
                rec["payload"], rec["types"] = norm, ptypes
        out.append(rec)
    return out
