"""Strict parsing of one JSON object per text, as built-in column expressions.

Spark's JSON reader ignores text after the first complete value, so ``{"a":1} x`` would parse. To reject
trailing text, the text is wrapped as ``[<text>,{<end marker>}]`` and parsed as an array of maps: the
result must hold exactly two elements, the first an object and the second the end marker. Anything that
closes the array early, adds elements or leaves junk behind fails that test. Names and strings must be
double-quoted and NaN / Infinity are rejected, as in strict JSON.

Values come out as text the way every stored column holds them: a string as its decoded text, an integer
as its digits, another number as the shortest text of its 64-bit double (``1.50`` gives ``1.5``,
``1e7`` gives ``1.0E7``), booleans as ``true`` / ``false``, objects and arrays as compact JSON, and JSON
null as SQL NULL. Strings and numbers may have any length; values may nest 1,000 levels
deep, which is as far as Spark writes them out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "maxStringLen": "2147483647",
    "maxNumLen": "2147483647",
    "mode": "PERMISSIVE",
}

WHITESPACE = " \t\r\n"

ENTRY_TYPE = "array<struct<key:string,value:string>>"

#: Session setting under which objects nested in a value may repeat a key while value types are read.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

#: Found in every JSON text with a number that Java may write too long: one with an exponent or 17 digits before the point.
MAY_HOLD_LONG_NUMBER = r":\s*-?([0-9.]+[eE]|[0-9]{17,}\.)"
LONG_NUMBER = r"\A-?[0-9]\.[0-9]{15,17}E[0-9]+\z"


def trim_ws(col: Column) -> Column:
    """Remove spaces, tabs, CR and LF at both ends.

    Looking for them takes long in a large text, so it is left out for those that begin and end with a brace.
    """
    return F.when(col.startswith("{") & col.endswith("}"), col).otherwise(F.trim(col, F.lit(WHITESPACE)))


#: Key of the object put after the text, the same for all texts, as the JSON reader remembers every name it has met.
END_KEY = "end"


def _end_value(text: Column) -> Column:
    """Value in the object put after the text. It is the text's own hash, which no text holds there."""
    return F.xxhash64(text).cast("string")


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(',{"' + END_KEY + '":"'), _end_value(text), F.lit('"}]'))


def _well_formed(parsed: Column, text: Column) -> Column:
    trimmed = trim_ws(text)
    ok = (
        (F.size(parsed) == 2)
        & F.get(parsed, 0).isNotNull()
        & F.coalesce(F.try_element_at(F.get(parsed, 1), F.lit(END_KEY)) == _end_value(text), F.lit(False))
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )
    return F.coalesce(ok, F.lit(False))


def _shortest(number: Column) -> Column:
    """The shortest text of the double that ``number``, a text like LONG_NUMBER, stands for.

    Java writes some doubles from 1e16 on with a digit too many (1e23 as 9.999999999999999E22).
    """
    double = number.cast("double")
    cut = F.regexp_replace(number, r"(\.[0-9]{15})[0-9]+E", "$1E")
    shorter = F.array(F.format_string("%.14E", double), F.format_string("%.15E", double), cut, F.format_string("%.16E", double), number)
    same = F.filter(shorter, lambda text: text.cast("double") == double)
    return F.regexp_replace(F.get(same, 0), r"(\.[0-9]+?)0*E\+?", "$1E")


def _with_short_numbers(entries: Column, text: Column) -> Column:
    """Entries whose numbers have no digit too many; the same characters in quotes are a string and stay."""
    def short(value: Column) -> Column:
        quoted = F.contains(text, F.concat(F.lit('"'), value, F.lit('"')))
        return F.when(value.rlike(LONG_NUMBER) & ~quoted, _shortest(value)).otherwise(value)

    corrected = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), short(e["value"]).alias("value")))
    return F.when(text.rlike(MAY_HOLD_LONG_NUMBER), corrected).otherwise(entries)


def with_strict_entries(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: entries (key, value text) of the single JSON object in column ``text``, in text order.

    ``out`` is NULL when the text is NULL or is not exactly one strict JSON object (white space around
    it allowed). Repeated keys are kept, in order. The parse result is materialized in its own column
    first, so the JSON text is parsed once per row however often the result is used.
    """
    tmp = "_" + out + "_parsed"
    staged = df.withColumn(tmp, F.from_json(_wrapped(F.col(text)), "array<map<string,string>>", STRICT_JSON_OPTIONS))
    entries = _with_short_numbers(F.map_entries(F.get(F.col(tmp), 0)), F.col(text))
    return staged.withColumn(out, F.when(_well_formed(F.col(tmp), F.col(text)), entries)).drop(tmp)


def with_last_wins(df: DataFrame, entries: str, out: str, lower_keys: bool) -> DataFrame:
    """Add ``out``: one entry per key of ``entries``, the last in text order winning, sorted by key.

    With ``lower_keys`` the keys are lower-cased first, so ``{"A":1,"a":2}`` gives ``a = "2"``.
    Entries whose keys all differ, as nearly always, are only sorted.
    """
    tmp = "_" + out + "_sorted"

    def key(e: Column) -> Column:
        return (F.lower(e["key"]) if lower_keys else e["key"]).alias("key")

    staged = df.withColumn(tmp, F.sort_array(F.transform(F.col(entries), lambda e: F.struct(key(e), e["value"].alias("value")))))
    differ = F.size(F.array_distinct(F.col(tmp)["key"])) == F.size(tmp)
    return staged.withColumn(out, F.when(differ, F.col(tmp)).otherwise(_last_of_each(F.col(entries), key))).drop(tmp)


def _last_of_each(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The last entry of each key, sorted by key.

    Sorting by (key, position) and keeping the last entry of each key costs n log n per object.
    """
    ordered = F.sort_array(F.transform(entries, lambda e, i: F.struct(key(e), i.alias("pos"), e["value"].alias("value"))))
    following = F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0)))
    flagged = F.zip_with(
        ordered,
        F.concat(following, F.array(F.lit(None).cast("struct<key:string,pos:int,value:string>"))),
        lambda cur, nxt: F.struct(
            cur["key"].alias("key"),
            cur["value"].alias("value"),
            (cur.isNotNull() & (nxt.isNull() | (nxt["key"] != cur["key"]))).alias("keep"),
        ),
    )
    # zip_with pads the shorter array with NULL, so an empty object yields one NULL element to drop.
    return F.transform(
        F.filter(flagged, lambda e: F.coalesce(e["keep"], F.lit(False))),
        lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")),
    )


def with_strict_typed_entries(df: DataFrame, text: str, out: str, known: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: entries (key, value = JSON type) of the single strict JSON object in ``text``.

    Entries keep text order; the type is one of string, integer, decimal, boolean, null, object, array;
    ``out`` is NULL when the text is not
    one strict JSON object. The values are read as VARIANT, whose schema names the JSON type. Spark does so for a
    text with a repeated key inside a value only while the session has REPEATED_KEYS set to true; else ``out`` is NULL.
    So it is for a text that holds no keys but those in ``known``, whose types are not asked for.
    """
    tmp_v, tmp_t = "_" + out + "_variant", "_" + out + "_text"
    staged = with_strict_entries(df, text, tmp_t)
    asked = F.when(F.exists(tmp_t, lambda e: ~e["key"].isin(*known)), F.col(text)) if known else F.col(text)
    staged = staged.withColumn(tmp_v, F.from_json(_wrapped(asked), "array<map<string,variant>>", STRICT_JSON_OPTIONS))
    typed = F.zip_with(
        F.map_entries(F.get(F.col(tmp_v), 0)),
        F.col(tmp_t),
        lambda v, t: F.struct(
            v["key"].alias("key"), _type_name(F.schema_of_variant(v["value"]), t["value"]).alias("value")
        ),
    )
    return staged.withColumn(out, F.when(F.col(tmp_t).isNotNull(), typed)).drop(tmp_v, tmp_t)


def _type_name(variant_type: Column, value_text: Column) -> Column:
    return (
        F.when(value_text.isNull() | (variant_type == "VOID"), F.lit("null"))
        .when(variant_type == "STRING", F.lit("string"))
        .when(variant_type == "BOOLEAN", F.lit("boolean"))
        .when(variant_type.startswith("OBJECT"), F.lit("object"))
        .when(variant_type.startswith("ARRAY"), F.lit("array"))
        .when(value_text.rlike(r"^-?[0-9]+$"), F.lit("integer"))
        .otherwise(F.lit("decimal"))
    )
