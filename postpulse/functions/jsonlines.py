"""JSON lines for the post wire: encoding posts and strictly decoding lines.

A wire line is one JSON object ``{"title": ..., "created_utc": ..., "text": ...}``.
Decoding keeps the three fields as variants so that their *types* can be
checked (a quoted ``created_utc`` is rejected, not coerced); of a repeated key
the last value counts.  A JSON parser stops after the first value and would
accept trailing garbage, so each line is parsed twice, as ``{"k": line}`` and
inside an array, ``{"k": [line]}``: what closes one of them early is an error
in the other.  Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status values of a decoded line.
OK, BLANK, REJECTED = "ok", "blank", "rejected"

# Reasons recorded for a rejected line.
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"
REASON_BAD_FIELD = "bad_field_type"

_STRING_TYPES = ("STRING", "VOID")
_NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def post_line(title, created_utc, text) -> Column:
    """Encode one post as a single-line JSON object (``to_json`` escapes line breaks)."""
    return F.to_json(
        F.struct(
            _col(title).alias("title"),
            _col(created_utc).cast("double").alias("created_utc"),
            _col(text).alias("text"),
        )
    )


def is_blank(line) -> Column:
    """True for an empty line or one of only (Unicode) white space."""
    return F.coalesce(_col(line), F.lit("")).rlike(r"(?U)^\s*$")


# Strict JSON; ``_bad`` holds the input when it does not parse under the schema.
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_IN_OBJECT = "k struct<title: variant, created_utc: variant, text: variant>, _bad string"
_IN_ARRAY = "other boolean, _bad string"


def _any_prefix(t: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | t.startswith(p)
    return cond


def decode_post_lines(df: DataFrame, line_col: str = "value") -> DataFrame:
    """Add ``status``, ``reason``, ``title``, ``created_utc`` and ``text`` decoded from a line column.

    ``status`` is 'blank' for an empty or white-space line, 'ok' for one JSON
    object whose title and text are absent, null or strings and whose
    created_utc is absent, null or a number, and 'rejected' otherwise.  The
    three values are null unless the status is 'ok'.

    Each parse runs once per line: the parsed values are columns of their own
    projection, which the optimizer keeps instead of inlining the parse into
    every condition that reads it.
    """
    raw = F.col(line_col)
    parsed = df.select(
        "*",
        F.from_json(F.concat(F.lit('{"k":'), raw, F.lit("}")), _IN_OBJECT, _JSON_OPTIONS).alias("_object"),
        F.from_json(F.concat(F.lit('{"k":['), raw, F.lit("]}")), _IN_ARRAY, _JSON_OPTIONS).alias("_array"),
        is_blank(raw).alias("_blank"),
    )
    post = F.col("_object.k")
    typed = parsed.select(
        "*",
        F.schema_of_variant(post.title).alias("_tt"),
        F.schema_of_variant(post.text).alias("_xt"),
        F.schema_of_variant(post.created_utc).alias("_ct"),
    )
    one_value = F.col("_array").isNotNull() & F.col("_array._bad").isNull()
    is_object = F.coalesce(F.ltrim(raw).startswith("{"), F.lit(False))
    is_post = post.isNotNull() & F.col("_object._bad").isNull()

    def string_or_missing(t: str) -> Column:
        return F.col(t).isNull() | F.col(t).isin(*_STRING_TYPES)

    number_or_missing = F.col("_ct").isNull() | (F.col("_ct") == "VOID") | _any_prefix(F.col("_ct"), _NUMBER_PREFIXES)
    fields_ok = string_or_missing("_tt") & string_or_missing("_xt") & number_or_missing
    reason = (
        F.when(F.col("_blank"), F.lit(None).cast("string"))
        .when(~one_value, F.lit(REASON_NOT_JSON))
        .when(is_post & fields_ok, F.lit(None).cast("string"))
        .when(is_post, F.lit(REASON_BAD_FIELD))
        .when(is_object, F.lit(REASON_NOT_JSON))
        .otherwise(F.lit(REASON_NOT_OBJECT))
    )
    judged = typed.select("*", reason.alias("reason"))
    status = F.when(F.col("_blank"), F.lit(BLANK)).when(F.col("reason").isNull(), F.lit(OK)).otherwise(F.lit(REJECTED))
    with_status = judged.select("*", status.alias("status"))
    ok = F.col("status") == OK
    return with_status.select(
        *df.columns,
        "status",
        "reason",
        F.when(ok, F.try_variant_get(post.title, "$", "string")).alias("title"),
        F.when(ok, F.try_variant_get(post.created_utc, "$", "double")).alias("created_utc"),
        F.when(ok, F.try_variant_get(post.text, "$", "string")).alias("text"),
    )
