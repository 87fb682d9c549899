"""Strict decoding and encoding of transaction event XML messages.

A message is one XML document whose root element names the event class and whose children are
the six transaction fields, each at most once.  Spark's ``from_xml`` does the XML work (entity
decoding, CDATA, well-formedness) inside the JVM; the strict rules it does not enforce on its own
are added as built-in column expressions:

* every field is parsed as ``array<string>`` so a repeated element shows up as size > 1;
* unknown elements are collected into a wildcard column;
* surrounding white space is kept, so text is returned exactly as sent;
* comments, processing instructions and CDATA sections are taken out, and what is left must be one
  root element of that name, with the six fields and no text beside them, and no DOCTYPE;
* numbers must be an optional sign and ASCII digits that fit the target type.

``decode`` evaluates ``from_xml`` and the rule checks once per message: each result is produced
by a generator (``inline``), so the optimizer cannot copy them into later filters and projections.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.schemas import ROOT_TAG, TRANSACTION, TRANSACTION_FIELDS

_WILDCARD = "xs_any"
_CORRUPT = "_corrupt_record"

# Raw parse shape: each field as a list of texts, plus unknown elements and unparseable input.
_PARSE_SCHEMA = T.StructType(
    [T.StructField(f, T.ArrayType(T.StringType())) for f in TRANSACTION_FIELDS]
    + [
        T.StructField(_WILDCARD, T.ArrayType(T.StringType())),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "wildcardColName": _WILDCARD,
    "columnNameOfCorruptRecord": _CORRUPT,
}

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_FIELD_ALTERNATION = "|".join(TRANSACTION_FIELDS)
# One of the six fields, by its exact name, holding text only.
_FIELD_ELEMENT = r"<(" + _FIELD_ALTERNATION + r")(?:\s[^>]*)?(?:/>|>[^<]*</\1\s*>)"

DECODED_FIELDS = TRANSACTION_FIELDS + ["ok", "error"]


_DECLARATION = r"(?s)^(?:<\?xml\s[^>]*\?>)?\s*"
#: What has no say in a document's structure.  A CDATA section is text and leaves a letter behind.
_ASIDES = r"(?s)<!\[(C)DATA\[.*?\]\]>|<!--.*?-->|<\?(?!xml\s).*?\?>"


def _structure(xml: Column) -> Column:
    """The message without comments, instructions and the content of CDATA sections."""
    return F.when(xml.contains("<!") | (F.locate("<?", xml, 2) > 0), F.regexp_replace(xml, _ASIDES, "$1")).otherwise(xml)


def _document_pattern(root_tag: str) -> str:
    """Regex of a whole document: optional declaration, one root element, nothing after it."""
    root = re.escape(root_tag)
    return _DECLARATION + "<" + root + r"(?:\s[^>]*)?(?:/>|>.*</" + root + r"\s*>)\s*\z"


def _fields_pattern(root_tag: str) -> str:
    """Regex of a document whose root holds field elements and white space between them, nothing else."""
    root = re.escape(root_tag)
    return _DECLARATION + "<" + root + r"(?:\s[^>]*)?(?:/>|>\s*(?:" + _FIELD_ELEMENT + r"\s*)*</" + root + r"\s*>)\s*\z"


def _root_name() -> Column:
    return F.regexp_extract(F.col("_plain"), _DECLARATION + r"<([^\s/>!?]+)", 1)


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def _count(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0))


def _error(root_tag: str) -> Column:
    """Reason a parsed message (columns ``_xml``, ``_plain``, ``_p``) breaks the strict rules, or null."""
    p = F.col("_p")
    xml, plain = F.col("_xml"), F.col("_plain")
    tran_key = _first(p["tranKey"])
    amount = _first(p["amount"])
    opens = F.size(F.split(plain, "<" + re.escape(root_tag) + r"[\s/>]")) - 1
    repeated = None
    for f in TRANSACTION_FIELDS:
        cond = _count(p[f]) > 1
        repeated = cond if repeated is None else (repeated | cond)
    repeated_names = F.concat_ws(
        ",", *[F.when(_count(p[f]) > 1, F.lit(f)) for f in TRANSACTION_FIELDS]
    )
    key_ok = tran_key.isNull() | (
        tran_key.rlike(_INTEGER_TEXT) & F.expr("try_cast(_p.tranKey[0] AS BIGINT)").isNotNull()
    )
    amount_ok = amount.isNull() | (
        amount.rlike(_INTEGER_TEXT)
        & F.expr("try_cast(_p.amount[0] AS DECIMAL(38,0))").isNotNull()
    )
    return (
        F.when(xml.isNull(), F.lit("null message"))
        .when(xml == "", F.lit("empty message"))
        .when(~F.is_valid_utf8(xml), F.lit("invalid UTF-8"))
        .when(plain.rlike(r"(?i)<!DOCTYPE"), F.lit("DOCTYPE not allowed"))
        .when(p[_CORRUPT].isNotNull(), F.lit("malformed XML"))
        .when(_root_name() != F.lit(root_tag), F.concat(F.lit("unexpected root element "), _root_name()))
        .when((opens != 1) | ~plain.rlike(_document_pattern(root_tag)), F.lit("content outside the root element"))
        .when(_count(p[_WILDCARD]) > 0, F.lit("unknown element"))
        .when(repeated, F.concat(F.lit("repeated element "), repeated_names))
        .when(~plain.rlike(_fields_pattern(root_tag)), F.lit("something other than the six fields and their text"))
        .when(~key_ok, F.concat(F.lit("tranKey is not a 64-bit integer: "), tran_key))
        .when(amount == "", F.lit("empty amount"))
        .when(~amount_ok, F.concat(F.lit("amount is not a whole number of at most 38 digits: "), amount))
    )


def _fields() -> list[Column]:
    """The six typed fields, ``ok`` and ``error``, from ``_p`` and an already computed ``_error``."""
    ok = F.col("_error").isNull()
    typed = {
        "transactionId": _first(F.col("_p")["transactionId"]),
        "tranKey": F.expr("try_cast(_p.tranKey[0] AS BIGINT)"),
        "date": _first(F.col("_p")["date"]),
        "amount": F.expr("try_cast(_p.amount[0] AS DECIMAL(38,0))"),
        "type": _first(F.col("_p")["type"]),
        "accountNumber": _first(F.col("_p")["accountNumber"]),
    }
    out = [F.when(ok, typed[f]).cast(TRANSACTION[f].dataType).alias(f) for f in TRANSACTION_FIELDS]
    return out + [ok.alias("ok"), F.col("_error").alias("error")]


def decode(
    messages: DataFrame,
    root_tag: str = ROOT_TAG,
    keep: tuple[str, ...] = ("partition", "offset"),
    on_error: str = "quarantine",
) -> DataFrame:
    """Decode the ``value`` of each message into the six typed transaction fields.

    Returns the ``keep`` columns, the six fields (null on bad rows), ``ok`` and ``error`` (a
    reason, null exactly when ``ok``).  ``keep`` may name ``value_text`` for the value as text.
    With ``on_error="fail"`` the first bad message fails the job, as a plain deserializer would.
    Works on batch and streaming DataFrames alike.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    text = F.col("value").cast("string")
    passthrough = [c for c in keep if c != "value_text"]
    parsed = messages.select(
        *passthrough,
        F.inline(
            F.array(
                F.struct(
                    text.alias("_xml"),
                    _structure(text).alias("_plain"),
                    F.from_xml(text, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_p"),
                )
            )
        ),
    )
    # A second generator fixes the strict-rule verdict once per message, so later filters and
    # projections reuse it instead of re-running its regular expressions.
    judged = parsed.select(
        *passthrough, "_xml", "_p", F.inline(F.array(F.struct(_error(root_tag).alias("_error"))))
    )
    extra = [F.col("_xml").alias("value_text")] if "value_text" in keep else []
    decoded = judged.select(*passthrough, *extra, *_fields())
    if on_error == "fail":
        where = (
            F.concat(F.lit("undecodable message"), F.lit(": "), F.col("error"))
            if "partition" not in passthrough or "offset" not in passthrough
            else F.concat(
                F.lit("undecodable message at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
                F.lit(": "),
                F.col("error"),
            )
        )
        decoded = decoded.where(F.when(F.col("ok"), F.lit(True)).otherwise(F.raise_error(where)))
    return decoded


def encode_column(root_tag: str = ROOT_TAG) -> Column:
    """XML text of the six transaction columns of the current row; null fields are left out.

    Numbers are written as plain decimal text.  A carriage return is written as a character
    reference, because XML parsers turn a literal one into a line feed.
    """
    fields = F.struct(*[F.col(f).cast("string").alias(f) for f in TRANSACTION_FIELDS])
    xml = F.to_xml(fields, {"rowTag": root_tag})
    return F.regexp_replace(xml, "\r", "&#13;")


def encode(events: DataFrame, root_tag: str = ROOT_TAG) -> DataFrame:
    """One XML message text per row: ``transactionId`` and ``xml``."""
    return events.select("transactionId", encode_column(root_tag).alias("xml"))


#: Reasons for which no part of a message can be trusted.
_WHOLE_MESSAGE = r"^(null message|empty message|invalid UTF-8|DOCTYPE|malformed XML|unexpected root|content outside)"
_TOKEN = r"""(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>|<(?:[^>"']|"[^"]*"|'[^']*')*>|[^<]+"""


def _known_elements(xml: Column) -> Column:
    """A well-formed message without the root's children that are none of the six fields, and all they contain."""

    def step(state: Column, token: Column) -> Column:
        closes = token.startswith("</")
        opens = token.startswith("<") & ~closes & ~token.rlike(r"^<[!?]")
        unknown = opens & (state["depth"] == 1) & ~F.regexp_extract(token, r"^<([^\s/>]+)", 1).isin(TRANSACTION_FIELDS)
        depth = state["depth"] + F.when(closes, -1).when(opens & ~token.endswith("/>"), 1).otherwise(0)
        left_out = state["within"] | unknown
        kept = F.when(left_out, state["kept"]).otherwise(F.concat(state["kept"], F.array(token)))
        return F.struct(depth.alias("depth"), (left_out & (depth > 1)).alias("within"), kept.alias("kept"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("within"), F.array().cast("array<string>").alias("kept"))
    return F.aggregate(F.regexp_extract_all(xml, F.lit(_TOKEN), F.lit(0)), start, step, lambda state: F.array_join(state["kept"], ""))


def decode_known_fields(bad: DataFrame, root_tag: str = ROOT_TAG, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode quarantined messages (text ``value`` and its ``reason``) again, ignoring elements not known here.

    Everything within an unknown child of the root is ignored, all other rules stay.  Returns the
    same columns as ``decode``; what is still bad has an ``error``.
    """
    hopeless = F.col("reason").rlike(_WHOLE_MESSAGE)
    value = F.when(~hopeless, _known_elements(F.col("value")))
    return decode(bad.withColumn("value", value), root_tag, keep)
