"""Strict XML decoding: edge cases, fail mode, the encode/decode round trip, and plan shape."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnflow.functions.xml import decode, decode_known_fields, encode_column
from txnflow.schemas import ENVELOPE, ROOT_TAG, TRANSACTION

R = ROOT_TAG


def _messages(spark, values):
    rows = [(v.encode() if isinstance(v, str) else v, "t", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    return df


def _decode(spark, values):
    out = decode(_messages(spark, values)).orderBy("offset").collect()
    return out


# Messages made up for the test.  Each case: message text, expected ok, expected fields (only
# the ones checked).
CASES = [
    (f"<{R}><transactionId>a</transactionId></{R}>", True, {"transactionId": "a", "type": None}),
    (f"<{R}><type/></{R}>", True, {"type": ""}),
    (f"<{R}><type></type></{R}>", True, {"type": ""}),
    (f"<{R}><type> x  y\t</type></{R}>", True, {"type": " x  y\t"}),
    (f"<{R}><type>a &amp; &lt;b&gt; é</type></{R}>", True, {"type": "a & <b> é"}),
    (f"<{R}><accountNumber>007</accountNumber></{R}>", True, {"accountNumber": "007"}),
    (f'<?xml version="1.0" encoding="UTF-8"?>\n<{R}>\n  <amount>-0012</amount>\n</{R}>', True, {"amount": Decimal(-12)}),
    (f"<{R}><amount>+5</amount><tranKey>9223372036854775807</tranKey></{R}>", True, {"amount": Decimal(5), "tranKey": 2**63 - 1}),
    (f"<{R}><amount>{'9' * 38}</amount></{R}>", True, {"amount": Decimal("9" * 38)}),
    (f"<{R}/>", True, {"transactionId": None}),
    (f"<{R}><amount>1.5</amount></{R}>", False, {}),
    (f"<{R}><amount>1,000</amount></{R}>", False, {}),
    (f"<{R}><amount>1e3</amount></{R}>", False, {}),
    (f"<{R}><amount></amount></{R}>", False, {}),
    (f"<{R}><amount/></{R}>", False, {}),
    (f"<{R}><amount>{'1' * 39}</amount></{R}>", False, {}),
    (f"<{R}><amount> 5</amount></{R}>", False, {}),
    (f"<{R}><tranKey>x</tranKey></{R}>", False, {}),
    (f"<{R}><tranKey>9223372036854775808</tranKey></{R}>", False, {}),
    (f"<{R}><foo>1</foo></{R}>", False, {}),
    (f"<other><type>x</type></other>", False, {}),
    (f"<{R}><type>x</type><type>y</type></{R}>", False, {}),
    (f"<{R}><type>x</type>", False, {}),
    ("plain text", False, {}),
    ('{"transactionId": "a"}', False, {}),
    ("", False, {}),
    (None, False, {}),
    (f'<?xml version="1.0"?><!DOCTYPE {R} [<!ENTITY t "Taxes">]><{R}><type>&t;</type></{R}>', False, {}),
    (f"<{R}><type>x</type></{R}>junk", False, {}),
    (f"<{R}><type>x</type></{R}><{R}><type>y</type></{R}>", False, {}),
    (f"<{R}><type><b>1</b></type></{R}>", False, {}),
    (f"<{R}><type /><date>2026-03-01</date></{R}>", True, {"type": "", "date": "2026-03-01"}),
    (f"<{R}><type><![CDATA[a <b> & c]]></type><!-- <x> --></{R}>", True, {"type": "a <b> & c"}),
    (f"<{R}><Type>x</Type></{R}>", False, {}),
    (f"<{R}><type>a<!-- c --><b>q</b></type></{R}>", False, {}),
    (f"<{R}><type>x</type> stray <date>2026-03-01</date></{R}>", False, {}),
    (f"<!-- first --><{R}><type>x</type></{R}>", True, {"type": "x"}),
    (f"<?xml version='1.0'?><!-- a --> <!-- b --><{R}><type>x</type></{R}>", True, {"type": "x"}),
    (f"<{R}><type>x</type></{R}><!-- last -->\n", True, {"type": "x"}),
    (f"<{R}><type><![CDATA[<!DOCTYPE a>]]></type></{R}>", True, {"type": "<!DOCTYPE a>"}),
    (f"<{R}><!-- <!DOCTYPE a> --><type>x</type></{R}>", True, {"type": "x"}),
    (f"<{R}><type><![CDATA[<{R}>]]></type></{R}>", True, {"type": f"<{R}>"}),
    (f"<{R}><type>x</type><?note a > b?><date>d</date></{R}>", True, {"type": "x", "date": "d"}),
    (f"<{R}><![CDATA[stray]]><type>x</type></{R}>", False, {}),
    (f"<!-- <{R}> --><other><type>x</type></other>", False, {}),
    (f"<{R}><type>caf".encode() + b"\xe9" + f"</type></{R}>".encode(), False, {}),
]


def test_edge_cases(spark):
    rows = _decode(spark, [c[0] for c in CASES])
    for (text, ok, fields), row in zip(CASES, rows):
        assert row["ok"] is ok, (text, row["error"])
        assert (row["error"] is None) == ok
        if not ok:
            assert all(row[f] is None for f in TRANSACTION.fieldNames())
        for f, v in fields.items():
            assert row[f] == v, (text, f, row[f])


# Messages made up for the test, each with the account it gives once unknown elements are ignored (None: still bad).
KNOWN_FIELDS = [
    (f"<{R}><note>n</note><accountNumber>1</accountNumber></{R}>", "1"),
    (f"<{R}><accountNumber>2</accountNumber><new a='>'><type>t</type><new><new/></new></new><type>x</type></{R}>", "2"),
    (f"<{R}><new/><AccountNumber>9</AccountNumber><accountNumber><![CDATA[<new>]]></accountNumber></{R}>", "<new>"),
    (f"<{R}><new><![CDATA[</new>]]><!-- </new> --></new><accountNumber>4</accountNumber></{R}>", "4"),
    (f"<{R}><new>x</new><accountNumber>1</accountNumber><accountNumber>2</accountNumber></{R}>", None),
    (f"<{R}><new>x</new>stray<accountNumber>1</accountNumber></{R}>", None),
    (f"<{R}><new><a></new><accountNumber>1</accountNumber></{R}>", None),
    (f"<{R}><new>x</new><amount>1.5</amount></{R}>", None),
    (f"<{R}><accountNumber><new>1</new></accountNumber></{R}>", None),
    ("<other><new>x</new></other>", None),
    (None, None),
    ("", None),
]


def test_known_fields_of_quarantined_messages(spark):
    strict = decode(_messages(spark, [m for m, _ in KNOWN_FIELDS]), keep=("partition", "offset", "value_text"))
    assert strict.where("ok").count() == 0
    bad = strict.select("partition", "offset", F.col("value_text").alias("value"), F.col("error").alias("reason"))
    rows = decode_known_fields(bad).orderBy("offset").collect()
    assert [r["accountNumber"] for r in rows] == [account for _, account in KNOWN_FIELDS]
    assert [r["ok"] for r in rows] == [account is not None for _, account in KNOWN_FIELDS]


def test_message_key_is_ignored(spark):
    rows = [(b"other-key", f"<{R}><transactionId>payload</transactionId></{R}>".encode(), "t", 0, 1)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    assert decode(df).first()["transactionId"] == "payload"


def test_fail_mode_raises_on_a_bad_message(spark):
    df = _messages(spark, [f"<{R}><type>ok</type></{R}>", "not xml"])
    with pytest.raises(Exception, match="undecodable message at partition 0 offset 1"):
        decode(df, on_error="fail").collect()
    good = _messages(spark, [f"<{R}><type>ok</type></{R}>"])
    assert decode(good, on_error="fail").count() == 1


def test_root_tag_is_a_parameter(spark):
    df = _messages(spark, ["<ev><type>x</type></ev>"])
    assert decode(df, root_tag="ev").first()["ok"]
    assert not decode(df).first()["ok"]


def test_one_parse_per_message_and_no_python(spark):
    df = decode(spark.createDataFrame([], ENVELOPE)).where(F.col("ok")).select("transactionId", "error")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


# Printable text plus the characters XML treats specially; control characters that XML 1.0
# cannot carry are left out.
_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=[chr(c) for c in range(32) if c not in (9, 10, 13)]),
    max_size=12,
) | st.sampled_from(["&", "<tag>", "a\r\nb", "  padded  ", "\t", "é振込", "]]>", '"q"'])


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.none() | _text,
            st.none() | st.integers(min_value=-(2**63), max_value=2**63 - 1),
            st.none() | _text,
            st.none() | st.integers(min_value=-(10**38) + 1, max_value=10**38 - 1),
            st.none() | _text,
            st.none() | _text,
        ),
        min_size=1,
        max_size=8,
    )
)
def test_decode_inverts_encode(spark, rows):
    data = [(r[0], r[1], r[2], None if r[3] is None else Decimal(r[3]), r[4], r[5]) for r in rows]
    events = spark.createDataFrame(data, TRANSACTION)
    encoded = events.select(*[F.col(c).alias(f"o_{c}") for c in TRANSACTION.fieldNames()], encode_column().alias("value"))
    decoded = decode(encoded, keep=tuple(f"o_{c}" for c in TRANSACTION.fieldNames())).collect()
    for row in decoded:
        assert row["ok"], row["error"]
        for c in TRANSACTION.fieldNames():
            assert row[c] == row[f"o_{c}"], (c, row[c], row[f"o_{c}"])
