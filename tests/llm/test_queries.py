"""The registered corpus jobs over a small folder of documents."""

from __future__ import annotations

import hashlib
import re

from txnflow.llm import queries


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


#: What each kind looks like, and what a match must pass.
FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def _expected(text: str | None) -> tuple:
    spans = [(m.start(), k, m.end()) for k, (pattern, passes) in enumerate(FORMATS.values()) for m in re.finditer(pattern, text or "") if passes(m[0])]
    listed = ",".join(f"{list(FORMATS)[k]}:{a}:{b}" for a, k, b in sorted(spans))
    return *(sum(k == kind for _, kind, _ in spans) for k in range(4)), hashlib.sha256(listed.encode()).hexdigest()


def test_personal_data_equals_plain_patterns(spark, tmp_path):
    # made-up addresses and numbers
    texts = ["a@b.co and 1.2.3.4.5.6.7.8, +1 650 555 0199", "4111-1111-1111-1111 x@y@z.org 300.1.1.1", None, "", "+4111111111111111", "é😀 9.9.9.9"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_personal_data(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["base_sha256"]) for r in rows} == {i: _expected(x) for i, x in enumerate(texts)}
