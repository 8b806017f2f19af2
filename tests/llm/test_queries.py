"""Columns that the queries derive, against plain versions, and the whole pipeline on tables with odd rows."""

import hashlib
import re

import pytest

import corpus_pipeline
from quarry.llm import queries
from quarry.tables import table

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def secret_matches(text):
    found = [("assign", m) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return found + [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def personal_matches(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


@pytest.mark.parametrize("query, matches, kinds, by_kind", [
    (queries.secret_spans, secret_matches, ["assign", "access", "hex"], False),
    (queries.personal_data, personal_matches, ["email", "ip", "card", "phone"], True),
])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_counts_and_digests_of_spans(spark, request, data, query, matches, kinds, by_kind):
    folder = request.getfixturevalue(data)
    want = []
    for r in table(spark, folder, "documents").select("doc_id", "text").collect():
        spans = [(kinds.index(kind), m.start(), m.end()) for kind, m in matches(r.text or "")]
        spans.sort(key=None if by_kind else lambda s: (s[1], s[0]))
        listed = ",".join(f"{kinds[k]}:{a}:{b}" for k, a, b in spans)
        want.append((r.doc_id, *(sum(s[0] == k for s in spans) for k in range(len(kinds))), hashlib.sha256(listed.encode()).hexdigest()))
    got = query(spark, folder)
    assert dict(got.dtypes) == {"doc_id": "bigint", **{f"n_{k}": "bigint" for k in kinds}, "base_sha256": "string", "spans": "string"}
    assert sorted((tuple(r)[:-1] for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_pipeline_on_odd_rows(spark, odd):
    docs = table(spark, odd, "documents")
    got = corpus_pipeline.run(spark, odd)
    assert set(docs.columns) <= set(got.columns)
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    kept = [r.doc_id for r in got.select("doc_id").collect()]
    assert kept and set(kept) <= known
