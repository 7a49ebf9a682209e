"""Secret spans against a plain scan in Python.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from linkrank.llm import queries, secrets

IDENTIFIERS = "getUserAccountByIdentifier user_account_id internationalisation 555-5793 4668350087416800 configuration"


@pytest.fixture(scope="module")
def table(spark):
    """Models fitted to random strings and to words of random syllables."""
    r = random.Random(8)
    parts = "con fi gu ra tion na me ser vice ac count in ter val ue re get user by id".split()
    words = " ".join("".join(r.choice(parts) for _ in range(r.randint(1, 5))) for _ in range(3000))
    plain = spark.createDataFrame([(words + " " + IDENTIFIERS,)], "text string")
    seeds = secrets.random_strings(spark.range(300), secrets.F.col("id"))
    return secrets.fit(seeds.union(secrets.ordinary_strings(plain)))


def _plain_spans(text):
    """Spans of the fixed patterns, found one after the other."""
    found = []
    for kind, (pattern, group, least) in enumerate(secrets.PATTERNS.values()):
        for m in re.finditer(pattern, text):
            if len(m.group(group)) >= least:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_pattern_spans_equal_a_plain_scan(spark, table):
    r = random.Random(1)
    bits = ["password", "Token", ": ", "=", "'", '"', " ", "\n", "é🙂", "abc", "abcdef", "AKIA", "ABCDEFGH1234", "0123456789abcdef",
            "api_key", "word", "-", "x" * 9]
    rows = [(i, "".join(r.choice(bits) for _ in range(r.choice([5, 40, 900])))) for i in range(150)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    for row in found:
        spans = [tuple(s) for s in row.spans if s.kind < len(secrets.PATTERNS)]
        assert spans == _plain_spans(row.text)


def test_short_and_mixed_runs_are_masked_whole(spark, table):
    rows = [
        (1, "login x7Kp2QmZ9vLw4TsB now"),
        (2, "a Zx9Kq2LmP0vT7rYw3HsB8d0123456789abcdef01234567QmX7Lp2Rt b"),
        (3, "0123456789abcdef01234567QmX7Lp2RtZ9vLw4TsB"),
        (4, IDENTIFIERS),
        (5, "password: x7Kp2QmZ9vLw4TsB"),
    ]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), table)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(found).collect()}
    assert masked == {1: "login [secret] now", 2: "a [secret] b", 3: "[secret]", 4: IDENTIFIERS, 5: "[secret]"}
    assert {r.doc_id: len(r.spans) for r in found.collect()} == {1: 1, 2: 2, 3: 2, 4: 0, 5: 1}


def test_very_many_matches_in_one_text(spark, table):
    rows = [(1, "token=abcdefgh1 " * 50_000)]
    spans = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()[0].spans
    assert [(s.start, s.end) for s in spans] == [(i * 16, i * 16 + 15) for i in range(50_000)]


def test_documents_count_each_kind_wherever_it_stands(spark, tmp_path):
    access, digits = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    rows = [(1, f"{digits} {access} token=abcdef {access} secret: ghijkl password=mnopqr"), (2, "token=abcdef"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.document_secrets(spark, str(tmp_path)).collect()}
    assert {i: (r.n_assign, r.n_access, r.n_hex) for i, r in found.items()} == {1: (3, 2, 1), 2: (1, 0, 0), 3: (0, 0, 0)}
    named = ",".join(f"{list(secrets.PATTERNS)[kind]}:{start}:{end}" for start, kind, end in _plain_spans(rows[0][1]))
    assert found[1].base_sha256 == hashlib.sha256(named.encode()).hexdigest()
