"""Texts with very many secrets are scanned and cleaned in time that grows with their length."""

from __future__ import annotations

import re
from hashlib import sha256

from loomtext.llm.secrets import find_secrets, redact


def test_a_long_list_of_hashes(spark):
    # Made-up content: check sums with names that are partly outside the basic plane.
    lines = [f"{sha256(str(i).encode()).hexdigest()}  {'é𝔵' * (i % 5)}{'-' * (i % 7 * 300 if i % 1000 == 0 else 1)}"
             for i in range(100_000)]
    long = "\n".join(lines)
    texts = {1: long, 2: "\n".join(lines[:3]), 3: lines[0][:64], 4: "none", 5: "", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = find_secrets(docs).checkpoint()
    spans = {r.doc_id: [(s.start, s.end) for s in r.secrets if s.kind == "hex"] for r in found.collect()}
    cleaned = {r.doc_id: r.text for r in redact(found).collect()}
    for key, text in texts.items():
        assert spans[key] == [m.span() for m in re.finditer(r"[0-9a-f]{24,}", text or "")]
        assert cleaned[key] == (text and re.sub(r"[0-9a-f]{24,}", "[removed]", text))


def test_overlapping_and_touching_spans(spark):
    rows = [(1, "abcdefghij", [(1, 4), (2, 3), (3, 6), (6, 7)]), (2, "abc", [(0, 3)]), (3, "abc", []), (4, None, [])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, secrets array<struct<start:int,end:int>>")
    assert {r.doc_id: r.text for r in redact(docs, "#").collect()} == {1: "a##hij", 2: "#", 3: "abc", 4: None}
