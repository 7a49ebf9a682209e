"""Every stage of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGE = dict(pipeline.STAGES)


def _prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(["the", "river", "stone", "walks", "under", "old", "bridge", "and", "light", "falls"]) + str(r.randrange(90))
                    for _ in range(n))


def _run(spark, stage, rows):
    full = [(i, text, lang, source, 0) for i, text, lang, source in rows]
    found = STAGE[stage](spark, spark.createDataFrame(full, SCHEMA).repartition(3), "")
    if stage != "packing":
        assert found.columns == pipeline.COLUMNS
    return found.collect()


def test_language_keeps_known_ones(spark):
    rows = [(i, f"{_prose(i)} the light and the river", "en", "s") for i in range(30)]
    rows += [(100, "12 34 !", None, "s"), (101, None, None, "s"), (102, _prose(5), None, "s")]
    kept = {r.doc_id for r in _run(spark, "language", rows)}
    assert kept == set(range(30)) | {102}


def test_no_document_of_shared_lines_only_is_left(spark):
    rows = [(i, f"Read more\n\n\nLog in\n{_prose(i)}", "en", f"s{i}") for i in range(12)]
    rows += [(50, "Read more\n\t\n\nLog in", "en", "s1"), (51, None, "en", "s1"), (52, "", "en", "s1")]
    left = {r.doc_id: r.text for r in _run(spark, "boilerplate lines", rows)}
    assert left == {0: rows[0][1], **{i: f"\n\n{_prose(i)}" for i in range(1, 12)}, 51: None, 52: ""}


def test_near_duplicates_lose_no_unique_text(spark):
    copied, own = _prose(1), _prose(2)
    rows = [(1, copied, "en", "a"), (2, copied + " end", "en", "b"), (3, own, "en", "c"), (3, copied, "en", "d")]
    rows += [(None, copied, "en", "e"), (None, _prose(3), "en", "f"), (4, None, "en", "g"), (5, _prose(4), "en", "h")]
    rows += [(5, _prose(4), "en", "h")]
    kept = sorted((r.doc_id or 0, r.text or "") for r in _run(spark, "near duplicates", rows))
    assert kept == sorted([(1, copied), (3, own), (0, _prose(3)), (4, ""), (5, _prose(4))])


def test_secrets_are_masked(spark):
    # The password is made up for the test.
    rows = [(1, _prose(1) + " password: hunter2hunter2", "en", "a"), (2, _prose(2), "en", "b"), (3, None, "en", "c")]
    found = {r.doc_id: (r.text, r.n_chars) for r in _run(spark, "secrets", rows)}
    masked = _prose(1) + " [secret]"
    assert found == {1: (masked, len(masked)), 2: (_prose(2), len(_prose(2))), 3: (None, None)}


def test_packing_holds_every_document(spark):
    pieces = _run(spark, "packing", [(i, _prose(i, 20 * i), "en", "a") for i in range(8)])
    for i in range(8):
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == i)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
        assert sum(n for _, n in own) == next(p.doc_tokens for p in pieces if p.doc_id == i)


@pytest.mark.parametrize("stage", [name for name, _ in pipeline.STAGES])
def test_empty_table(spark, stage):
    assert _run(spark, stage, []) == []
