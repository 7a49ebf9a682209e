"""Pieces, languages, quality and packing on small rows, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import language, packing, pieces, quality
from linkrank.llm.words import slices

ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "été 日本 🙂 ▁x"), (4, "été 日本 🙂 ▁x"), (None, "null id"), (5, "ab " * 60_000)
]


def _odd(spark):
    # The extra columns share names with those that the operators add.
    return spark.createDataFrame([(i, t, 7, "x") for i, t in ODD], "doc_id long, text string, score int, ids string")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _all_segmentations(v, word):
    if not word:
        return [(0, ())]
    out = []
    for end in range(1, len(word) + 1):
        piece = v.starts.get(word[:end], -1)
        if piece >= 0:
            out += [(c + v.cost[piece], (piece, *ids)) for c, ids in _all_segmentations(v, word[end:])]
    if v.starts.get(word[0], -1) < 0:
        spelled = tuple(v.byte_ids[b] for b in word[0].encode())
        out += [(c + v.byte_cost * len(spelled), spelled + ids) for c, ids in _all_segmentations(v, word[1:])]
    return sorted(out)


@pytest.mark.parametrize("word", [" thinking", "   aaa", "日本x", "\n", " a.b", "é🙂a"])
def test_search_finds_the_best_segmentations(vocabulary, word):
    every = _all_segmentations(vocabulary, word)
    found = vocabulary.n_best(word, 5)
    assert [c for c, _ in found] == [c for c, _ in every[:5]]
    assert len(set(found)) == len(found) and set(found) <= set(every)
    best, second, ids, sizes = vocabulary.two_best([word, " x"])
    assert (best[0], tuple(ids[: sizes[0]])) in every and best[0] == every[0][0]
    assert len(every) == 1 or second[0] == every[1][0]


def test_best_of_a_whole_text(vocabulary):
    text = "an odd one"
    (ids, score, others), = pieces.Encoder(vocabulary, 4).encode([text])
    every = sorted(
        (a + b + c, x + y + z)
        for a, x in _all_segmentations(vocabulary, " an")
        for b, y in _all_segmentations(vocabulary, " odd")
        for c, z in _all_segmentations(vocabulary, " one")
    )
    assert [-round(s * pieces.UNIT) for s in [score, *[o["score"] for o in others]]] == [c for c, _ in every[:4]]
    lists = {tuple(pieces.apply_edits(ids.tolist(), o["edits"])) for o in others} | {tuple(ids.tolist())}
    assert len(lists) == 4 and lists <= {i for _, i in every}


def test_pieces_decode_to_the_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.decode(pieces.encode(_odd(spark), model), model).collect()
    assert len(rows) == len(ODD) and all(r.decoded == (r.text or "") for r in rows)
    assert pieces.encode(_odd(spark).limit(0), model).count() == 0


def _made_up(letters, words, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(words))


def test_languages_are_told_apart(spark):
    # Invented languages that differ in their letters.
    kinds = {"aa": "abcde", "bb": "defgh", "cc": "жзийк"}
    rows = [(_made_up(letters, 40, f"{lang}{i}"), lang) for lang, letters in kinds.items() for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, "aa"), ("12 34", "bb"), ("abc", None)], "text string, lang string")
    model = language.fit(docs.repartition(3))
    fresh = [(_made_up(letters, 30, f"new{lang}{i}"), lang) for lang, letters in kinds.items() for i in range(20)]
    found = language.identify(spark.createDataFrame(fresh, "text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 and not r.rejected for r in found)
    far = language.identify(spark.createDataFrame([("qqq www qwq wqw " * 9,)], "text string"), model).collect()[0]
    assert far.rejected
    odd = language.identify(_odd(spark), model).collect()
    assert len(odd) == len(ODD)
    assert all((r.lang_pred, r.score, r.rejected) == ("und", 0.0, True) for r in odd if not (r.text or "").strip())
    unlabelled = language.identify(_odd(spark), language.fit(docs.limit(0))).collect()
    assert all((r.lang_pred, r.score, r.rejected) == ("und", 0.0, not (r.text or "").strip()) for r in unlabelled)


def test_marginals_equal_a_sum_over_all_labels():
    r = np.random.default_rng(1)
    rows, score, steps = np.array([0, 0, 0, 1, 2, 2]), r.normal(size=6), r.normal(size=(2, 2))
    good, pairs = quality.chain_marginals(score, rows, steps)
    expected, together = np.zeros(6), np.zeros((2, 2))
    for chain in range(3):
        at = np.flatnonzero(rows == chain)
        weights = {}
        for code in range(2 ** len(at)):
            labels = [code >> k & 1 for k in range(len(at))]
            total = sum((y - 0.5) * score[i] for y, i in zip(labels, at)) + sum(
                steps[a, b] for a, b in zip(labels, labels[1:])
            )
            weights[tuple(labels)] = np.exp(total)
        for labels, w in weights.items():
            p = w / sum(weights.values())
            expected[at] += p * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                together[a, b] += p
    assert np.allclose(good, expected) and np.allclose(pairs, together)


def test_long_chains_equal_a_plain_pass():
    r = np.random.default_rng(5)
    rows = np.repeat([0, 1, 4, 5], [1, 3000, 2, 700])
    score, steps = r.normal(size=len(rows)) * 30, r.normal(size=(2, 2))
    good, _ = quality.chain_marginals(score, rows, steps)
    node = np.exp(np.clip(score, -40, 40)[:, None] * [-0.5, 0.5])
    forward, backward = node.copy(), np.ones_like(node)
    for i in range(1, len(rows)):
        if rows[i] == rows[i - 1]:
            forward[i] *= forward[i - 1] @ np.exp(steps)
        forward[i] /= forward[i].sum()
    for i in range(len(rows) - 1, 0, -1):
        if rows[i] == rows[i - 1]:
            backward[i - 1] = np.exp(steps) @ (node[i] * backward[i])
            backward[i - 1] /= backward[i - 1].sum()
    both = forward * backward
    assert np.allclose(good, both[:, 1] / both.sum(axis=1))


def test_short_texts_are_read_in_bounded_parts():
    batch = pa.record_batch([pa.array(["a", None, ""] * 700)], ["text"])
    parts = list(slices([batch], "text", max_rows=500))
    assert [p.num_rows for p in parts] == [500] * 4 + [100]
    assert pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist()


def test_quality_on_held_out_texts(spark):
    def text(good, seed):
        lines = [_made_up("abcdefgh", 8, f"{seed}-{k}") for k in range(4)]
        return "\n".join(lines if good else [x.replace(" ", "## ").upper() for x in lines])

    rows = [(text(i % 3 > 0, i), int(i % 3 > 0)) for i in range(150)]
    model = quality.fit(spark.createDataFrame([*rows, ("x", None), (None, 1)], "text string, label int"))
    score = model.score(pa.array([text(i % 2, f"new{i}") for i in range(40)]))
    assert all((s >= 0.5) == bool(i % 2) for i, s in enumerate(score))
    odd = quality.score_quality(_odd(spark), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_quality(_odd(spark).limit(0), model).count() == 0


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    r = random.Random(3)
    texts = [_made_up("abcdefgh", r.choice([1, 20, 100, 700]), i) for i in range(150)] + [
        "<|endoftext|>", "one  <|endoftext|>\n two<|endoftext|>", None, "", "x" * 9000
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, path).collect()
    by_doc, by_sequence = {}, {}
    for p in rows:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert all(p.doc_tokens == len(ids) for p in own)
    short = 0
    for sequence in by_sequence.values():
        sequence.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in sequence])
        assert [p.offset for p in sequence] == [0, *ends[:-1]] and len({p.context for p in sequence}) == 1
        assert ends[-1] <= sequence[0].context
        short += ends[-1] < sequence[0].context
    assert short <= 3  # one for each task
    assert packing.pack_documents(_odd(spark), path).select("doc_id").distinct().count() == 6
