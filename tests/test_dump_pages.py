"""Dump files with pages over many lines become one page per line, whatever the splits."""

from __future__ import annotations

import bz2
import os
import random
import re
from glob import glob

import pytest

from linkrank.plans.corpus import rank_corpus
from linkrank.sources.dump_pages import flatten_dump


def _dump(r, pages):
    """A dump file's text with all kinds of line breaks, and text outside of pages."""
    parts = ["<mediawiki>\n"]
    for i in range(pages):
        body = "".join(r.choice(["word ", "\n", "\r\n", "\r", "é ", "[[P1]]", "<page", "\n\n"]) for _ in range(r.randrange(60)))
        parts.append(f"  <page>\n<title>P{i}</title>{body}</page>" + r.choice(["\n", "", " junk </page> "]))
    return "".join(parts)


def _flat(text):
    return [re.sub("\r\n|\n|\r", " ", page) for page in re.findall("(?s)<page>.*?</page>", text)]


@pytest.mark.parametrize("split_bytes", ["128m", "4k"])
def test_pages_cross_lines_and_splits(spark, scratch, split_bytes):
    r = random.Random(8)
    texts = {
        "in/a/one.xml": _dump(r, 300) + "\n</mediawiki>",
        "in/a/unclosed.xml": _dump(r, 40) + "<page><title>Cut off</title>\n",
        "in/ends at once.xml": "<page>1</page><page> <page>2</page>",
        "in/b/packed.xml.bz2": _dump(r, 4000) + "</mediawiki>\n",
        "in/b/empty.xml": "",
        "in/b/open only.xml": "<page>never closed",
    }
    for name, text in texts.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = text.encode()
        with open(path, "wb") as f:
            f.write(bz2.compress(data, 1) if name.endswith(".bz2") else data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        out = os.path.join(scratch, "out")
        found = flatten_dump(spark, [f"{scratch}/in"], out, roots=[f"{scratch}/in"])
        got = sorted((row.file_path, row.value) for row in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted((name[3:], page) for name, text in texts.items() for page in _flat(text))
    for name, text in texts.items():
        folder = os.path.join(scratch, "out", "file=" + name[3:].replace("/", "%2F"))
        written = [open(part, newline="\n").read() for part in sorted(glob(f"{folder}/start=*/part-*"))]
        assert "".join(written) == "".join(page + "\n" for page in _flat(text))
    with pytest.raises(FileExistsError):
        flatten_dump(spark, [f"{scratch}/in"], out)


def test_flat_dump_can_be_ranked(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/dump.xml", "w") as f:
        f.write("<mediawiki>\n<page>\n<title>A</title>\n[[B]]\n</page>\n<page>\n<title>B</title>\n</page>\n")
    flatten_dump(spark, f"{scratch}/in", f"{scratch}/flat")
    run = rank_corpus(spark, f"{scratch}/flat", f"{scratch}/ranking", iterations=1)
    assert {r.title: round(r.rank, 9) for r in run.ranking().collect()} == {"A": 0.15, "B": 0.575}
