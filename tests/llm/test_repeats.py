"""Repeated passages against a count of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from aerisk.llm.repeats import Repeat, merge_transforms, remove_repeats
from tests.llm.texts import ODD, documents, edited, prose


def plain_removal(texts, length):
    """(bytes, removed runs, kept bytes) of each text."""
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = np.zeros(len(b) + 2, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
        out.append((len(b), [tuple(e) for e in edges.tolist()], bytes(x for x, g in zip(b, gone[1:], strict=False) if not g)))
    return out


@pytest.mark.parametrize("size", [Repeat(60, gram=12), Repeat(60, gram=12, together=1, broadcast=0), Repeat(25, gram=25, merged_bytes=100)])
def test_matches_a_count_of_all_strings(spark, size):
    draw = random.Random(1)
    passages = [prose(s, 30) for s in range(5)] + ["ab" * 80, "x" * 90, "Größe 東京 " * 9]
    texts = [*ODD[:-1], "x" * 3000, *(edited(prose(9, 80), s, s % 4) for s in range(12)), prose(9, 80)]
    for s in range(40):
        words = prose(100 + s, 30)
        at, part = draw.randrange(len(words)), draw.choice(passages)
        texts.append(words[:at] + part[draw.randrange(20) : len(part) - draw.randrange(20)] + words[at:])
    frame = documents(spark, texts).withColumnRenamed("source", "kept").repartition(3)
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(frame, size=size).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts, size.length)


def test_empty_tables_and_columns(spark):
    frame = documents(spark, [None, "short"])
    assert remove_repeats(frame).columns == [*frame.columns, "n_bytes", "removed", "kept"]
    assert [bytes(r.kept) for r in remove_repeats(frame, keep=["doc_id"]).orderBy("doc_id").collect()] == [b"", b"short"]
    assert remove_repeats(frame.limit(0)).count() == 0


def test_merge_marks_strings_that_start_again():
    parts = [b"zzabcdeQ", b"abcdexx", b"yabcde"]  # aligned at "c"
    marks = merge_transforms(np.frombuffer(b"".join(parts), np.uint8), np.array([0, 8, 15, 21]), np.array([4, 2, 3]), 4)
    assert np.flatnonzero(marks).tolist() == [2, 3, 8, 9, 16, 17]
