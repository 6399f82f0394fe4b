"""Digest columns of the jobs over a folder of tables against plain Python over the same tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from aerisk.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secrets_by_form(spark, folder, texts):
    forms = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6), "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    got = {r.doc_id: r for r in queries.secrets(spark, folder).collect()}
    assert set(got) == set(texts)
    for doc, text in texts.items():
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, group, least)) in enumerate(forms.items())
                 for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
        listed = ",".join(s for *_, s in sorted(spans))
        assert got[doc].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[doc].n_assign, got[doc].n_access, got[doc].n_hex] == [sum(s[1] == rank for s in spans) for rank in range(3)]
        assert {s for *_, s in spans} <= set(got[doc].spans.split(","))


def test_what_is_left_without_repeats(spark, folder, texts):
    bodies = {d: t.encode() for d, t in texts.items()}
    seen = Counter(hash(b[i : i + 200]) for b in bodies.values() for i in range(len(b) - 199))
    got = {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeats(spark, folder).collect()}
    for doc, b in bodies.items():
        gone, spans, end = bytearray(len(b)), 0, -1
        for i in range(len(b) - 199):
            if seen[hash(b[i : i + 200])] > 1:
                gone[max(i, end) : i + 200] = b"\x01" * (i + 200 - max(i, end))
                spans, end = spans + (i > end), i + 200
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        assert got[doc] == (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("job, modulus, held, bar", [(queries.toxic_documents, 5, 0, 0.5), (queries.document_quality, 4, 2, 0.7)])
def test_held_out_labels_and_predictions(spark, folder, texts, job, modulus, held, bar):
    rows = job(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % modulus == held) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= bar) for r in rows)


def test_jobs_without_texts_of_their_own(spark, folder):
    items = {r.item_id for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    ranked = queries.documents_for_items(spark, folder)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    assert {r.item_id for r in ranked.collect()} <= items
    assert queries.language_phrases(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
