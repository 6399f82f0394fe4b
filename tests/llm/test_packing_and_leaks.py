"""Packing as an exact round trip through the tokenizer; benchmark leaks against a search for every window."""

import os
import re

import numpy as np
import pytest

from aerisk.llm import packing
from aerisk.llm.packing import best_cuts, pack
from aerisk.llm.winnowing import drop_leaked, find_leaks
from tests.llm.texts import ODD, documents, prose

#: Texts whose pieces could be split differently than the tokenizer would.
TRICKY = ["it's 'twas don't!!'s \"we'll\"", "a1b22c <|endoftext|> x<|endoftext|>y", "été≠ ,, ...!? ###token=24be", "l’été… «oui»—non", "A B C ſ K"]


@pytest.mark.parametrize("size", [64, 4096])
def test_pieces_make_up_the_token_ids(spark, size):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *TRICKY, *(prose(s, 40 * s) for s in range(12)), prose(3, 120)]
    pieces = pack(documents(spark, texts).repartition(3), path, end_id=2, size=size).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids) // 4}
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= size


def test_cuts_are_the_cheapest():
    draw = np.random.default_rng(5)
    for _ in range(30):
        places = np.cumsum(draw.integers(1, 9, 9)).tolist()
        penalties = draw.integers(0, 6, 9).tolist()
        best = {0: 0}
        for place, penalty in zip(places, penalties, strict=True):
            best[place] = min(best[p] + 16 - (place - p) + penalty for p in best if place - p <= 16)
        cuts = best_cuts(0, places, penalties, 16, False)
        cost = sum(16 - (b - a) + penalties[places.index(b)] for a, b in zip([0, *cuts], cuts, strict=False))
        assert cuts[-1] == places[-1] and cost == best[places[-1]]


def shared(text, items):
    """(words, hit word positions, item ids) by looking at every window."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        own = split(item)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        at = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows] if n else []
        hit |= {j for i in at for j in range(i, i + n)}
        found |= {str(name)} if at and name is not None else set()
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_leaks_match_a_full_search(spark, block_chars):
    item = prose(50, 30)
    items = [(1, item), (2, prose(51, 12)), (3, "Three short words"), (4, "one"), (5, ""), (6, None), (None, prose(52, 15)), (7, " ".join(["same"] * 14)), (1, item)]
    texts = [*ODD, item, prose(9, 30) + " " + " ".join(item.split()[4:19]) + " " + prose(8, 20), " ".join(item.split()[4:13]), prose(51, 12) + item,
             "three SHORT words", prose(52, 15), "same " * 40, prose(7, 200)]
    frame = documents(spark, texts).withColumnRenamed("source", "Leaks")
    found = find_leaks(frame, spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars)
    assert found.columns == ["doc_id", "text", "n_words", "leaks", "leaked_items"]
    for row in found.collect():
        count, hit, names = shared(row.text, items)
        assert (row.n_words, {j for a, b in row.leaks for j in range(a, b)}, sorted(row.leaked_items)) == (count, hit, names)


def test_clean_documents_keep_their_columns(spark):
    item = prose(50, 30)
    frame = documents(spark, [item, "clean text", None]).withColumnRenamed("source", "leaks")
    left = drop_leaked(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == frame.columns and sorted(r.doc_id for r in left.collect()) == [1, 2]
    assert drop_leaked(frame, spark.createDataFrame([], "item_id long, text string")).count() == 3


def test_short_items_drop_no_documents(spark):
    items = spark.createDataFrame([(1, "tower"), (2, "a red tower"), (3, prose(50, 10))], "item_id long, text string")
    left = drop_leaked(documents(spark, ["a red tower", "tower " * 20, "so " + prose(50, 10)]), items)
    assert sorted(r.doc_id for r in left.collect()) == [0, 1]


def test_common_pieces_stay_remembered_among_many_rare_ones(monkeypatch):
    """Words that come again in every text go through the tokenizer once, although rare ones fill the memory."""
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = packing.PieceTokens(file.read())
    plain, seen = tokens.tokenizer, []

    class Watched:
        def __getattr__(self, name):
            return lambda texts, **options: seen.extend(texts) or getattr(plain, name)(texts, **options)

    tokens.tokenizer = Watched()
    for i in range(12):
        text = " ".join([*(f"common{chr(97 + j)}" for j in range(10)), *(f"rare{chr(97 + i)}{chr(97 + j)}" for j in range(20))])
        data = np.frombuffer(text.encode(), np.uint8)
        starts, ends, _ = packing.token_pieces(data, np.array([0, len(data)]))
        ids, count = tokens.encode(data, starts, ends)
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids and count.sum() == len(ids)
    assert len(seen) == len(set(seen)) == 10 + 12 * 20
