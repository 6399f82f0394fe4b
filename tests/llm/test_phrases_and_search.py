"""Phrases and ranked search against plain Python over whole tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerisk.llm.phrases import collocations
from aerisk.llm.ranked_search import best_documents, rank_documents
from tests.llm.texts import DOCUMENTS, ODD, documents, prose


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, longest, least, top, absorbed):
    """``rows``: (text, lang)."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i : i + k])] += 1
    out = set()
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, a in phrases.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * a >= absorbed * n[q[i : i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inner:
                score, cut = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        out |= {(lang, r, p.decode(), -a, left, right, total[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize(("longest", "absorbed", "top"), [(5, 100, 2000), (3, 60, 7)])
def test_phrases_match_plain_counts(spark, longest, absorbed, top):
    draw = random.Random(5)
    phrases = ["Größe über alles", "an odd old phrase of words", "a a a a a a", "one, two three.four five", "東京 tower"]
    texts = [*ODD, *(" ".join(draw.choice([*phrases, "x", "y", "of", prose(draw.randrange(9), 3)]) for _ in range(40)) for _ in range(30))]
    rows = [(t, draw.choice(["en", "de", None, ""])) for t in texts] * 2
    rows = [(t, lang if lang != "" else "fr") for t, lang in rows]
    frame = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, n int").repartition(3)
    got = [tuple(r) for r in collocations(frame, longest=longest, least=6, top=top, absorbed=absorbed).collect()]
    want = plain_collocations(rows, longest, 6, top, absorbed)
    assert len(got) == len(want) > 10
    assert set(got) == want
    assert collocations(frame.limit(0)).count() == 0


def plain_ranking(docs, queries, top):
    terms = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    bags = [(i, Counter(terms.findall(lower(t)))) for i, t in docs]
    bags = [(i, b, sum(b.values())) for i, b in bags if b]
    number, length, held = len(bags), sum(n for *_, n in bags), Counter(t for _, b, _ in bags for t in b)
    asked = defaultdict(set)
    for name, text in queries:
        asked[name] |= set(terms.findall(lower(text)))
    out = []
    for name, own in asked.items():
        scores = []
        for i, bag, n in bags:
            norm = 50 + 50 * n * number // length
            scores.append((-sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * norm)) for t in own if t in bag), i))
        out += [(name, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_ranking_matches_plain_scores(spark, block_chars):
    draw = random.Random(3)
    words = [w for s in range(6) for w in prose(s, 30).split()]
    texts = [*ODD, *(" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(150))]
    texts += texts[20:40]  # equal scores
    queries = [(f"q{i}", " ".join(draw.choices(words, k=12))) for i in range(12)] + [("q1", "one more"), ("none", None), ("empty", ""), ("signs", "?!"), (None, words[0])]
    items = spark.createDataFrame(queries, "item_id string, text string")
    got = sorted((tuple(r) for r in rank_documents(documents(spark, texts).repartition(3), items, top=8, block_chars=block_chars).collect()), key=str)
    assert got == plain_ranking(enumerate(texts), queries, 8)
    assert rank_documents(spark.createDataFrame([], DOCUMENTS), items).count() == 0
    assert rank_documents(documents(spark, texts), items.limit(0)).count() == 0


def test_survivors_are_exact_when_no_accumulator_is_added():
    # documents 0 and 1 hold the rare term; the frequent one is worth too little to lift others past them
    first, texts = np.array([0, 2, 7]), np.array([0, 1, 0, 1, 2, 3, 4])
    worth = np.array([100, 90, 5, 30, 40, 40, 40])
    found, score = best_documents(first, texts, worth, np.array([0, 1]), 5, 2)
    assert dict(zip(found.tolist(), score.tolist(), strict=True)) == {0: 105, 1: 120}
