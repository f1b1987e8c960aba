"""Phrase mining against a plain count, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lakeward.llm import collocations as mining
from lakeward.llm.collocations import collocations

COLUMNS = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"


def plain_collocations(docs, top, longest, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(k)], strict=False))
    rows = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 50 * frequent[p[i : i + k]]
        }
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    rng, fixed = random.Random(7), ["New York City", "ünï code", "of the", "a b c d", "b c d"]
    line = lambda: "".join((rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.expovariate(0.2))}") + rng.choice([" ", " \t", ". ", ",", "\n"]) for _ in range(60))
    texts = [(line(), rng.choice(["en", "en", "de", None])) for _ in range(70)]
    return [*texts, (None, "en"), ("", "fr"), (None, None), (" . , ", "en"), texts[0], ("echo " * 4000, "en")]


@pytest.mark.parametrize("longest, least, sampled", [(3, 10, 16), (3, 10, 1), (4, 4, 10**9), (2, 3, 2)])
def test_phrases_match_a_plain_count_whatever_the_sample_proposes(spark, docs, monkeypatch, longest, least, sampled):
    monkeypatch.setattr(mining, "SAMPLED", sampled)
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "text string, lang string, phrase string, n int").repartition(4)
    found = collocations(frame, top=25, longest=longest, least=least)
    assert found.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 25, longest, least)


def test_crowded_bitmaps_and_many_hand_overs_change_nothing(spark, docs, monkeypatch):
    monkeypatch.setattr(mining, "BITMAP_BITS", 8)
    monkeypatch.setattr(mining, "HELD", 50)
    frame = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    assert sorted(map(tuple, collocations(frame, top=25).collect())) == plain_collocations(docs, 25, 3, 10)


def test_no_rows_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
