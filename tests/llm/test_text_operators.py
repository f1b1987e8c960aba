"""Text operators against plain versions of themselves on small made-up texts."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa

from lakeward.llm import line_dedup, near_duplicates
from lakeward.llm.byte_cnn import ByteCNN
from lakeward.llm.decontaminate import Phrases, decontaminate, find_in_shard
from lakeward.llm.hmm import HMM, cut
from lakeward.llm.language import identify
from lakeward.llm.language_model import score_texts
from lakeward.llm.mixing import rake
from lakeward.llm.nearest_labels import LabelIndex, known_terms, telling_terms
from lakeward.llm.quality_rules import learn_rules, text_statistics
from lakeward.llm.text_arrays import flat_bytes
from lakeward.llm.toxicity import score_toxicity
from lakeward.llm.url_rules import judge_urls
from pyspark.sql import functions as F

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_phrase_search_finds_every_window():
    rng, word = random.Random(1), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for _ in range(150):
        vocabulary = [f"w{i}" for i in range(rng.choice([2, 5, 30]))] + ["é", "A"]
        docs = [" ".join(rng.choices([*vocabulary, "zz", "yy"], k=rng.randint(0, 60))) if rng.random() < 0.9 else None for _ in range(8)]
        items = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 7))) for _ in range(5)]
        window = rng.choice([2, 3, 4])
        _, hit, found = find_in_shard(pa.array(docs, pa.string()), Phrases(range(5), items, window))
        at = 0
        for text, got in zip(docs, found, strict=True):
            words = word.findall(lower(text))
            marks, expected = [False] * len(words), set()
            for k, item in enumerate(items):
                parts = word.findall(lower(item))
                n = min(window, len(parts))
                for a in range(len(parts) - n + 1 if n else 0):
                    for b in range(len(words) - n + 1):
                        if words[b : b + n] == parts[a : a + n]:
                            marks[b : b + n] = [True] * n
                            expected.add(k)
            assert hit[at : at + len(words)].tolist() == marks and got == expected
            at += len(words)


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two, three FOUR! And é this."), (2, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate(docs, items, window=4, clean="text").collect()}
    assert rows[1].text == "Keep this. ! And é this." and rows[1].n_hit == 4 and rows[1].n_items == 1
    assert rows[2].text == "one two three" and not rows[2].contaminated


def test_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = [[f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 8, 40, 120]))] for _ in range(15)]
    docs = []
    for i in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"v{rng.randint(0, 9)}"
        docs.append((i, " ".join(words)))
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))} for i, t in docs for w in [t.split()]}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for crowded in (1000, 2):
        monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
        rows = near_duplicates.near_duplicates(frame).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), find(i)) for i in sets}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_repeated_lines_match_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = ["".join(rng.choices("abé ", k=rng.randint(18, 30))) for _ in range(10)]

    def edited(line):
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            i = rng.randrange(len(line))
            line = line[:i] + rng.choice(["", "c", "d" + line[i]]) + line[i + 1 :]
        return line

    docs = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randint(0, 5)))) for i in range(90)]
    seen, expected = [], {}
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            if len(line) < line_dedup.MIN_CHARS or not any(line == s or one_edit(line, s) for s in seen):
                kept.append(line)
            seen += [line] * (len(line) >= line_dedup.MIN_CHARS)
        expected[i] = "\n".join(kept)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for crowded in (60, 3):
        monkeypatch.setattr(line_dedup, "CROWDED", crowded)
        assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame).collect()} == expected


def test_statistics_match_a_plain_count_and_rules_separate(spark):
    rng = random.Random(2)
    docs = []
    for i in range(300):
        words = rng.choices(["a", "bb", "é#", "|", "ccc"] if i % 3 == 0 else ["dd", "e", "fff"], k=rng.randint(0, 40))
        docs.append((i, "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words), int(i % 3 != 0)))
    rows = text_statistics(spark.createDataFrame(docs, "doc_id long, text string, label int"))
    for r, (_, text, _) in zip(rows.orderBy("doc_id").collect(), docs, strict=True):
        words = SPACE_WORDS.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACE_WORDS.search(x)]
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
    rules = learn_rules(rows)
    assert rules and rules[0].conditions[0][0] in ("symbols_per_word", "word_length")


def test_model_likelihood_is_exact():
    model = HMM(np.random.default_rng(0).uniform(0, 9, 30))
    symbols, firsts = np.random.default_rng(1).integers(0, 30, 400), np.array([0, 1, 66, 130, 400])
    segments, first = cut(symbols, firsts, 30)
    for a, b, got in zip(firsts[:-1], firsts[1:], model.log_likelihood(segments, first), strict=True):
        state, log = model.start, 0.0
        for s in symbols[a:b]:
            state = (state @ model.moves) * model.emit[s]
            log += math.log(state.sum())
            state = state / state.sum()
        assert abs(log - got) < 1e-3 * abs(log)
    before = model.log_likelihood(segments, first).sum()
    for _ in range(3):
        model.update(model.expect(segments))
    assert model.log_likelihood(segments, first).sum() > before


def test_single_word_score_matches_plain_counts(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["the", "A", "b", f"w{i}", "é"], k=rng.randint(0, 30)))) for i in range(60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    tokens = {i: [*SPACE_WORDS.findall(lower(t)), None] for i, t in docs}
    counts = collections.Counter(w for i in tokens if i % 3 for w in tokens[i])
    total = sum(counts.values())
    for r in score_texts(frame, frame.where("doc_id % 3 != 0")).collect():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert abs(base - r.base_score) < 1e-9 * abs(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))


def test_raking_meets_every_marginal():
    tokens = np.random.default_rng(0).uniform(1, 9, (4, 3, 2))
    targets = [np.array(t) for t in ([0.4, 0.3, 0.2, 0.1], [0.5, 0.3, 0.2], [0.9, 0.1])]
    fitted = rake(tokens, targets)
    for axis, target in enumerate(targets):
        assert np.allclose(fitted.sum(axis=tuple(i for i in range(3) if i != axis)), target, atol=1e-6)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")], "rule string, verdict string")
    urls = {
        "http://a.Example.NET/en/x?q": ("example.net/en/", "allow"), "https://example.net/e": ("net/", "block"),
        "http://net/": ("net/", "block"), "http://a.net": (None, "allow"), "http://badexample.net/en/": ("net/", "block"),
        "ftp://x.org/fr/#a": ("org/fr/", "allow"), "no scheme": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_language_is_told_from_text_and_markup(spark):
    words = {"en": "the of and that with from this they", "de": "der und nicht schon über auch eine ist"}
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices(words[c].split(), k=20)), c if i % 5 else None, f"{c}.example") for i in range(80) for c in [rng.choice(["en", "de"])]]
    docs.append((80, "123 456", "en", "en.example"))
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, host string")
    got = {r.doc_id: r for r in identify(frame, declared=F.col("lang"), host=F.col("host")).collect()}
    assert all(got[i].language == host[:2] and got[i].language_accepted for i, _, _, host in docs[:80])
    assert got[80].language == "und" and not got[80].language_accepted


def test_network_learns_and_nearest_examples_are_exact():
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["plain", "words", "here", "again"], k=30)) + (" b@d##" * 4 if i % 2 else "") for i in range(400)]
    labels = np.array([i % 2 for i in range(400)], dtype=np.float32)
    held = flat_bytes(pa.array(texts[300:]))
    model = ByteCNN().train(*flat_bytes(pa.array(texts[:300])), labels[:300], passes=6)
    assert ((model.score(*held) > 0.5) == labels[300:]).mean() > 0.95

    texts = [" ".join(rng.choices([f"w{k}" for k in range(80)], k=25) + rng.choices(["vile", "nasty", "foul"], k=2 * (i % 2))) for i in range(300)]
    array, labels = pa.array(texts), np.array([i % 2 for i in range(300)], dtype=np.float32)
    terms = telling_terms(array, labels)
    index = LabelIndex(np.arange(300), labels, array, terms, np.linspace(1, 2, len(terms)), 0.5)
    rows, places, counts = known_terms(array, terms)
    weights = index._weights(rows, places, counts, 300)
    table = np.zeros((300, len(terms)))
    table[rows, places] = weights
    for i in np.unique(rows)[:60]:
        mine = rows == i
        best = np.sort(table @ table[i])[::-1][:15]
        assert np.allclose([s for s, _ in index.nearest(places[mine], weights[mine])], best[best > 0], atol=1e-6)


def test_copy_of_a_toxic_example_with_rare_words_is_found(spark):
    rng = random.Random(9)  # texts made up for the test
    docs = [(i, " ".join(rng.choices([f"w{k}" for k in range(80)], k=25) + ["vile"] * (i % 4 == 0))) for i in range(200)]
    rare = "w1 w2 w3 w4 w5 w6 w7 w8 grobnik w9 w10 w11 w12 smurdle w13"
    frame = spark.createDataFrame([*docs, (200, rare), (201, rare), (202, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(201)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(frame, labels).collect()}
    assert got[201].predicted == 1 and got[201].nearest_ids[0] == 200
    assert got[202].predicted == 0
