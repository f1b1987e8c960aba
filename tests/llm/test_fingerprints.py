"""Fingerprint groups against a plain version, on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from lakeward.llm import vantage_tree
from lakeward.llm.fingerprints import fingerprints, similar_fingerprints
from lakeward.llm.vantage_tree import VantageTree, groups

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(points, reach):
    labels = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if (int(a) ^ int(points[j])).bit_count() <= reach and labels[i] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if x == high else x for x in labels]
    return labels


def crowd(random_, size):
    """Fingerprints of which half are a few bits from one of two others."""
    far = [random_.getrandbits(64) for _ in range(size // 2)]
    near = [far[i % 2] ^ sum(1 << bit for bit in random_.sample(range(64), random_.randrange(5))) for i in range(size - len(far))]
    return np.unique(np.array([*far, *near], np.uint64))


def test_fingerprints_match_a_plain_count():
    rng = random.Random(1)
    texts = [None, "", " \t", "One", "one  TWO", "é ünï 漢字 😀", "x " * 2000] + [
        "".join(rng.choice(["ab", "Cd", "é", "f"]) + rng.choice([" ", "\n\n", "\t "]) for _ in range(rng.choice([3, 40, 600]))) for _ in range(40)
    ]
    assert fingerprints(pa.array(texts, pa.string())).tolist() == [plain_fingerprint(t) for t in texts]


def test_every_close_pair_shares_a_leaf_and_groups_are_exact(monkeypatch):
    monkeypatch.setattr(vantage_tree, "FEW", 20)
    monkeypatch.setattr(vantage_tree, "HELD", 50)
    for seed in range(4):
        points = crowd(random.Random(seed), 400)
        assert groups(points, 2).tolist() == plain_groups(points, 2)
        tree = VantageTree.build(points[::3], 2, 8)
        place, leaf = tree.route(points)
        leaves = [set(leaf[place == i].tolist()) for i in range(len(points))]
        i, j = np.nonzero(vantage_tree.apart(points[:, None], points) <= 2)
        assert tree.leaves > 5 and all(leaves[a] & leaves[b] for a, b in zip(i.tolist(), j.tolist(), strict=True))


def test_documents_are_grouped_by_their_fingerprints(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 90, 300]))] for _ in range(12)]
    docs = [(i, None if i == 5 else "" if i in (3, 9) else " ".join(base[i % 12][: len(base[i % 12]) - i % 2] + ["end"] * (i % 3 == 0))) for i in range(120)]
    docs += [(7, docs[7][1]), (None, docs[8][1]), (None, "alone " * 5)]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, fingerprint string, node int").repartition(4)
    prints = [plain_fingerprint(t) for _, t in docs]
    labels = plain_groups(prints, 2)
    least = {x: min((d[0] for d, y in zip(docs, labels, strict=True) if y == x and d[0] is not None), default=None) for x in set(labels)}
    expected = [(d[0], f"{p:016x}", least[x]) for d, p, x in zip(docs, prints, labels, strict=True)]
    assert sorted(map(tuple, similar_fingerprints(frame).collect()), key=str) == sorted(expected, key=str)
    assert similar_fingerprints(frame.where("doc_id < 0")).collect() == []
