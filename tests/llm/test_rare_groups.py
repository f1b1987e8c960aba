"""Long texts, rare languages, small sources and short lines are not passed over."""

import random

from pyspark.sql import functions as F

from lakeward.llm.language import identify
from lakeward.llm.line_dedup import remove_repeated_lines
from lakeward.llm.mixing import mix
from lakeward.llm.quality import score_quality
from lakeward.llm.toxicity import score_toxicity


def test_models_learn_from_long_texts(spark):
    rng = random.Random(1)  # texts made up for the test, all over 20 KB
    text = lambda bad: " ".join(rng.choices(["plain", "words", "here", "again"] + ["b@d##", "vile"] * bad, k=4500))
    docs = [(i, text(i % 2)) for i in range(80)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    labels = frame.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    good = {r.doc_id: r.score for r in score_quality(frame, labels).collect()}
    assert min(good[i] for i in range(60, 80, 2)) > max(good[i] for i in range(61, 80, 2))
    assert {r.doc_id: r.predicted for r in score_toxicity(frame, labels).collect()} == {i: i % 2 for i in range(80)}


def test_rare_languages_are_recognised_or_trusted(spark):
    words = {
        "en": "the of and that with from this they have been which their", "fi": "ja ettei mutta kuitenkin myös sitten hyvää päivää yhdessä",
        "sw": "ninakupenda mwanafunzi kitabu wengine pamoja nyumbani kwenda",
    }
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices(words[c].split(), k=25)), c) for i, c in enumerate(["en"] * 1000 + ["fi"] * 9 + ["sw"])]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(4)
    found = identify(frame, declared=F.col("lang"), keep=["doc_id", "lang"]).where("not language_accepted or language != lang")
    assert found.collect() == []


def test_every_source_has_a_target_of_its_own(spark):
    sizes = {"large": 4000, "small": 36, "tiny": 1}
    rows = [(i, "word " * 10, s) for i, s in enumerate(x for s, n in sizes.items() for x in [s] * n)]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"source": F.col("source")}, temper={"source": 0.5})
    weights = {r.source: r.w for r in mixed.groupBy("source").agg(F.first("mix_weight").alias("w")).collect()}
    for source, n in sizes.items():  # a source's share becomes its root, so a token weighs the inverse root
        assert abs(weights[source] / weights["large"] - (4000 / n) ** 0.5) < 1e-6


def test_short_lines_go_when_asked_to(spark):
    frame = spark.createDataFrame([(1, "menu\nfirst"), (2, "menu\nother"), (3, "\n\nmenu")], "doc_id long, text string")
    texts = lambda **given: [r.text for r in remove_repeated_lines(frame, **given).orderBy("doc_id").collect()]
    assert texts() == ["menu\nfirst", "menu\nother", "\n\nmenu"]
    assert texts(min_chars=4) == ["menu\nfirst", "other", "\n"]
