"""The texts that a language model starts from."""

import random

from lakeward.llm.labelled import MAX_SAMPLE_BYTES
from lakeward.llm.language_model import first_sample, score_texts


def test_copies_count_once_and_long_texts_take_part(spark):
    texts = ["the same text"] * 1500 + [f"text number {i}" for i in range(300)] + ["word " * 20_000, None, ""]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    found = first_sample(frame.where("text is not null")).to_pylist()
    assert len(found) == len(set(found)) == 303
    assert max(map(len, found)) <= MAX_SAMPLE_BYTES


def test_model_learns_from_long_texts_alone(spark):
    # Texts made up for the test keep to one of two subjects, which single-word counts can't tell.
    rng, subjects = random.Random(3), [["oak", "elm", "fir", "ash"], ["red", "tan", "jet", "sky"]]
    text = lambda words, k: " ".join(rng.choices(words, k=k))
    docs = [(i, text(subjects[i % 2], 8000)) for i in range(8)]
    docs += [(8, text(subjects[0], 60)), (9, text(subjects[0] + subjects[1], 60))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    gain = {r.doc_id: r.score - r.base_score for r in score_texts(frame, frame.where("doc_id < 8")).collect()}
    assert gain[8] > 10 and gain[8] > gain[9] + 10
