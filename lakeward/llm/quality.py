"""Score documents for quality with a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeward.llm.byte_cnn import ByteCNN
from lakeward.llm.labelled import labelled_sample
from lakeward.llm.text_arrays import flat_bytes, with_text_columns

#: Labelled documents that the network is fitted on, at most.
SAMPLE = 3000
PREDICT_AT = 0.7


def score_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    keep: list[str] | None = None, sample: int = SAMPLE,
) -> DataFrame:
    """Add score (chance of label 1) and predicted (1 from PREDICT_AT on) to every document.

    The network learns from at most ``sample`` rows of ``labels`` and sees nothing but the
    text's bytes. Null texts are scored as empty ones. When the labels don't hold both 0 and 1,
    every score is their mean, or 0.5 without labels. Rows stay as they are, repeated ones too;
    columns with the names of results are replaced.
    """
    _, texts, known, _ = labelled_sample(documents, labels, label, sample, key, text)
    constant = float(known.mean()) if len(known) else 0.5
    model = ByteCNN().train(*flat_bytes(texts), known) if 0 < constant < 1 and len(set(known)) == 2 else None
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        fitted = shared.value
        scores = fitted.score(*flat_bytes(texts)) if fitted else np.full(len(texts), constant)
        return [pa.array(scores, pa.float64()), pa.array(scores >= PREDICT_AT).cast(pa.int32())]

    return with_text_columns(documents, text, score, "score double, predicted int", keep)
