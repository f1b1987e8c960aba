"""Mix a corpus to target shares of several groupings at once.

Iterative proportional fitting rakes the tokens of each cell (source x language x topic)
until every grouping has its target shares. The raked weights become sampling probabilities.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.text_arrays import NOT_SPACE, quoted, spare_name, split_words, with_text_columns
from lakeward.session import materialize

#: So many groups of a grouping, the largest, have a share of their own; any more are pooled as OTHER.
MOST_GROUPS = 10_000
OTHER, MISSING = "(other)", "(none)"
ROUNDS = 200


def measure(texts: pa.Array) -> list[pa.Array]:
    """Words in each text, and its topic: what kind of writing it is, by its layout."""
    words = split_words(texts, NOT_SPACE)
    size = np.diff(words.text_starts)  # bytes, and one for the end
    marks = lambda byte: np.diff(np.searchsorted(np.flatnonzero(words.data == byte), words.text_starts))
    lines, bars = marks(10), marks(ord("|"))
    kinds = np.select([size < 200, bars * 40 > size, size < 60 * lines], ["note", "table", "list"], "prose")
    return [pa.array(words.counts, pa.int64()), pa.array(kinds, pa.string(), mask=pc.is_null(texts).to_numpy(zero_copy_only=False))]


def rake(tokens: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Scale the cells of ``tokens`` until the shares along every axis are the targets'.

    Cells that are 0 stay 0. Targets of groups without tokens are spread over the others.
    """
    fitted = tokens / max(tokens.sum(), 1)
    for _ in range(ROUNDS):
        before = fitted.copy()
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(tokens.ndim) if i != axis)
            now = fitted.sum(axis=others)
            wanted = np.where(now > 0, target, 0)
            factor = np.divide(wanted / max(wanted.sum(), 1e-300), now, out=np.zeros_like(now), where=now > 0)
            fitted = fitted * np.expand_dims(factor, others)
        if np.abs(fitted - before).max(initial=0) < 1e-9:
            break
    return fitted


def mix(
    documents: DataFrame, groupings: dict[str, Column], text: str = "text", key: str = "doc_id",
    targets: dict[str, dict[str, float]] | None = None,
    temper: dict[str, float] | None = None, keep: list[str] | None = None, seed: int = 1,
) -> DataFrame:
    """Add n_tokens, topic, mix_weight, mix_probability and mix_sampled to every document.

    ``groupings`` names the marginals and how a document's group is found, from any column but
    the text, and from n_tokens and topic (note, table, list or prose); null is a group of its own. ``targets`` may give shares by group for some of them; a grouping without targets
    gets its observed shares to the power ``temper`` names for it: 1 (the default) keeps them, 0
    makes all groups equal. Groups that ``targets`` doesn't name, and those beyond the MOST_GROUPS
    largest, share what is left, as one. ``mix_weight`` is target tokens per token. Probabilities are weights
    over the largest weight, so none is above 1 and expected shares meet the targets. Sampling
    depends on id and ``seed`` alone; rows with the same id draw the same number. A document
    without words has no tokens and takes the probability of its cell, 0 in a cell without any.
    """
    names = list(groupings)
    results = ("n_tokens", "topic", "mix_weight", "mix_probability", "mix_sampled")
    out = [c for c in (documents.columns if keep is None else keep) if c.lower() not in results]
    inner = {n: spare_name([*documents.columns, *results], f"group_{i}") for i, n in enumerate(names)}
    groups_of = {inner[n]: F.coalesce(groupings[n].cast("string"), F.lit(MISSING)) for n in names}
    light = [c for c in documents.columns if c != text]
    marked = lambda columns: with_text_columns(documents, text, measure, "n_tokens long, topic string", columns).withColumns(groups_of)
    cells = materialize(
        marked(light).groupBy(*[F.col(inner[n]).alias(f"g{i}") for i, n in enumerate(names)]).agg(F.sum("n_tokens").alias("tokens")), "mix-cells"
    )
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    groups, wanted = [], []
    for i, name in enumerate(names):
        shares = cells.groupBy(f"g{i}").agg((F.sum("tokens") / max(total, 1)).alias("share"))
        given = (targets or {}).get(name)
        chosen = shares.orderBy(F.desc("share"), f"g{i}").limit(MOST_GROUPS) if given is None else shares.where(F.col(f"g{i}").isin(list(given)))
        found = {r[0]: r[1] for r in chosen.collect()}
        rest = max(1 - sum(found.values()), 0.0)
        power = (temper or {}).get(name, 1.0)
        if given is None:
            goal = {g: s**power for g, s in found.items()} | {OTHER: rest**power if rest > 1e-12 else 0.0}
        else:
            goal = dict(given) | {OTHER: max(1 - sum(given.values()), 0.0)}
        groups.append(sorted(goal))
        wanted.append(np.array([goal[g] for g in groups[-1]]) / max(sum(goal.values()), 1e-300))
    pooled = [F.when(F.col(f"g{i}").isin(g), F.col(f"g{i}")).otherwise(OTHER).alias(f"g{i}") for i, g in enumerate(groups)]
    table = np.zeros([len(g) for g in groups])
    for r in cells.select(*pooled, "tokens").groupBy(*[f"g{i}" for i in range(len(names))]).agg(F.sum("tokens").alias("tokens")).collect():
        table[tuple(g.index(r[i]) for i, g in enumerate(groups))] = r["tokens"]
    weights = np.divide(rake(table, wanted) * total, table, out=np.zeros_like(table), where=table > 0)
    filled = [p for p in itertools.product(*[range(len(g)) for g in groups]) if table[p] > 0]
    schema = ", ".join(f"cell_{i} string" for i in range(len(names))) + ", cell_weight double"
    fitted = documents.sparkSession.createDataFrame([(*[g[i] for g, i in zip(groups, p, strict=True)], float(weights[p])) for p in filled], schema)
    spare = {c: spare_name([*documents.columns, *inner.values()], c) for c in fitted.columns}
    fitted = F.broadcast(fitted.withColumnsRenamed(spare))  # bounded by MOST_GROUPS and the targets given
    mine = [F.when(F.col(inner[n]).isin(g), F.col(inner[n])).otherwise(OTHER) for n, g in zip(names, groups, strict=True)]
    match = [mine[i] == F.col(spare[f"cell_{i}"]) for i in range(len(names))]
    weight = F.coalesce(F.col(spare["cell_weight"]), F.lit(0.0))
    chance = weight / float(max(weights.max(initial=0), 1e-300))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(quoted(key)), F.lit(seed)), 11) / float(2**53)
    return marked(documents.columns if text in out else light).join(fitted, match, "left").select(
        *[F.col(quoted(c)) for c in out], "n_tokens", "topic", weight.alias("mix_weight"),
        chance.alias("mix_probability"), (draw < chance).alias("mix_sampled"),
    )
