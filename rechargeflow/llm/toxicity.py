"""Toxicity scores from weak supervision.

Words and word beginnings that labelled toxic texts have in common become
voters. A generative label model estimates how often each voter fires on toxic
and on clean texts and which voters repeat each other, and turns the votes of a
text into a probability. A linear classifier trained on these probabilities
scores any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy
from rechargeflow.llm.simhash import near_duplicates

#: Lengths of word beginnings that can be patterns; they catch inflected and compound forms.
STEMS = (4, 5, 6, 7, 8)
WORDS = re.compile(r"\w+").findall


def terms(text: str | None, stems: tuple[int, ...] = STEMS) -> set[str]:
    """Lower-cased words of a text, and their beginnings marked by ``*``."""
    words = set(WORDS((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in stems))


@dataclass
class LabelModel:
    """Class prior and, per voter, how often it fires on toxic and on clean texts, and its weight."""

    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of toxic for each row of 0/1 votes."""
        fires = np.log(self.toxic / self.clean) * self.weight
        silent = np.log((1 - self.toxic) / (1 - self.clean)) * self.weight
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (fires - silent) + silent.sum()
        return 1 / (1 + np.exp(-np.clip(odds, -35, 35)))


def fit_label_model(
    votes: np.ndarray, toxic: np.ndarray, clean: np.ndarray, sizes: tuple[int, int], trust: float = 3.0, steps: int = 12
) -> LabelModel:
    """Estimate accuracies and correlations by expectation maximisation.

    ``toxic`` and ``clean`` count in how many labelled texts of either kind, ``sizes`` of
    them, each voter fires. They are where the estimates start, and count ``trust`` times as
    much as a text that is judged by its votes; without them rare voters would drift
    into a class of their own. Voters that still nearly always agree once the class is
    accounted for share one vote: each weighs as much as one over the number of its repetitions.
    """
    votes = votes.astype(np.float64)
    known, weight = np.array(sizes, np.float64), np.ones(votes.shape[1])
    q, prior = np.zeros(len(votes)), (known[0] + 1) / (known.sum() + 2)
    yes, no, fired, wrong = known[0], known[1], toxic, clean
    for step in range(steps + 1):
        fires = np.clip((fired + 0.1) / (yes + 2), 1e-4, 0.99)
        errs = np.clip((wrong + 0.1) / (no + 2), 3e-4, 0.99)
        if step:
            rest = votes - q[:, None] * fires - (1 - q)[:, None] * errs
            norm = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            related = (rest.T @ rest) / np.outer(norm, norm) >= 0.95
            np.fill_diagonal(related, True)
            weight = 1 / related.sum(axis=1)
        model = LabelModel(prior, fires, errs, weight)
        new = model.posterior(votes)
        if step and np.abs(new - q).max(initial=0) < 1e-4:
            break
        q = new
        yes, no = q.sum() + trust * known[0], (1 - q).sum() + trust * known[1]
        fired, wrong = q @ votes + trust * toxic, (1 - q) @ votes + trust * clean
        prior = (yes + 1) / (yes + no + 2)
    return model


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        slope = x.T @ (p - target) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    """Weights of terms; a text's score is the logistic function of their sum."""

    weights: dict[str, float]
    constant: float

    def __post_init__(self):
        self.stems = tuple(sorted({len(t) - 1 for t in self.weights if t.endswith("*")}))

    def score(self, text: str | None) -> float:
        # Sorted, since the sum of floats depends on their order.
        found = sorted(terms(text, self.stems) & self.weights.keys())
        total = self.constant + sum(self.weights[t] for t in found)
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 12_000,
    most_voters: int = 400,
    most_chars: int = 100_000,
) -> ToxicityModel:
    """Learn from labelled and unlabelled documents.

    ``usable`` limits the ids that may be learned from. About
    ``sample_rows`` labelled documents and as many of any kind are drawn by a hash of the id,
    without texts over ``most_chars``; these bounds hold at any table size. Only one text of each
    group of near copies is used, so that a text's own words don't look common.

    Labels serve to find voters and to say how they start: a term becomes one when it occurs in at least 3 texts
    and 0.5 percent of the toxic ones and hardly ever in clean ones; the ``most_voters`` most
    frequent are kept. What the label model then says of each text follows from the votes
    alone, and the classifier learns from that. Without labelled toxic texts every score is low.
    """
    allowed = F.lit(True) if usable is None else usable
    known = labels.where(F.col(label_col).isin(0, 1) & allowed)
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))

    def share(rows: DataFrame, name: str) -> Column:
        drawn = F.pmod(F.xxhash64("id", F.lit(name)), F.lit(1 << 30)) / (1 << 30)
        return drawn <= sample_rows / max(rows.count(), 1)

    texts = docs.where(allowed).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most about ``sample_rows`` labels are broadcast.
    sample = texts.join(F.broadcast(known.where(share(known, "toxicity sample"))), "id", "left")
    sample = sample.where((F.length("text") <= most_chars) & (F.col("toxic").isNotNull() | share(texts, "unlabelled sample")))
    sample = stored_copy(sample.dropDuplicates(["id"]), "toxicity-sample")
    first = near_duplicates(sample, id_col="id").where("id = component_id").select("id")

    rows = stored_copy(sample.join(first, "id").select("id", F.col("toxic").cast("int").alias("toxic"), "text"), "toxicity-texts")
    id_type = docs.schema[id_col].dataType.simpleString()

    def found_terms(texts: DataFrame, wanted: set[str] | None = None) -> DataFrame:
        """(id, toxic, terms) with all terms of each text, or the ``wanted`` ones."""
        stems = STEMS if wanted is None else tuple({len(t) - 1 for t in wanted if t.endswith("*")})

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                some = [terms(t.as_py(), stems) for t in b["text"]]
                some = pa.array([sorted(s if wanted is None else s & wanted) for s in some], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([b["id"], b["toxic"], some], ["id", "toxic", "terms"])

        return texts.mapInArrow(split, f"id {id_type}, toxic int, terms array<string>")

    count, n_toxic = rows.agg(F.count("toxic"), F.sum("toxic")).first()
    n_toxic = n_toxic or 0
    n_clean = count - n_toxic
    # At least 20 times as frequent among toxic texts, one clean text in a thousand allowed for.
    voters = (
        found_terms(rows.where("toxic is not null"))
        .select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .where((F.col("t") >= max(3, 0.005 * n_toxic)) & (F.col("c") * n_toxic * 20 <= F.col("t") * n_clean))
        .orderBy(F.desc("t"), "c", "term")
        .limit(most_voters)
        .collect()
    )
    if not voters:
        return ToxicityModel({}, -3.0)
    names = {v.term: n for n, v in enumerate(voters)}
    votes = found_terms(rows, set(names)).select("id", "terms").orderBy("id").collect()
    x = np.zeros((len(votes), len(names)), np.float32)
    for n, row in enumerate(votes):
        x[n, [names[t] for t in row.terms]] = 1
    fired, wrong = (np.array([v[c] for v in voters], np.float64) for c in ("t", "c"))
    posterior = fit_label_model(x, fired, wrong, (n_toxic, n_clean)).posterior(x)
    weights = fit_linear(x, posterior)
    return ToxicityModel({t: float(weights[n]) for t, n in names.items()}, float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs`` but the text, with ``score`` from 0 to 1 for each whole text.

    A null or empty text gets the score of a text without any known term. A
    column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in (text_col, "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in b[text_col]], pa.float64())
            yield pa.RecordBatch.from_arrays([*(b[c] for c in others), scores], [*others, "score"])

    return docs.select(*others, text_col).mapInArrow(run, docs.select(*others).schema.add("score", "double"))
