"""Text quality by positive-unlabelled learning.

Only good texts carry a label that is trusted; everything else is an unlabelled mixture of good and
bad. A logistic model is fitted by minimising the non-negative unbiased risk (Kiryo et al., 2017),
which needs the share of good texts in the mixture. That share is estimated from the same samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.llm.words import Texts, slices, words
from emberflow.session import ship_package

SAMPLE_ROWS = 8000
N_FEATURES = 256 + 4


def features(texts: Texts) -> np.ndarray:
    """One row per text: square roots of the shares of each byte value, then of words that repeat
    the word before, of words that repeat the one two before, of upper-case letters among all
    letters, and of distinct neighbours among byte pairs that stay in one class (letter runs)."""
    n = len(texts)
    sizes = np.diff(texts.offsets)
    of = np.repeat(np.arange(n), sizes)
    counts = np.bincount(of * 256 + texts.data, minlength=n * 256).reshape(n, 256)
    out = np.zeros((n, N_FEATURES), np.float32)
    out[:, :256] = counts / np.maximum(sizes, 1)[:, None]
    found = words(texts)
    of_word, many = found.text_index(), np.maximum(np.diff(found.offsets), 1)
    for lag in (1, 2):
        same = (found.hash[lag:] == found.hash[:-lag]) & (of_word[lag:] == of_word[:-lag])
        out[:, 255 + lag] = np.bincount(of_word[lag:][same], minlength=n) / many
    upper, lower = counts[:, 65:91].sum(1), counts[:, 97:123].sum(1)
    out[:, 258] = upper / np.maximum(upper + lower, 1)
    out[:, 259] = np.minimum(1, many / np.maximum(sizes, 1))
    return np.sqrt(out)


@dataclass
class Model:
    """Logistic model on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip((rows - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int, rate: float,
             decay: float) -> tuple[np.ndarray, float]:
    """Fit by Adam on all rows. Without a prior, unlabelled texts simply count as bad ones."""
    theta = np.zeros(positive.shape[1] + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    rows_p = np.hstack((positive, np.ones((len(positive), 1))))
    rows_u = np.hstack((unlabelled, np.ones((len(unlabelled), 1))))
    for step in range(1, steps + 1):
        p, u = 1 / (1 + np.exp(-rows_p @ theta)), 1 / (1 + np.exp(-rows_u @ theta))
        good = -(1 - p) @ rows_p / len(p)
        bad_u, bad_p = u @ rows_u / len(u), p @ rows_p / len(p)
        if prior is None:
            slope = good + bad_u
        else:
            # Risk of bad texts among the unlabelled, less the part that good ones contribute.
            risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
            slope = prior * good + bad_u - prior * bad_p if risk >= 0 else prior * bad_p - bad_u
        slope[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.5) -> float:
    """Share of good texts among the unlabelled, from scores of both samples.

    Above any score, the unlabelled hold at least the prior times the share of positives there, with
    equality where no bad text scores as high. The smallest ratio over all scores that at least
    `least_share` of the positives reach is thus an estimate of the prior. The sampling error is taken
    off: with too high a prior, the non-negative risk would count bad texts among the good ones.
    """
    at = np.quantile(positive, np.linspace(0, 1 - least_share, 50))
    above_p = 1 - np.searchsorted(np.sort(positive), at) / len(positive)
    above_u = 1 - np.searchsorted(np.sort(unlabelled), at) / len(unlabelled)
    error = np.sqrt(1 / len(positive) + 1 / len(unlabelled))
    return float(np.clip((above_u / above_p).min() - error, 0.05, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400, rate: float = 0.05,
        decay: float = 8.0) -> Model:
    """Fit the model to features of trusted good texts and of unlabelled ones.

    Weights are held small by `decay` over the number of good texts, so more so in a small sample.
    If either sample is empty nothing can be learned, and every text scores 0.5.
    """
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0, 0.5)
    decay = decay / len(positive)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-2
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    # Texts that the first model has seen would look more different from each other than they are.
    weights, bias = _descend(p[::2], u[::2], None, steps // 2, rate, 2 * decay)
    prior = estimate_prior(*((part[1::2] if len(part) > 1 else part) @ weights + bias for part in (p, u)))
    weights, bias = _descend(p, u, prior, steps, rate, decay)
    return Model(mean, scale, weights, bias, prior)


def _features_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        rows = [features(part) for part in slices(column)]
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0, np.float32)
        yield pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * N_FEATURES, pa.int32()), pa.array(flat))


def _sample(texts: DataFrame, rows: int) -> np.ndarray:
    """Features of about `rows` texts, chosen by a hash; never more than 1.2 times as many."""
    count = texts.count()
    share = min(1.0, rows / max(1, count))
    chosen = texts.where(F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    out = chosen.select(F.arrow_udf(_features_column, "array<float>")("text").alias("f")).limit(int(1.2 * rows))
    columns = out.toArrow().column(0).combine_chunks()
    return columns.flatten().to_numpy().reshape(-1, N_FEATURES).astype(np.float64)


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, quality: 1 for good texts).

    Only labels of 1 are used; a missing or null label means unlabelled. The model is fitted on the
    driver to a bounded sample of about `sample_rows` good and as many unlabelled texts.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    good = labels.where("quality = 1").select(F.col("doc_id").alias("id")).distinct()
    return fit(_sample(texts.join(good, "id", "left_semi"), sample_rows), _sample(texts, sample_rows))


def quality(text: str | Column, model: Model) -> Column:
    """The model's score of a text column, from 0 to 1; a null text scores as an empty one."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [model.score(features(part)) for part in slices(column)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))
    return F.arrow_udf(score, "double")(text)
