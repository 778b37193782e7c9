"""Nearest neighbours against all products, and the language model's probabilities. Inputs are invented."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberflow.llm import language_model, neighbours
from emberflow.llm.words import mix, slices


def test_neighbours_match_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate((rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1)), np.ones((60, 16))))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [math.nan] * 16), (1060, [None] * 16), (1080, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 660, 20):
        scores = (vectors * vectors[q]).sum(1)
        want = [i for i in np.lexsort((np.arange(660), -scores)) if i != q][:10]
        mine = [r for r in got if r.query_id == q]
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(r.score == scores[r.vec_id] for r in mine)
        hits += len({r.vec_id for r in mine} & set(want))
        if q >= 600:
            assert [r.vec_id for r in mine] == want
    assert len(got) == 330 and hits >= 0.9 * 330
    assert neighbours.nearest_neighbours(frame.where("vec_id < 3"), F.lit(True)).count() == 6
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_model_is_a_distribution_and_counts_exactly(spark):
    texts = ["a b a c", "b a d d d", None, "A b b", ""] * 3 + ["c d e f g", "h i j"]
    model = language_model.learn(spark.createDataFrame([(t,) for t in texts], "text string"), order=2)
    tokens = [w for t in texts for w in [*(t or "").lower().split(), None]]
    assert (model.n_tokens, model.n_words) == (len(tokens), len(set(tokens)))

    def score(text):
        return [x[0] for x in model.score(next(slices(pa.array([text]))))]

    n, known, base, _ = score("a zz B")
    want = sum(math.log10((tokens.count(w) + 1) / (len(tokens) + len(set(tokens)) + 1)) for w in ("a", "zz", "b", None))
    assert (n, known) == (4, 3) and math.isclose(base, want)
    # Texts of one word w have the probability P(w) * P(end | w); dividing by the second leaves a distribution.
    words = [*"abcdefghij", "unseen"]
    end = score("")[3]
    total = 10**end
    for word in words:
        once, twice, thrice = (score(" ".join([word] * k))[3] for k in (1, 2, 3))
        after_itself = thrice - twice
        first_and_end = once
        own, _ = language_model.tokens(next(slices(pa.array([word]))))
        rank, count = model.ranks(np.sort(own[:1]))
        given, chance = model.word_numbers(rank)
        end_rank, _ = model.ranks(np.array([language_model.END]))
        _, end_chance = model.word_numbers(end_rank)
        pairs = model.pair_counts(language_model._pair(rank, end_rank))[0] if rank[0] >= 0 else 0
        at_end = end_chance[0] if not count[0] else (pairs - model.off_pair[min(pairs, 3)] + given[0] * end_chance[0]) / count[0]
        total += 10**first_and_end / at_end
        assert after_itself < 0
    assert math.isclose(total, 1, rel_tol=1e-9)


def plain_model(texts, order):
    """The same model from plain counts: a function that gives a token's probability after the tokens before it."""
    runs = {n: Counter() for n in range(1, order + 1)}
    for text in texts:
        padded = [None] * order + [*(text or "").lower().split(), None]
        for at in range(order, len(padded)):
            for n in runs:
                runs[n][tuple(padded[at - n + 1 : at + 1])] += 1
    before = Counter(pair[1] for pair in runs[2])
    off = {n: language_model.discounts(np.array([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]))
           for n, counts in [(1, before), *((n, runs[n]) for n in range(2, order + 1))]}

    def probability(history, token, n=order):
        if n == 1:
            spared = sum(off[1][min(c, 3)] for c in before.values())
            return (before[token] - off[1][min(before[token], 3)] + spared / (len(runs[1]) + 1)) / len(runs[2])
        context = tuple(history[len(history) - n + 1 :])
        after = {run[-1]: c for run, c in runs[n].items() if run[:-1] == context}
        lower = probability(history, token, n - 1)
        if not after:
            return lower
        count = after.get(token, 0)
        return (count - off[n][min(count, 3)] + sum(off[n][min(c, 3)] for c in after.values()) * lower) / sum(after.values())

    return probability


@pytest.mark.parametrize("order, rows_per_file", [(2, 4_000_000), (3, 4_000_000), (4, 4_000_000), (3, 0.5)])
def test_scores_equal_a_plain_model(spark, monkeypatch, order, rows_per_file):
    """Also with many files for few words."""
    monkeypatch.setattr(language_model, "ROWS_PER_FILE", rows_per_file)
    rng = random.Random(order)
    texts = [" ".join(rng.choices("abcdefgh", [9, 8, 7, 5, 3, 2, 1, 1], k=rng.randint(0, 30))) for _ in range(60)] + [None]
    if rows_per_file < 1:
        texts = texts[:3]
    model = language_model.learn(spark.createDataFrame([(t,) for t in texts], "text string"), order)
    probability = plain_model(texts, order)
    new = ["", "a b a", "zz a zz b", *texts[:5], "h g f e d c b a a a a"]
    got = model.score(next(slices(pa.array(new))))[3]
    for text, score in zip(new, got, strict=True):
        tokens = [None] * order + [*(text or "").split(), None]
        want = sum(math.log10(probability(tokens[:at], tokens[at])) for at in range(order, len(tokens)))
        assert math.isclose(score, want, rel_tol=1e-9), text


def test_model_without_texts_gives_finite_scores(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    model = language_model.learn(docs.limit(0))
    rows = docs.select(language_model.perplexity_scores("text", model, docs).alias("s")).select("s.*").collect()
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) and r.n_known == 0 for r in rows)


def test_mixing_of_hashes_can_be_undone():
    values = np.random.default_rng(1).integers(0, 2**63, 1000, np.uint64)
    assert (language_model.unmix(mix(values)) == values).all()
