"""Test base rule counts and Kneser-Ney perplexities against reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest

from paysieve.llm import jobs, jobs_sql
from paysieve.llm.blocks import Layout
from paysieve.sources.outputs import write_table
from tests.llm.corpora import generate_words, words_of
from tests.support import assert_matches_sql, run_sql, scale_dir

TINY_LAYOUT = Layout(block_words=60, shard_words=70, passes=2)


def extract_ngrams(text, order):
    padded = [""] * (order - 1) + words_of(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


class ReferenceKneserNeyModel:
    """Dictionary-based modified Kneser-Ney model. Reuses the discounts and vocabulary size of base_model, if given."""

    def __init__(self, ngrams, order, base_model=None):
        self.followers, self.discounts, counts = defaultdict(dict), {}, Counter(ngrams)
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs, self.discounts[n] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)
        self.size = len(self.followers[()]) + 1
        if base_model:
            self.discounts = base_model.discounts
            self.size = base_model.size

    def probability(self, ngram):
        if not ngram:
            return 1 / self.size
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        if not followers:
            return lower_order_prob
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())


def perplexity(probabilities):
    return (
        math.exp(-sum(map(math.log, probabilities)) / len(probabilities))
        if probabilities
        else None
    )


def base_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [" ".join(generate_words(rng, rng.randrange(12, 40), 90)) for _ in range(16)]


def test_sample_corpus_results_agree_with_sql_and_labels(spark):
    data_dir = scale_dir("sf0.01")
    results = jobs.quality_verdicts(spark, data_dir).toArrow()
    assert_matches_sql(results.select(range(7)), data_dir, jobs_sql.BASE_RULE_COUNTS)
    labelled_results = results.to_pandas().merge(
        run_sql(data_dir, "FROM labels").to_pandas()
    )
    retention_rate = (
        labelled_results[~labelled_results.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rate[1] > 0.95 and retention_rate[0] < 0.1
