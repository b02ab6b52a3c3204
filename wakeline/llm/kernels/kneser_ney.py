"""Interpolated modified Kneser-Ney estimates for bigrams.

The formulas follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

import numpy as np

# Discounts for counts 0, 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Surprisals are quantized to integer units so that sums do not depend on summation order.
UNITS_PER_NAT = 512
# Word stats have one column per word. Rows 0-4 count the distinct successors seen 1, 2, 3, 4 and 5+ times; row 5 is
# the total count of bigrams starting with the word; row 6 is its number of distinct predecessors.
WORD_STATS_ROWS = 7
COUNT_OF_COUNTS_SIZE = 10


def compute_word_stats(
    n_words: int, first: np.ndarray, counts: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute word stats from distinct (``first``, ``second``) bigrams and their ``counts``. Results are additive."""
    by_count = np.bincount(
        (np.minimum(counts, 5) - 1) * n_words + first, minlength=5 * n_words
    ).reshape(5, n_words)
    totals = np.bincount(first, counts, n_words).astype(np.int64)
    return np.vstack([by_count, totals, np.bincount(second, minlength=n_words)])


def compute_count_of_counts(stats: np.ndarray) -> np.ndarray:
    """Count the bigrams seen 1 to 4 times, the words with 1 to 4 and 5+ predecessors, and all distinct bigrams.

    ``stats`` must be fully aggregated for the words it covers. Results for disjoint sets of words can be summed.
    """
    word_histogram = np.bincount(np.minimum(stats[6], 5), minlength=6)[1:]
    return np.concatenate([stats[:4].sum(axis=1), word_histogram, [stats[6].sum()]])


class Smoothing:
    """Smoothing parameters from the full vocabulary's count-of-counts. Unknown words are treated as one extra word.

    With ``leave_one_out``, each bigram is estimated with the current occurrence excluded from the counts, which
    avoids bias when scoring the training corpus itself.
    """

    def __init__(self, count_of_counts: np.ndarray, leave_one_out: bool) -> None:
        bigram_hist, word_hist, (n_bigram_types,) = np.split(count_of_counts, [4, 9])
        self.left_out = int(leave_one_out)
        self.types = n_bigram_types or 1
        self.discounts = estimate_discounts(bigram_hist)
        self.word_discounts = estimate_discounts(word_hist[:4])
        self.floor = (self.word_discounts[[1, 2, 3, 3, 3]] @ word_hist or 1) / (
            word_hist.sum() + 1
        )

    def weights(self, stats: np.ndarray) -> np.ndarray:
        """Return each word's total count, discount mass and predecessor count, plus a zero column for unknown words."""
        return np.pad(
            [stats[5], self.discounts[[1, 2, 3, 3, 3]] @ stats[:5], stats[6]],
            [(0, 0), (0, 1)],
        )

    def surprisal(
        self, weights: np.ndarray, word_indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return ``-log P(second | first)`` for each bigram, split into two rows that sum to it.

        ``word_indices`` are column indices into ``weights``. For an unseen bigram each row depends on only one word,
        so the two can be computed independently. For a seen bigram the first row holds the entire value.
        """
        (totals, discount_mass, predecessors), (first, second) = weights, word_indices
        counts = np.maximum(counts, self.left_out)
        seen = counts - self.left_out
        total = totals[first] - self.left_out
        discount = self.discounts.take(seen, mode="clip")
        divisor = np.maximum(total, 1)
        backoff_mass = (
            discount_mass[first] - self.discounts.take(counts, mode="clip") + discount
        )
        backoff = np.where(total > 0, backoff_mass / divisor, 1)
        unigram_prob = self._continuation(
            np.maximum(predecessors[second] - self.left_out * (seen == 0), 0)
        )
        prob = (seen - discount) / divisor + backoff * unigram_prob
        return _quantize_surprisal(
            np.array(
                [np.where(seen > 0, prob, backoff), np.where(seen > 0, 1, unigram_prob)]
            )
        )

    def word_surprisal(self, weights: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return each second word's surprisal under the continuation model, which counts each distinct bigram once."""
        return _quantize_surprisal(self._continuation(weights[2][second]))

    def _continuation(self, predecessors: np.ndarray) -> np.ndarray:
        discount = self.word_discounts.take(predecessors.astype(np.int64), mode="clip")
        return (predecessors - discount + self.floor) / self.types


def estimate_discounts(n_types: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the numbers of n-gram types seen 1 to 4 times."""
    if n_types.all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * n_types[0]
            / (n_types[0] + 2 * n_types[1])
            * n_types[1:]
            / n_types[:-1]
        )
        if (discounts > 0).all():
            return np.concatenate([[0], discounts])
    return np.array(FALLBACK_DISCOUNTS)


def _quantize_surprisal(probability: np.ndarray) -> np.ndarray:
    return np.rint(-UNITS_PER_NAT * np.log(probability)).astype(np.int64)
