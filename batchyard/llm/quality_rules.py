"""Quality filtering by weak supervision.

Each rule is a labelling function that votes good, votes bad or abstains. Rule accuracies are not
fixed in advance: expectation-maximisation (EM) estimates them from rule agreement across the whole
corpus, and each document is scored by its posterior probability of being good. A single outlier
metric therefore does not reject a document, as it would if every rule had to pass.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.llm.tasks import annotate_rows, to_utf8_bytes
from batchyard.runtime.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_RULES = 12
# Accuracy estimates are smoothed with pseudo-counts at this prior accuracy. This prevents label
# switching and keeps estimates stable on a corpus with no bad documents. The pseudo-count is a
# fraction of the corpus size because a fixed count would dominate a small corpus.
PRIOR_SHARE, PRIOR_ACCURACY = 0.001, 0.8
MAX_ITERATIONS, TOLERANCE = 500, 1e-9

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_plain_words",
    "n_top_word",
)
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = string.whitespace.encode()
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_ASCII_AS_LETTERS = bytes(range(128)) + b"x" * 128


@dataclass(frozen=True)
class Rule:
    """Threshold rule that votes good on low values, bad on high values and abstains in between.

    ``measure`` is a SQL expression over the signal columns. The rule also abstains when it is null
    or the text has fewer than ``min_words`` words.
    """

    name: str
    measure: str
    good_up_to: float
    bad_from: float
    min_words: int = MIN_WORDS

    def vote(self) -> Column:
        """Return a column with the rule's vote for each row."""
        value = F.when(F.col("n_words") >= self.min_words, F.expr(self.measure))
        return (
            F.when(value <= self.good_up_to, GOOD)
            .when(value >= self.bad_from, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.05, 0.15),
    Rule("punctuation", "try_divide(n_punctuation, word_chars)", 0.08, 0.13),
    Rule("odd_words", "1 - try_divide(n_plain_words, n_words)", 0.35, 0.5),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.15, 0.35),
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 6.5)", 3.0, 3.5),
    Rule("dominant_word", "try_divide(n_top_word - 1, n_words)", 0.15, 0.25),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.1, 0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    )
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    num_repeated = prev_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            num_repeated += start + REPEAT_WINDOW - max(start, prev_end)
            prev_end = start + REPEAT_WINDOW
    return num_repeated


def _compute_signals(text: bytes) -> tuple[int, ...]:
    def count_bytes(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count_bytes(_WHITESPACE + _CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_bytes(_CAPITALS),
        count_bytes(_PUNCTUATION),
        sum(map(bytes.isalpha, text.translate(_NON_ASCII_AS_LETTERS).split())),
        max(Counter(words).values(), default=0),
    )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the signal columns used by the rules. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``: number of words and of code points in them.
    - ``n_plain_words``: words that contain only letters.
    - ``n_top_word``: occurrences of the most frequent word.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_capitals``, ``n_punctuation``: ASCII uppercase and punctuation characters.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.

    All counts are 0 for a null or empty text.
    """
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return annotate_rows(docs, [to_utf8_bytes()], schema, _compute_signals)


def _compute_vote_log_odds(
    accuracy_on_good: np.ndarray, accuracy_on_bad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rule's good-vote and bad-vote contributions to the log odds of being good."""
    return np.log(accuracy_on_good / (1 - accuracy_on_bad)), np.log(
        (1 - accuracy_on_good) / accuracy_on_bad
    )


@dataclass(frozen=True)
class LabelModel:
    """Label model holding the class prior and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @classmethod
    def fit(cls, signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Fit the model on all rows, without labels.

        Rows with identical votes are equivalent to the model, so Spark counts the rows per vote
        pattern (at most ``3 ** len(rules)`` patterns) and EM runs on those counts.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules, not {len(rules)}")
        votes = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
        pattern_counts = np.array(
            sorted(signals.groupBy(*votes).count().collect()), np.int64
        )
        pattern_counts = pattern_counts.reshape(-1, len(rules) + 1)
        return cls.from_patterns(rules, pattern_counts[:, :-1], pattern_counts[:, -1])

    @classmethod
    def from_patterns(
        cls, rules: Sequence[Rule], patterns: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Run expectation-maximisation on vote patterns weighted by ``counts``."""
        good_votes = (patterns == GOOD).astype(float)
        bad_votes = (patterns == BAD).astype(float)
        voted = good_votes + bad_votes
        pseudo_count = PRIOR_SHARE * max(counts.sum(), 1)

        def estimate_accuracy(
            class_counts: np.ndarray, correct_votes: np.ndarray
        ) -> np.ndarray:
            num_correct = class_counts @ correct_votes + pseudo_count * PRIOR_ACCURACY
            return num_correct / (class_counts @ voted + pseudo_count)

        # Initialize the posterior so that each bad vote halves the probability of being good.
        posterior = 0.5 ** bad_votes.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            good_counts = counts * posterior
            prior = (good_counts.sum() + pseudo_count) / (
                counts.sum() + 2 * pseudo_count
            )
            accuracy_on_good = estimate_accuracy(good_counts, good_votes)
            # Clamp to chance level so that a good vote never lowers a document's score.
            accuracy_on_bad = np.maximum(
                estimate_accuracy(counts - good_counts, bad_votes), 1 - accuracy_on_good
            )
            good_weights, bad_weights = _compute_vote_log_odds(
                accuracy_on_good, accuracy_on_bad
            )
            log_odds = (
                math.log(prior / (1 - prior))
                + good_votes @ good_weights
                + bad_votes @ bad_weights
            )
            previous = posterior
            posterior = np.exp(-np.logaddexp(0, -log_odds))
            if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
                break
        return cls(
            tuple(rules),
            float(prior),
            accuracy_on_good.tolist(),
            accuracy_on_bad.tolist(),
        )

    def posterior(self) -> Column:
        """Return the probability that a row is good, given its signals."""
        weights = _compute_vote_log_odds(
            np.array(self.accuracy_on_good), np.array(self.accuracy_on_bad)
        )
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, good_weight, bad_weight in zip(
            self.rules, *map(np.ndarray.tolist, weights)
        ):
            vote = rule.vote()
            log_odds += (
                F.when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))

    def judge(self, signals: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Add the ``base_failed``, ``quality``, ``objections`` and ``kept`` columns.

        A document fails the base check if it has fewer than 10 words or more than 20% of them are
        in repeated n-grams. Otherwise it is kept if its posterior ``quality`` is at least
        ``min_quality``. ``objections`` lists the names of the rules that voted bad.
        """
        num_words = F.col("n_words")
        num_repeated = F.col("n_repeat_words")
        failed_rules = [F.when(rule.vote() == BAD, rule.name) for rule in self.rules]
        scored = signals.withColumns(
            {
                "base_failed": (num_words < MIN_WORDS)
                | (100 * num_repeated > MAX_REPEAT_PERCENT * num_words),
                "quality": self.posterior(),
                "objections": F.array_compact(F.array(*failed_rules)),
            }
        )
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
        )


def judge_quality(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Score every document using rules whose accuracies are learned from the corpus itself.

    Returns the columns of ``docs`` except ``text``, plus those added by ``with_signals`` and
    ``LabelModel.judge``. The texts are scanned once. Null and empty texts fail the base check.
    """
    signals = materialize(with_signals(docs).drop("text"), "quality-signals")
    return LabelModel.fit(signals).judge(signals, min_quality)


def drop_poor_documents(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Return the documents that pass the weighted quality rules, preserving the input schema.

    The texts are scanned twice, to fit and to score, which avoids shuffling them in a join with
    their scores. Null and empty texts are dropped.
    """
    signals = with_signals(docs.select("text", F.struct("*").alias("row")))
    return (
        LabelModel.fit(signals)
        .judge(signals, min_quality)
        .filter("kept")
        .select("row.*")
    )
