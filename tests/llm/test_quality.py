"""Tests for quality scoring with weakly supervised rules and the attention classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from batchyard.llm import attention, passages, queries
from batchyard.llm.quality_classifier import QualityClassifier
from batchyard.llm.quality_rules import (
    RULES,
    SIGNALS,
    LabelModel,
    drop_poor_documents,
    judge_quality,
    with_signals,
)
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    load_texts,
)
from tests.support import to_multiset


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def label_accuracy(spark, tables, predictions):
    labels = collect_by_id(load_table(spark, tables.path, "labels"), "quality")
    return np.mean(
        [
            predictions[doc_id] == labels[doc_id]
            for doc_id in predictions.keys() & labels.keys()
        ]
    )


def test_signal_counts_match_reference(spark, sample):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "x\n \n \nx\nx \n<&>",
        random_prose(0, 9) * 20_000,
    ]
    texts += [text for _, text in load_texts(spark, sample)]
    signal_counts = collect_by_id(with_signals(documents(spark, texts)), *SIGNALS[:5])
    assert signal_counts == dict(enumerate(map(plain_counts, texts)))


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((60_000, 1)) < 0.75, 1, -1)
    votes = np.where(rng.random((60_000, 4)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = 0
    model = LabelModel.from_patterns(
        RULES[:4], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_label_model_estimates_are_independent_of_corpus_size():
    patterns = np.array([[1, 1, 1, 1], [-1, -1, -1, 1]])
    counts = np.array([20, 1])
    small, large = (
        LabelModel.from_patterns(RULES[:4], patterns, counts * scale)
        for scale in (1, 10**9)
    )
    assert small.good_share == pytest.approx(large.good_share)
    assert small.accuracy_on_good == pytest.approx(large.accuracy_on_good)
    assert small.accuracy_on_bad == pytest.approx(large.accuracy_on_bad)


def test_tolerates_single_rule_failure_but_rejects_base_check_failure(spark):
    repeated_phrase = random_prose(0, 5)
    edge_cases = [
        random_prose(1, 80).upper(),
        random_prose(2, 9),
        f"{repeated_phrase} {random_prose(3, 40)} {repeated_phrase}",
        f"{repeated_phrase} {random_prose(3, 39)} {repeated_phrase}",
        None,
    ]
    spam_texts = [random_prose(seed, 50).replace(" ", "### ") for seed in range(20)]
    result = judge_quality(
        documents(
            spark, edge_cases + spam_texts + [random_prose(n, 50) for n in range(100)]
        )
    )
    flags = collect_by_id(result, "base_failed", "kept")
    assert collect_by_id(result, "objections")[0] == ["capitals"]
    assert [
        doc_id for doc_id, (base_failed, _) in sorted(flags.items()) if base_failed
    ] == [1, 3, 4]
    assert [doc_id for doc_id, (_, is_kept) in sorted(flags.items()) if is_kept] == [
        0,
        2,
        *range(25, 125),
    ]


def test_rule_predictions_match_unseen_labels(spark, larger_sample):
    predictions = collect_by_id(
        queries.rule_verdicts(spark, larger_sample.path).filter("NOT base_failed"),
        "kept",
    )
    assert label_accuracy(spark, larger_sample, predictions) >= 0.99


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weight.shape for weight in attention.GatedAttention.untrained(5, rng)]
    network = attention.GatedAttention(*(rng.normal(0, 0.4, shape) for shape in shapes))
    instances = rng.normal(size=(8, 5))
    bag_sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(weight, perturbation):
        weight += perturbation
        hidden = network.encode(instances)
        probs, _ = network.classify(
            hidden, network.attend(hidden, bag_sizes), bag_sizes
        )
        weight -= perturbation
        return -np.mean(np.log(np.where(labels, probs, 1 - probs)))

    for weight, grad in zip(network, network.gradient(instances, bag_sizes, labels)):
        perturbation = rng.normal(0, 1e-6, weight.shape)
        loss_delta = compute_loss(weight, perturbation) - compute_loss(
            weight, -perturbation
        )
        assert loss_delta == pytest.approx(2 * np.sum(grad * perturbation), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in (*EDGE_CASE_TEXTS, random_prose(0, 400), "a a a a a")
    ]
    [(doc_indices, batch_features)] = passages.encode_passages(texts)
    for i, text in enumerate(texts):
        [(_, doc_features)] = passages.encode_passages([text])
        assert np.array_equal(batch_features[doc_indices == i], doc_features)


def test_attention_identifies_single_spam_passage(spark):
    def make_text(seed, is_good, num_passages=8):
        chunks = [random_prose(1000 * seed + i, 120)[:512] for i in range(num_passages)]
        if not is_good:
            spam_index = random.Random(seed).randrange(num_passages) if seed else -1
            chunks[spam_index] = ("BUY NOW!!! " * 50)[:512]
        return "".join(chunks)

    docs = documents(spark, [(n, make_text(n, n % 2)) for n in range(1, 121)])
    labels = [(n, n % 2) for n in range(1, 130)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
    ]
    labels = create_local_df(spark, labels, "doc_id bigint, quality int")
    classifier = QualityClassifier.fit(
        docs, labels, sample_documents=100, sample_passages=700
    )
    scored_df = classifier.score(
        documents(spark, [make_text(0, False, 12), make_text(0, True, 12), None, ""])
    )
    result = collect_by_id(scored_df, "predicted", "attention", "score")
    assert (result[0][0], result[1][0]) == (0, 1)
    assert np.argmax(result[0][1]) == 11
    assert result[2] == result[3] and result[2][1] == [1.0]


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, ["a", None])
    labels = create_local_df(spark, [], "doc_id long, quality int")
    scored_df = QualityClassifier.fit(docs, labels).score(docs)
    assert collect_by_id(scored_df, "score", "predicted") == {0: (0.5, 1), 1: (0.5, 1)}


def test_held_out_accuracy(spark, larger_sample):
    held_out_df = queries.quality_scores(spark, larger_sample.path).filter("held_out")
    assert (
        label_accuracy(spark, larger_sample, collect_by_id(held_out_df, "predicted"))
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels = load_table(spark, sample.path, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample.path}/documents.parquet")
    results = [
        to_multiset(queries.quality_scores(spark, str(path)))
        for path in (tmp_path, sample.path)
    ]
    assert results[0] == results[1]


def test_rule_filter_returns_passing_rows_unchanged(spark):
    # The last text is synthetic spam.
    spam_text = " ".join(f"#{number}$$ BUY{number}!!" for number in range(40))
    texts = [
        *(random_prose(seed, 60) for seed in range(20)),
        None,
        "",
        "too short",
        spam_text,
    ]
    docs = documents(spark, texts).selectExpr("*", "'mine' AS kept", "'mine' AS row")
    assert to_multiset(drop_poor_documents(docs)) == to_multiset(
        docs.filter("doc_id < 20")
    )
    assert drop_poor_documents(docs.limit(0)).collect() == []
