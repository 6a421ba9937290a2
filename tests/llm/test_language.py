"""Tests for compression-based language identification."""

import random
import zlib

import pytest

from batchyard.llm import queries
from batchyard.llm.language import EXCERPT_BYTES, LanguageModel
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.tables import load_table
from tests.llm.corpus import collect_by_id, documents, random_prose
from tests.support import to_multiset

VOCABULARIES = {
    "front": random_prose(1, 300).split(),
    "back": random_prose(2, 300).split(),
}


def generate_text(lang, num_words, seed=-1):
    return " ".join(random.Random(f"{seed}").choices(VOCABULARIES[lang], k=num_words))


def make_labelled_df(spark, rows):
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_local_df(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(lang, 60, seed), lang)
        for lang in VOCABULARIES
        for seed in range(60)
    ]
    return make_labelled_df(
        spark, [*rows, *rows[:5], (None, "mute"), ("123", "mute"), ("abc", None)]
    )


def test_identifies_known_languages_and_rejects_ambiguous_or_non_alphabetic_text(
    spark, training
):
    long_mixed_text = f"{generate_text('front', 2_000)} {generate_text('back', 80_000)}"
    texts = [
        generate_text("front", 4).upper(),
        long_mixed_text,
        "мир",
        None,
        "",
        "12 + 3 ²",
    ]
    result = LanguageModel.fit(training).identify(documents(spark, texts))
    assert collect_by_id(result, "lang_pred", "rejected") == {
        0: ("front", False),
        1: ("back", False),
        2: ("back", True),
        **dict.fromkeys([3, 4, 5], ("und", True)),
    }
    assert collect_by_id(result, "score") == pytest.approx(
        {0: 1, 1: 1, 2: 0.5, 3: 0, 4: 0, 5: 0}, abs=0.05
    )


def test_training_sample_is_bounded_and_independent_of_row_order(training):
    model = LanguageModel.fit(training, sample_per_language=5)
    assert list(map(len, model.dictionaries.values())) == [5 * EXCERPT_BYTES] * 2
    assert model == LanguageModel.fit(training.repartition(7), sample_per_language=5)


@pytest.mark.parametrize(
    "rows, verdict", [([], ("und", True)), ([("a", "solo")], ("solo", False))]
)
def test_model_handles_zero_or_one_language(spark, rows, verdict):
    result = LanguageModel.fit(make_labelled_df(spark, rows)).identify(
        documents(spark, ["words"])
    )
    assert collect_by_id(result, "lang_pred", "rejected") == {0: verdict}


def test_held_out_accuracy(spark, larger_sample):
    labels = collect_by_id(load_table(spark, larger_sample.path, "documents"), "lang")
    result = queries.predicted_languages(spark, larger_sample.path)
    held_out = collect_by_id(result.filter("held_out"), "lang_pred")
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        labels[doc_id] == lang for doc_id, lang in held_out.items()
    ) >= 0.99 * len(held_out)
    assert result.filter("rejected").count() <= 0.005 * len(labels)


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    masked_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    docs = load_table(spark, sample.path, "documents").selectExpr(
        "doc_id", "text", masked_label_expr
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = [
        to_multiset(queries.predicted_languages(spark, str(path)))
        for path in (tmp_path, sample.path)
    ]
    assert results[0] == results[1]
