"""Tests for running the corpus operators as CLI jobs."""

import pytest

from batchyard.cli import main
from batchyard.llm.jobs import JOBS
from batchyard.llm.language import LanguageModel
from batchyard.llm.quality_classifier import QualityClassifier, score_quality
from tests.llm.corpus import collect_by_id, documents


def test_job_applies_options_and_writes_output(spark, tmp_path):
    docs_path = str(tmp_path / "docs")
    output_path = str(tmp_path / "saved")
    documents(spark, ["abcdef", "xbcdey"]).write.parquet(docs_path)
    main(
        ["dedup-passages", "--docs", docs_path, "--window", "4", "--save", output_path],
        spark,
        JOBS,
    )
    assert collect_by_id(spark.read.parquet(output_path), "kept_bytes") == {
        0: b"abcdef",
        1: b"xy",
    }


def test_saved_language_model_classifies_unlabelled_corpus(spark, sample, tmp_path):
    labelled_path = f"{sample.path}/documents.parquet"
    docs_path, model_path, output_path = (
        str(tmp_path / name) for name in ("docs", "model", "saved")
    )
    spark.read.parquet(labelled_path).select("doc_id", "text").write.parquet(docs_path)
    main(["language-fit", "--docs", labelled_path, "--save", model_path], spark, JOBS)
    main(
        [
            "language-apply",
            "--docs",
            docs_path,
            "--model",
            model_path,
            "--save",
            output_path,
        ],
        spark,
        JOBS,
    )
    expected_df = LanguageModel.fit(spark.read.parquet(labelled_path)).identify(
        spark.read.parquet(docs_path)
    )
    prediction_cols = "lang_pred", "margin"
    assert collect_by_id(
        spark.read.parquet(output_path), *prediction_cols
    ) == collect_by_id(expected_df, *prediction_cols)
    with pytest.raises(ValueError, match="more than one dictionary"):
        LanguageModel.from_table(
            spark.read.parquet(model_path).union(spark.read.parquet(model_path))
        )


def test_saved_classifier_scores_match_freshly_trained_classifier(
    spark, sample, tmp_path
):
    docs_path, labels_path = (
        f"{sample.path}/{name}.parquet" for name in ("documents", "labels")
    )
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "saved")
    main(
        [
            "quality-fit",
            "--docs",
            docs_path,
            "--labels",
            labels_path,
            "--save",
            model_path,
        ],
        spark,
        JOBS,
    )
    main(
        [
            "quality-apply",
            "--docs",
            docs_path,
            "--model",
            model_path,
            "--save",
            output_path,
        ],
        spark,
        JOBS,
    )
    expected_scores = collect_by_id(
        score_quality(spark.read.parquet(docs_path), spark.read.parquet(labels_path)),
        "score",
    )
    assert collect_by_id(spark.read.parquet(output_path), "score") == pytest.approx(
        expected_scores, abs=1e-5
    )
    with pytest.raises(ValueError, match="'gate'"):
        QualityClassifier.from_table(
            spark.read.parquet(model_path).filter("layer != 'gate'")
        )
