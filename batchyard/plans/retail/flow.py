"""The end-to-end retail pipeline as a single resumable job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from batchyard.plans.retail.cleaning import read_cleaned, run_cleaner
from batchyard.plans.retail.pages import read_pages, run_customer_pages
from batchyard.plans.retail.ratings import rating_view, write_ratings
from batchyard.plans.retail.recommender import run_recommender
from batchyard.plans.retail.statistics import run_summary
from batchyard.runtime.parallel import run_concurrently
from batchyard.sources.generations import GenerationStore
from batchyard.sources.text import listing_digest


def _write_rating_view(spark: SparkSession, cleaned: str, output: str) -> None:
    write_ratings(rating_view(read_cleaned(spark, cleaned)), output)


def run_retail_flow(spark: SparkSession, raw: str, base: str) -> DataFrame:
    """Run the cleaning, summary, rating and recommendation stages, and return the customer pages.

    Each stage has a directory under ``base``. Its output is reused if it completed with the same
    inputs; otherwise it is rerun, along with all downstream stages. Changes to the raw files are
    detected by name, size and modification time.
    """

    def run_stage(
        name: str, job: Callable[..., object], *input_paths: str, version: str = ""
    ) -> str:
        generations = GenerationStore(spark, f"{base}/{name}")
        metadata = {"inputs": list(input_paths), "version": version}
        return generations.reuse_or_write(metadata, partial(job, spark, *input_paths))

    cleaned_path = run_stage(
        "cleaned", run_cleaner, raw, version=listing_digest(spark, raw)
    )
    _, ratings_path = run_concurrently(
        spark,
        lambda: run_stage("summary", run_summary, cleaned_path),
        lambda: run_stage("ratings", _write_rating_view, cleaned_path),
    )
    recommendations_path = run_stage("recommendations", run_recommender, ratings_path)
    return read_pages(
        spark,
        run_stage("pages", run_customer_pages, cleaned_path, recommendations_path),
    )
