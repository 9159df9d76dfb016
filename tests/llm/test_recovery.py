"""Fault tolerance tests: results are unchanged when shuffle output is lost mid-run."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from methweave.llm import queries
from methweave.llm.embedding_dedup import cluster_embeddings
from methweave.llm.url_filter import RULE_SCHEMA, screen_urls
from methweave.workspace import create_literal_table
from tests.llm.made_up import collect_row_counts

# Spark aborts a stage on its fourth consecutive failure.
NUM_SHUFFLE_LOSSES = 3


def count_started_jobs(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


@contextmanager
def simulate_shuffle_loss(
    spark: SparkSession, after_jobs: list[int]
) -> Iterator[list[int]]:
    """Mark all shuffle output as lost each time the number of jobs started since entry reaches a value in `after_jobs`."""
    jvm_context = spark.sparkContext._jsc.sc()
    initial_jobs = count_started_jobs(spark)
    finished = Event()
    injected_losses = []
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_losses() -> None:
        for job_threshold in after_jobs:
            while count_started_jobs(spark) - initial_jobs < job_threshold:
                if finished.wait(0.002):
                    return
            jvm_context.dagScheduler().workerRemoved(
                "worker", host, "a loss made up for the test"
            )
            injected_losses.append(job_threshold)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_losses)
        try:
            yield injected_losses
        finally:
            finished.set()
            future.result()


def group_perturbed_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    vectors = queries.read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    perturbed = vectors.selectExpr(
        "-1 - vec_id", "transform(embedding, (x, place) -> IF(place < 4, 0, x))"
    )
    return cluster_embeddings(vectors.union(perturbed))


def screen_sample_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    pages = queries.read_table(spark, corpus_dir, "pages")
    rules = create_literal_table(spark, [("block", "net", "/")], RULE_SCHEMA)
    return screen_urls(pages, rules, pages.filter("page_id % 7 = 0"))


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repeated_substrings,
        group_perturbed_vectors,
        screen_sample_pages,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, corpus_dir, query):
    initial_jobs = count_started_jobs(spark)
    expected = collect_row_counts(query(spark, corpus_dir))
    n_jobs = count_started_jobs(spark) - initial_jobs
    with simulate_shuffle_loss(
        spark,
        [
            n_jobs * (i + 1) // (NUM_SHUFFLE_LOSSES + 1)
            for i in range(NUM_SHUFFLE_LOSSES)
        ],
    ) as injected_losses:
        assert collect_row_counts(query(spark, corpus_dir)) == expected
    assert len(injected_losses) == NUM_SHUFFLE_LOSSES
