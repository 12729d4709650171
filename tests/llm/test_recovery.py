"""Test that operators return the same rows when an executor's shuffle files are lost mid-run."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.texts import documents, replace_words, sort_rows, generate_text
from touchline.llm.mixing import assign_cyclic_weights, mixed
from touchline.llm.repeats import remove_repeats
from touchline.llm.sharding import sharded
from touchline.llm.simhash import SimHash

ROWS = [
    (
        doc_id,
        replace_words(generate_text(doc_id % 20, 400), 400, doc_id),
        "abc"[doc_id % 3],
    )
    for doc_id in range(60)
]

OPERATORS = {
    "near duplicates": SimHash().classes,
    "repeats": remove_repeats,
    "mixing": lambda corpus_df: mixed(corpus_df, assign_cyclic_weights(corpus_df)),
    "sharding": lambda corpus_df: sharded(corpus_df, 5),
}


def lose_shuffle_files(spark, finished: threading.Event) -> int:
    """Report a lost worker to the scheduler during every third job and return the number of retried stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host, affected_job_ids = context.env().blockManager().blockManagerId().host(), set()
    while not finished.wait(0.005):
        if (
            target_job_ids := {
                job_id for job_id in tracker.getActiveJobsIds() if job_id % 3 == 0
            }
            - affected_job_ids
        ):
            context.dagScheduler().workerRemoved("worker", host, "lost for the test")
            affected_job_ids |= target_job_ids
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in affected_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)


@pytest.mark.parametrize("name", OPERATORS)
def test_lost_shuffle_files_do_not_change_the_result(spark, name):
    corpus_df = documents(spark, ROWS, "doc_id long, text string, source string")
    finished = threading.Event()
    expected = sort_rows(OPERATORS[name](corpus_df).collect())
    with ThreadPoolExecutor(1) as pool:
        retry_count_future = pool.submit(lose_shuffle_files, spark, finished)
        try:
            actual = sort_rows(
                OPERATORS[name](corpus_df.repartition(9, "doc_id")).collect()
            )
        finally:
            finished.set()
    assert actual == expected
    if not retry_count_future.result():
        pytest.skip("no loss struck while its files were still needed")
