"""Test that task retries after partial output do not change results. Chat turns are synthetic."""

import random
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.test_conversation_trie import (
    TURN_SCHEMA,
    generate_branching_conversations,
    reference_trie,
)
from tests.support.tables import table, to_tuples
from wardlake.llm.conversation_trie import build_trie
from wardlake.llm.licenses import scan_licenses
from wardlake.llm.whitening import fit_whitening
from wardlake.runtime.session import build_session

CONVERSATION_ROWS = generate_branching_conversations(random.Random(6))
VECTORS = np.random.default_rng(6).normal(size=(200, 5))
LICENSE_NOTICES = {
    "SPDX-License-Identifier: GPL-2.0-only": ("gpl-2.0",),
    "No notice here.": (),
}
TEXTS = list(enumerate(list(LICENSE_NOTICES) * 50))


def fail_first_task_attempt(df, marker_dir):
    """Make each task reading ``df`` write a marker file and fail midway on its first attempt."""

    def inject_failure(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise InterruptedError
            yield batch

    marker_dir.mkdir()
    return df.repartition(2).mapInArrow(inject_failure, df.schema)


def results_despite_deaths(folder):
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    with build_session("local[2, 2]", spark_conf) as spark:
        turns = table(spark, TURN_SCHEMA, CONVERSATION_ROWS)
        docs = table(spark, "doc_id BIGINT, text STRING", TEXTS)
        vectors = spark.createDataFrame(
            zip(VECTORS.tolist()), "embedding ARRAY<DOUBLE>"
        )
        scanned = scan_licenses(fail_first_task_attempt(docs, folder / "licenses"))
        return {
            "trie": [
                to_tuples(df)
                for df in build_trie(fail_first_task_attempt(turns, folder / "trie"))
            ],
            "licenses": to_tuples(scanned.select("doc_id", "labels")),
            "whitening": fit_whitening(
                fail_first_task_attempt(vectors, folder / "whitening")
            ),
        }


@pytest.fixture(scope="module")
def results(tmp_path_factory):
    """Run the operators in a separate process, since the shared session does not retry tasks."""
    folder = tmp_path_factory.mktemp("deaths")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        outputs = pool.submit(results_despite_deaths, folder).result()
    assert all(any((folder / name).iterdir()) for name in outputs)
    return outputs


def test_trie_does_not_double_count_turns_on_retry(results):
    assert list(map(Counter, results["trie"])) == list(
        map(Counter, reference_trie(CONVERSATION_ROWS))
    )


def test_license_scan_emits_each_document_once_on_retry(results):
    assert sorted(results["licenses"]) == [
        (doc_id, LICENSE_NOTICES[text]) for doc_id, text in TEXTS
    ]


def test_covariance_does_not_double_count_vectors_on_retry(results):
    model = results["whitening"]
    variances = np.linalg.eigvalsh(np.cov(VECTORS.T, bias=True))
    assert model.count == len(VECTORS) and model.variances == pytest.approx(
        variances[::-1]
    )
