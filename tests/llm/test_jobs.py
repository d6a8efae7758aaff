"""Tests for behavior shared across the corpus jobs."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from martwright.llm import jobs
from martwright.llm.__main__ import JOBS, main
from martwright.llm.pii import find_pii
from martwright.llm.tasks import PIECE_BYTES, workspace
from martwright.session import session_settings
from martwright.sources.scratch import Scratch
from tests.llm.oracles import documents, write_corpus
from tests.support import bag, get_physical_plan
from tests.test_lost_executors import simulate_executor_loss


def test_jobs_return_one_row_per_id_for_null_and_empty_values(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(1,), (2, "", "en"), (3, None, "de")],
        labels=[(1, 1), (2, 0), (3, None)],
        benchmark=[(None, None)],
        embeddings=[(1,), (2, []), (3, [None])],
    )
    # Share one workspace so that concurrent jobs do not revert each other's session settings.
    with workspace(spark), ThreadPoolExecutor(4) as pool:
        for rows in pool.map(lambda job: job(spark, data_dir).collect(), JOBS):
            assert sorted(row[0] for row in rows) == [1, 2, 3]


def test_lazy_result_limits_arrow_batch_size_unless_configured(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    with session_settings(session, {conf_key: "32m"}):
        find_pii(documents(session, ["text"]))
        assert session.conf.get(conf_key, None) == "32m"
    find_pii(documents(session, ["text"]))
    assert session.conf.get(conf_key, None) == str(4 * PIECE_BYTES)


def test_sharding_plans_contain_no_python_operators(spark, small_dir, monkeypatch):
    plans, original_save = [], Scratch.save

    def recording_save(scratch, rows):
        plans.append(get_physical_plan(rows))
        return original_save(scratch, rows)

    monkeypatch.setattr(Scratch, "save", recording_save)
    plans.append(get_physical_plan(jobs.balanced_shards(spark, small_dir)))
    assert len(plans) == 3 and not re.search("Python|Pandas|Arrow|RDD", "".join(plans))


def test_result_is_unchanged_after_shuffle_file_loss(spark, small_dir, as_if_large):
    result_df = jobs.repeated_passages(spark, small_dir)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_before_loss = result_df.rdd.collect()
        simulate_executor_loss(spark)
        assert bag(result_df.rdd.collect()) == bag(rows_before_loss)


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["personal_data", small_dir, str(tmp_path / "found")])
    written_df = spark.read.parquet(str(tmp_path / "found"))
    assert bag(written_df) == bag(jobs.personal_data(spark, small_dir))
