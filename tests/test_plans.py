"""Plan shapes that matter at scale: shuffles, single-task steps, pruning and pushdown."""

from __future__ import annotations

from offsetlens.plans import jobs


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_shuffles_once_by_path(spark, sf0001):
    plan = optimized_plan(jobs.offset_report(spark, sf0001))
    exchanges = [line for line in plan.split("\n") if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(path" in exchanges[0]
    assert "Python" not in plan


def test_dense_index_never_uses_a_single_partition(spark, sf0001):
    df = jobs.dense_row_index(spark, sf0001)
    plan = executed_plan(df)
    assert "SinglePartition" not in plan
    first = sorted((r.path, r.rowIndex) for r in df.collect())
    second = sorted((r.path, r.rowIndex) for r in jobs.dense_row_index(spark, sf0001).collect())
    assert first == second


def test_path_only_queries_do_not_read_file_text(spark, sf0001):
    for query in (jobs.small_file_profile, jobs.empty_job_dirs, jobs.duplicate_log_files, jobs.rewritten_log_files):
        scans = [line for line in optimized_plan(query(spark, sf0001)).split("\n") if "FileScan" in line]
        assert scans and all("content" not in line for line in scans), query.__name__


def test_chosen_jobs_are_filtered_at_the_scan(spark, sf0001):
    plan = optimized_plan(jobs.report_for_jobs(spark, sf0001, ["job1", "job2"]))
    assert "StringStartsWith(path,job1/)" in plan
