"""Plan shape: no Python evaluation, no cartesian products, map-side top-1, one regex per text."""

import pytest

from vulntrail.plans import incremental, logs, modules, sightings

JOBS = [
    sightings.sightings_job,
    sightings.first_sighting_report_job,
    sightings.first_by_author_date_job,
    sightings.file_init_dates_job,
    sightings.reference_family_counts_job,
    modules.dedup_module_refs_job,
    modules.module_refs_first_sighting_job,
    logs.log_mentions_job,
    logs.file_init_dates_log_job,
    incremental.tag_first_mentions_job,
    incremental.upsert_tags_earliest_job,
    incremental.merge_history_job,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top1_is_reduced_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(sightings.first_by_author_date_job(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_one_regex_scan_per_text_column(spark, sf001, capsys):
    plan = _plan(sightings.sightings_job(spark, sf001), capsys)
    generates = [
        line for line in plan.splitlines() if line.lstrip().startswith("Arguments: explode(") and "regexp_extract_all" in line
    ]
    assert len(generates) == 2


def test_commits_are_shuffled_once_for_the_sightings(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = sightings.sightings_job(spark, sf001)
        execution = df._jdf.queryExecution()
        df.collect()
        final = execution.executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    reused = [line for line in final.splitlines() if "ReusedExchange" in line and "msg" in line]
    assert reused


def test_scans_read_only_needed_columns(spark, sf001, capsys):
    plan = _plan(sightings.add_min_date_job(spark, sf001), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("msg" not in s and "parents" not in s for s in schemas)


def _exchanges_by(plan: str, key: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "Exchange" in node and f"hashpartitioning({key}#" in node]


@pytest.mark.parametrize(
    "job", [sightings.first_sighting_report_job, sightings.first_sighting_report_utc_job, sightings.first_cve_sightings_job,
            sightings.consolidate_files_job, modules.module_refs_first_sighting_job]
)
def test_messages_are_not_shuffled_by_reference(spark, sf001, job, capsys):
    nodes = _exchanges_by(_plan(job(spark, sf001), capsys), "reference")
    assert nodes and all("msg#" not in node for node in nodes)


def test_merged_rows_stay_with_their_commit(spark, sf001, capsys):
    from vulntrail.operators.history import merge_history

    rows = sightings.sightings_job(spark, sf001)
    nodes = _exchanges_by(_plan(merge_history(rows, rows), capsys), "project_name")
    assert all("msg#" not in node.split("hashpartitioning(")[1] for node in nodes)
