"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from vulntrail.plans import exports, graph, incremental, logs, modules, sightings

TABLES = ["commits", "file_changes", "branch_commits", "repo_sources", "repo_tags", "modules", "log_records"]

CASES = [
    ("shift_dates", sightings.shift_dates_job, sightings.SHIFT_DATES_SQL),
    ("add_min_date", sightings.add_min_date_job, sightings.ADD_MIN_DATE_SQL),
    ("flatten_commits", sightings.flatten_commits_job, sightings.FLATTEN_COMMITS_SQL),
    ("with_branches", sightings.with_branches_job, sightings.WITH_BRANCHES_SQL),
    ("file_init_dates", sightings.file_init_dates_job, sightings.FILE_INIT_DATES_SQL),
    ("shard_by_repo_id", sightings.shard_by_repo_id_job, sightings.SHARD_BY_REPO_ID_SQL),
    ("orphan_file_changes", sightings.orphan_file_changes_job, sightings.ORPHAN_FILE_CHANGES_SQL),
    ("commits_since", incremental.commits_since_job, incremental.COMMITS_SINCE_SQL),
    ("advance_checkpoint", incremental.advance_checkpoint_job, incremental.ADVANCE_CHECKPOINT_SQL),
    ("clean_modules", modules.clean_modules_job, modules.CLEAN_MODULES_SQL),
    ("extract_raw_mentions", sightings.extract_raw_mentions_job, sightings.EXTRACT_RAW_MENTIONS_SQL),
    ("extract_ids", sightings.extract_ids_job, sightings.EXTRACT_IDS_SQL),
    ("message_mentions", sightings.message_mentions_job, sightings.MESSAGE_MENTIONS_SQL),
    ("added_line_mentions", sightings.added_line_mentions_job, sightings.ADDED_LINE_MENTIONS_SQL),
    ("commit_mentions", sightings.commit_mentions_job, sightings.COMMIT_MENTIONS_SQL),
    ("normalize_ids", sightings.normalize_ids_job, sightings.NORMALIZE_IDS_SQL),
    ("first_by_author_date", sightings.first_by_author_date_job, sightings.FIRST_BY_AUTHOR_DATE_SQL),
    ("first_in_history", sightings.first_in_history_job, sightings.FIRST_IN_HISTORY_SQL),
    ("first_per_project", sightings.first_per_project_job, sightings.FIRST_PER_PROJECT_SQL),
    ("new_references", incremental.new_references_job, sightings.NEW_REFERENCES_SQL),
    ("tag_first_mentions", incremental.tag_first_mentions_job, sightings.TAG_FIRST_MENTIONS_SQL),
    ("commit_novelty", incremental.commit_novelty_job, sightings.COMMIT_NOVELTY_SQL),
    ("with_file_dates", sightings.with_file_dates_job, sightings.WITH_FILE_DATES_SQL),
    ("first_seen_tags", incremental.first_seen_tags_job, sightings.FIRST_SEEN_TAGS_SQL),
    ("upsert_tags_keep", incremental.upsert_tags_keep_job, sightings.UPSERT_TAGS_KEEP_SQL),
    ("add_reftype", sightings.add_reftype_job, sightings.ADD_REFTYPE_SQL),
    ("reference_family_counts", sightings.reference_family_counts_job, sightings.REFERENCE_FAMILY_COUNTS_SQL),
    ("mine_sightings", sightings.sightings_job, sightings.SIGHTINGS_SQL),
    ("build_sightings", sightings.build_sightings_job, sightings.BUILD_SIGHTINGS_SQL),
    ("exclude_path_segment", sightings.exclude_path_segment_job, sightings.EXCLUDE_PATH_SEGMENT_SQL),
    ("order_sightings_export", exports.order_sightings_export_job, sightings.ORDER_SIGHTINGS_EXPORT_SQL),
    ("consolidate_files", sightings.consolidate_files_job, sightings.CONSOLIDATE_FILES_SQL),
    ("first_sighting_report", sightings.first_sighting_report_job, sightings.FIRST_SIGHTING_REPORT_SQL),
    ("first_sighting_report_utc", sightings.first_sighting_report_utc_job, sightings.FIRST_SIGHTING_REPORT_UTC_SQL),
    ("first_cve_sightings", sightings.first_cve_sightings_job, sightings.FIRST_CVE_SIGHTINGS_SQL),
    ("first_overall", sightings.first_overall_job, sightings.FIRST_OVERALL_SQL),
    ("expand_references", modules.expand_references_job, modules.EXPAND_REFERENCES_SQL),
    ("dedup_module_refs", modules.dedup_module_refs_job, modules.DEDUP_MODULE_REFS_SQL),
    ("extract_custom", modules.extract_custom_job, modules.EXTRACT_CUSTOM_SQL),
    ("log_mentions", logs.log_mentions_job, logs.LOG_MENTIONS_SQL),
    ("file_init_dates_log", logs.file_init_dates_log_job, logs.FILE_INIT_DATES_LOG_SQL),
    ("log_mention_report", logs.log_mention_report_job, logs.LOG_MENTION_REPORT_SQL),
    ("log_mention_report_per_file", logs.log_mention_report_per_file_job, logs.LOG_MENTION_REPORT_PER_FILE_SQL),
    ("consolidate_files_by_project", sightings.consolidate_files_by_project_job, sightings.CONSOLIDATE_FILES_BY_PROJECT_SQL),
    ("export_sightings_json", exports.export_sightings_json_job, sightings.EXPORT_SIGHTINGS_JSON_SQL),
    ("export_first_sightings_csv", exports.export_first_sightings_csv_job, sightings.EXPORT_FIRST_SIGHTINGS_CSV_SQL),
    ("merge_history", incremental.merge_history_job, sightings.MERGE_HISTORY_SQL),
    ("upsert_tags_earliest", incremental.upsert_tags_earliest_job, sightings.UPSERT_TAGS_EARLIEST_SQL),
    ("reachable_since_checkpoint", graph.reachable_since_checkpoint_job, sightings.REACHABLE_SINCE_CHECKPOINT_SQL),
    ("shard_by_reference", sightings.shard_by_reference_job, sightings.SHARD_BY_REFERENCE_SQL),
    ("filter_id_prefix", modules.filter_id_prefix_job, modules.FILTER_ID_PREFIX_SQL),
    ("module_refs_first_sighting", modules.module_refs_first_sighting_job, modules.MODULE_REFS_FIRST_SIGHTING_SQL),
]

ALLOWED_EMPTY = {"recent_window", "recent_cve_modules"}
CASES.append(("recent_cve_modules", modules.recent_cve_modules_job, modules.RECENT_CVE_MODULES_SQL))
CASES.append(("recent_window", modules.recent_window_job, modules.RECENT_WINDOW_SQL))


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, sf, name, job, sql):
    root = str(data_dir / sf)
    df = job(spark, root)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    cols, want = _duck(root, sql)
    assert df.columns == cols
    assert got == want
    assert len(got) > 0 or name in ALLOWED_EMPTY


@pytest.mark.parametrize(
    "job,sql",
    [(modules.recent_window_job, modules.RECENT_WINDOW_SQL), (modules.recent_cve_modules_job, modules.RECENT_CVE_MODULES_SQL)],
)
def test_recency_on_a_scale_with_recent_modules(spark, data_dir, job, sql):
    root = str(data_dir / "sf0.1")
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, root).collect()), key=repr)
    _, want = _duck(root, sql)
    assert got == want and len(got) > 0
