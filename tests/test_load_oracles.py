"""Loads, bookkeeping and audits against DuckDB statements over the test tables."""

import pytest

from ledgerflow.plans import audits, bookkeeping, loads, runs
from tests.oracle import assert_same

CASES = [
    (loads.load_transactions_narrow, loads.LOAD_TRANSACTIONS_NARROW_SQL),
    (loads.load_transactions_incremental, loads.LOAD_TRANSACTIONS_NARROW_SQL),
    (loads.load_transactions_batched, loads.LOAD_TRANSACTIONS_BATCHED_SQL),
    (loads.load_window_bounds, loads.LOAD_WINDOW_BOUNDS_SQL),
    (loads.load_holders, loads.LOAD_HOLDERS_SQL),
    (loads.load_tags, loads.LOAD_TAGS_SQL),
    (loads.load_holdertags, loads.LOAD_HOLDERTAGS_SQL),
    (loads.resume_windowed_load, loads.RESUME_WINDOWED_LOAD_SQL),
    (loads.assign_surrogate_ids, loads.ASSIGN_SURROGATE_IDS_SQL),
    (bookkeeping.checkpoint_get_or_init, bookkeeping.CHECKPOINT_GET_OR_INIT_SQL),
    (bookkeeping.checkpoint_advance, bookkeeping.CHECKPOINT_ADVANCE_SQL),
    (bookkeeping.checkpoint_from_target, bookkeeping.CHECKPOINT_FROM_TARGET_SQL),
    (bookkeeping.high_water_mark, bookkeeping.HIGH_WATER_MARK_SQL),
    (bookkeeping.high_water_mark_by_source, bookkeeping.HIGH_WATER_MARK_BY_SOURCE_SQL),
    (bookkeeping.load_backlog, bookkeeping.LOAD_BACKLOG_SQL),
    (bookkeeping.load_column_profile, bookkeeping.LOAD_COLUMN_PROFILE_SQL),
    (bookkeeping.reconcile_load, bookkeeping.RECONCILE_LOAD_SQL),
    (runs.run_log_append_run, bookkeeping.RUN_LOG_APPEND_SQL),
    (audits.duplicate_transaction_ids, audits.DUPLICATE_TRANSACTION_IDS_SQL),
    (audits.orphan_tags, audits.ORPHAN_TAGS_SQL),
    (audits.holder_phone_duplicates, audits.HOLDER_PHONE_DUPLICATES_SQL),
    (audits.late_transactions, audits.LATE_TRANSACTIONS_SQL),
    (audits.window_coverage_audit, audits.WINDOW_COVERAGE_AUDIT_SQL),
    (audits.load_run_sequence, audits.LOAD_RUN_SEQUENCE_SQL),
    (audits.load_preview, audits.LOAD_PREVIEW_SQL),
    (audits.transaction_page, audits.TRANSACTION_PAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
