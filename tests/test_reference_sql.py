"""Spark plans against the DuckDB statements of what they return."""

import pytest

from ledgerflow.plans import batch_jobs, reports
from ledgerflow.plans import reference_sql as ref
from ledgerflow.streaming import reports as stream_reports
from tests.compare import assert_same

CASES = {
    "silver_transactions": (batch_jobs.silver_transactions, ref.SILVER_TRANSACTIONS_SQL),
    "fact_transactions": (batch_jobs.fact_transactions, ref.FACT_TRANSACTIONS_SQL),
    "gold_flag_summary": (batch_jobs.gold_flag_summary, ref.GOLD_FLAG_SUMMARY_SQL),
    "orphan_transactions": (batch_jobs.orphan_transactions, ref.ORPHAN_TRANSACTIONS_SQL),
    "account_net_flows": (reports.account_net_flows, ref.ACCOUNT_NET_FLOWS_SQL),
    "date_format_violations": (batch_jobs.date_format_violations, ref.DATE_FORMAT_VIOLATIONS_SQL),
    "domain_value_profile": (batch_jobs.domain_value_profile, ref.DOMAIN_VALUE_PROFILE_SQL),
    "dangling_customer_refs": (batch_jobs.dangling_customer_refs, ref.DANGLING_CUSTOMER_REFS_SQL),
    "parse_stream_lines": (stream_reports.parse_stream_lines, ref.PARSE_STREAM_LINES_SQL),
    "stream_file_audit": (stream_reports.stream_file_audit, ref.STREAM_FILE_AUDIT_SQL),
    "monthly_spend_by_category": (reports.monthly_spend_by_category,
                                  ref.MONTHLY_SPEND_BY_CATEGORY_SQL),
    "channel_mix_by_province": (reports.channel_mix_by_province, ref.CHANNEL_MIX_BY_PROVINCE_SQL),
    "session_summaries": (reports.session_summaries, ref.SESSION_SUMMARIES_SQL),
    "non_balance_movements": (reports.non_balance_movements, ref.NON_BALANCE_MOVEMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    fn, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same(fn(spark, path), sql, path)
