"""Every batch query against independent DuckDB SQL stating what it returns.

The SQL decodes the logs on its own from hex text, so it also checks the
native decoder.  Run on the smallest scale and on the odd tables (nulls,
repeated rows, repeated keys).
"""

import pytest

from chainframe.plans import blocks, events, ledger, reference_sql, transfers
from tests.compare import diff_rows, duck_connection, duck_rows, spark_rows

QUERIES = {
    "token_registry": transfers.token_registry_query,
    "erc20_transfer_index": transfers.erc20_transfer_index,
    "decode_transfer_logs": transfers.decode_transfer_logs,
    "malformed_transfer_logs": transfers.malformed_transfer_logs,
    "balance_deltas": transfers.balance_deltas,
    "accounts_first_seen": transfers.accounts_first_seen,
    "active_tokens": transfers.active_tokens,
    "transfer_stats": transfers.transfer_stats,
    "account_balance_history": transfers.account_balance_history,
    "transfers_with_tokens": transfers.transfers_with_tokens,
    "transfer_records": transfers.transfer_records,
    "transfer_record_collisions": transfers.transfer_record_collisions,
    "wide_token_totals": transfers.wide_token_totals,
    "untracked_transfer_contracts": transfers.untracked_transfer_contracts,
    "composed_wallet_balances": ledger.composed_wallet_balances,
    "resume_wallet_balances": ledger.resume_wallet_balances,
    "checkpoint_reconciliation": ledger.checkpoint_reconciliation,
    "balance_at_time": ledger.balance_at_time,
    "top_token_holders": ledger.top_token_holders,
    "top_senders_by_volume": ledger.top_senders_by_volume,
    "holder_counts_daily": ledger.holder_counts_daily,
    "token_balance_changes": ledger.token_balance_changes,
    "balances_from_start_block": ledger.balances_from_start_block,
    "reorg_candidates": blocks.reorg_candidates,
    "token_supply_daily": ledger.token_supply_daily,
    "daily_token_activity": ledger.daily_token_activity,
    "counterparty_flows": ledger.counterparty_flows,
    "wallet_activity_summary": ledger.wallet_activity_summary,
    "transfer_value_histogram": ledger.transfer_value_histogram,
    "trailing_week_volume": ledger.trailing_week_volume,
    "event_topic_counts": ledger.event_topic_counts,
    "hourly_network_activity": ledger.hourly_network_activity,
    "network_summary": ledger.network_summary,
    "token_summary": ledger.token_summary,
    "block_index": blocks.block_index,
    "block_time_index": blocks.block_time_index,
    "block_series": blocks.block_series,
    "stats_rollup": blocks.stats_rollup,
    "group_1_rollup": blocks.group_1_rollup,
    "group_2_rollup": blocks.group_2_rollup,
    "group_3_rollup": blocks.group_3_rollup,
    "groups_rollup": blocks.groups_rollup,
    "bucket_boundary_blocks": blocks.bucket_boundary_blocks,
    "blocks_by_hash": blocks.blocks_by_hash,
    "blocks_in_number_range": blocks.blocks_in_number_range,
    "blocks_in_time_range": blocks.blocks_in_time_range,
    "block_at_time": blocks.block_at_time,
    "block_feed_quality": blocks.block_feed_quality,
    "log_feed_quality": blocks.log_feed_quality,
    "chain_continuity_check": blocks.chain_continuity_check,
    "block_interval_stats": blocks.block_interval_stats,
    "block_producer_share": blocks.block_producer_share,
    "decode_known_events": events.decode_known_events,
    "wide_wallet_balances": transfers.wide_wallet_balances,
    "token_approvals": events.token_approvals,
    "canonical_chain": blocks.canonical_chain,
    "open_token_lots": ledger.open_token_lots,
    "token_swaps": ledger.token_swaps,
    "holder_concentration": ledger.holder_concentration,
}


def test_every_reference_query_has_a_job():
    assert set(reference_sql.BY_QUERY) == set(QUERIES)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duck_connection(root)
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, tables, name):
    root, con = tables
    df = QUERIES[name](spark, root)
    cols, want = duck_rows(con, reference_sql.BY_QUERY[name])
    assert cols == df.columns
    diff = diff_rows(spark_rows(df), want)
    assert not diff, diff
