"""DataFrame operators: blocks, transfers, rollups, balances, activity and audits."""
