"""Reference SQL (DuckDB dialect) stating what the jobs compute, for cross-checking.

Each constant is a complete query over the raw tables registered as views
under their own names (chain_blocks, chain_logs, token_config, event_topics,
time_probes, balance_checkpoint).  Bytes stay BLOBs, amounts DECIMAL(38,0),
bucket times naive UTC TIMESTAMPs and days DATEs, like the Spark results.
The SQL decodes logs on its own (from hex strings), so it checks the Spark
decoder independently.
"""

# Parsed token registry, Transfer topic, unique logs and decoded transfers.
TRANSFERS_CTE = r"""
WITH cfg AS (
    SELECT network, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS body
    FROM token_config
), cfg_fields AS (
    SELECT network, line_no, string_split_regex(body, '\s+') AS f
    FROM cfg WHERE body <> '' AND NOT starts_with(body, '#')
), cfg_valid AS (
    SELECT network, line_no, f[1] AS name, unhex(substr(f[2], 3)) AS address,
           CAST(f[3] AS BIGINT) AS start_block, f[4] AS symbol, CAST(f[5] AS INTEGER) AS decimals
    FROM cfg_fields
    WHERE len(f) = 5 AND regexp_full_match(f[2], '0[xX][0-9a-fA-F]{40}')
      AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
), registry AS (
    SELECT network, address, arg_min(name, line_no) AS name, arg_min(start_block, line_no) AS start_block,
           arg_min(symbol, line_no) AS symbol, arg_min(decimals, line_no) AS decimals
    FROM cfg_valid GROUP BY network, address
), transfer_topic AS (
    SELECT topic0 FROM event_topics WHERE signature = 'Transfer(address,address,uint256)'
), ulogs AS (
    SELECT DISTINCT ON (network, block_number, log_index) * FROM chain_logs
), tlogs AS (
    SELECT l.*, hex(l.data) AS hx FROM ulogs l WHERE l.topic0 = (SELECT topic0 FROM transfer_topic)
), decoded AS (
    SELECT *,
           octet_length(topic1) = 32 AND octet_length(topic2) = 32 AND topic3 IS NULL
               AND octet_length(data) = 32 AS well_formed,
           unhex(substr(hex(topic1), 25, 40)) AS from_address,
           unhex(substr(hex(topic2), 25, 40)) AS to_address,
           CASE WHEN octet_length(data) = 32 THEN
               ('0x' || substr(hx, 1, 16))::UBIGINT = 0 AND ('0x' || substr(hx, 17, 16))::UBIGINT = 0
               AND ('0x' || substr(hx, 33, 16))::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
                   + ('0x' || substr(hx, 49, 16))::UBIGINT::UHUGEINT
                   < 100000000000000000000000000000000000000::UHUGEINT
           END AS fits38,
           CASE WHEN octet_length(data) = 32 THEN
               list_reduce(range(128), lambda acc, i: acc + acc, ('0x' || substr(hx, 1, 32))::UHUGEINT::BIGNUM)
               + ('0x' || substr(hx, 33, 32))::UHUGEINT::BIGNUM
           END AS uint256
    FROM tlogs
), candidates AS (
    SELECT d.*, r.symbol, r.decimals
    FROM decoded d JOIN registry r ON d.network = r.network AND d.address = r.address
    WHERE d.block_number >= r.start_block
), btimes AS (
    SELECT DISTINCT ON (network, number) network, number, timestamp FROM chain_blocks
    WHERE timestamp IS NOT NULL AND number IS NOT NULL
), transfers AS (
    SELECT c.network, c.block_number * 4294967296 + c.log_index AS id,
           make_timestamp(b.timestamp * 1000000) AS timestamp, b.timestamp AS seconds,
           c.address AS token, c.from_address, c.to_address,
           CAST(('0x' || substr(c.hx, 33, 16))::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
                + ('0x' || substr(c.hx, 49, 16))::UBIGINT::UHUGEINT AS DECIMAL(38,0)) AS value,
           c.block_number, c.log_index, c.block_hash, c.tx_hash AS transaction_hash
    FROM candidates c LEFT JOIN btimes b ON c.network = b.network AND c.block_number = b.number
    WHERE c.well_formed AND c.fits38
), deltas AS (
    SELECT network, id + log_index AS id, block_number, timestamp, seconds, token, from_address AS account,
           CAST(0 - value AS DECIMAL(38,0)) AS delta
    FROM transfers
    UNION ALL
    SELECT network, id + log_index + 1, block_number, timestamp, seconds, token, to_address, value
    FROM transfers
), heads AS (
    SELECT network, max(timestamp) AS head FROM chain_blocks GROUP BY network
), intervals AS (
    SELECT * FROM (VALUES ('hour', 3600), ('day', 86400)) v(interval, d)
)
"""

TOKEN_REGISTRY_SQL = TRANSFERS_CTE + """
SELECT network, address, name, start_block, symbol, decimals FROM registry
"""

ERC20_TRANSFER_INDEX_SQL = TRANSFERS_CTE + """
SELECT network, id, timestamp, token, from_address, to_address, value, block_number, log_index,
       block_hash, transaction_hash FROM transfers
"""

DECODE_TRANSFER_LOGS_SQL = TRANSFERS_CTE + """
SELECT network, block_number, log_index, address, from_address, to_address,
       CAST(uint256 AS VARCHAR) AS value
FROM decoded WHERE well_formed
"""

MALFORMED_TRANSFER_LOGS_SQL = TRANSFERS_CTE + """
SELECT network, block_number, log_index, address, tx_hash,
       CASE WHEN topic1 IS NULL OR octet_length(topic1) <> 32 THEN 'topic1'
            WHEN topic2 IS NULL OR octet_length(topic2) <> 32 THEN 'topic2'
            WHEN topic3 IS NOT NULL THEN 'topic3'
            ELSE 'data' END AS reason
FROM decoded WHERE NOT coalesce(well_formed, false)
"""

BALANCE_DELTAS_SQL = TRANSFERS_CTE + """
SELECT network, id, block_number, timestamp, token, account, delta FROM deltas
"""

ACCOUNTS_FIRST_SEEN_SQL = TRANSFERS_CTE + """
SELECT network, account, min(block_number) AS first_block FROM deltas GROUP BY network, account
"""

ACTIVE_TOKENS_SQL = TRANSFERS_CTE + """
SELECT network, address AS token, symbol, decimals, min(block_number) AS first_block
FROM candidates GROUP BY network, address, symbol, decimals
"""

TRANSFER_STATS_SQL = TRANSFERS_CTE + """
SELECT t.network, i.interval, make_timestamp((t.seconds - t.seconds % i.d) * 1000000) AS timestamp, t.token,
       count(*) AS count, CAST(sum(t.value) AS DECIMAL(38,0)) AS total_value
FROM transfers t CROSS JOIN intervals i JOIN heads h ON h.network = t.network
WHERE t.seconds IS NOT NULL AND t.seconds - t.seconds % i.d + i.d <= h.head
GROUP BY ALL
"""

ACCOUNT_BALANCE_HISTORY_SQL = TRANSFERS_CTE + """
, buckets AS (
    SELECT d.network, i.interval, i.d, d.seconds - d.seconds % i.d AS b, d.token, d.account, sum(d.delta) AS s
    FROM deltas d CROSS JOIN intervals i WHERE d.seconds IS NOT NULL GROUP BY ALL
)
SELECT b.network, b.interval, make_timestamp(b.b * 1000000) AS timestamp, b.token, b.account,
       CAST(sum(b.s) OVER (PARTITION BY b.network, b.interval, b.token, b.account ORDER BY b.b) AS DECIMAL(38,0))
           AS balance
FROM buckets b JOIN heads h ON h.network = b.network
QUALIFY b.b + b.d <= h.head
"""

TRANSFER_RECORDS_SQL = TRANSFERS_CTE + """
SELECT network, transaction_hash AS id, arg_max(token, log_index) AS token,
       arg_max(from_address, log_index) AS from_address, arg_max(to_address, log_index) AS to_address,
       arg_max(value, log_index) AS value, arg_max(block_number, log_index) AS block_number, transaction_hash
FROM transfers GROUP BY network, transaction_hash
"""

TRANSFER_RECORD_COLLISIONS_SQL = TRANSFERS_CTE + """
SELECT network, transaction_hash, count(*) AS transfers, count(DISTINCT token) AS tokens, count(*) - 1 AS lost
FROM transfers GROUP BY network, transaction_hash HAVING count(*) >= 2
"""

WIDE_TOKEN_TOTALS_SQL = TRANSFERS_CTE + """
SELECT network, address, count(*) AS transfers,
       CAST(sum(uint256) AS VARCHAR) AS total_value
FROM decoded WHERE well_formed GROUP BY network, address
"""

UNTRACKED_TRANSFER_CONTRACTS_SQL = TRANSFERS_CTE + """
SELECT d.network, d.address, count(*) AS transfers, count(DISTINCT d.from_address) AS senders,
       min(d.block_number) AS first_block, max(d.block_number) AS last_block,
       count(*) FILTER (WHERE NOT d.fits38) AS oversized
FROM decoded d ANTI JOIN registry r ON d.network = r.network AND d.address = r.address
WHERE d.well_formed GROUP BY d.network, d.address
"""

COMPOSED_WALLET_BALANCES_SQL = TRANSFERS_CTE + """
SELECT network, token || account AS id, token, account AS address,
       CAST(sum(delta) AS DECIMAL(38,0)) AS balance, max(block_number) AS last_updated_block
FROM deltas GROUP BY network, token, account
"""

BALANCE_CUT_CTE = """
, cp AS (SELECT DISTINCT ON (network, token, address) * FROM balance_checkpoint)
, cut AS (SELECT network, max(checkpoint_block) AS c FROM balance_checkpoint GROUP BY network)
"""

RESUME_WALLET_BALANCES_SQL = TRANSFERS_CTE + BALANCE_CUT_CTE + """
, applied AS (
    SELECT d.network, d.token, d.account AS address, sum(d.delta) AS s, max(d.block_number) AS b
    FROM deltas d LEFT JOIN cut ON cut.network = d.network
    WHERE cut.c IS NULL OR d.block_number > cut.c GROUP BY ALL
)
SELECT coalesce(a.network, cp.network) AS network,
       coalesce(a.token, cp.token) || coalesce(a.address, cp.address) AS id,
       coalesce(a.token, cp.token) AS token, coalesce(a.address, cp.address) AS address,
       CAST(coalesce(cp.balance, 0) + coalesce(a.s, 0) AS DECIMAL(38,0)) AS balance,
       coalesce(a.b, cp.last_updated_block) AS last_updated_block
FROM applied a FULL JOIN cp ON a.network = cp.network AND a.token = cp.token AND a.address = cp.address
"""

CHECKPOINT_RECONCILIATION_SQL = TRANSFERS_CTE + BALANCE_CUT_CTE + """
, computed AS (
    SELECT d.network, d.token, d.account AS address, sum(d.delta) AS s
    FROM deltas d JOIN cut ON cut.network = d.network WHERE d.block_number <= cut.c GROUP BY ALL
)
SELECT coalesce(c.network, cp.network) AS network, coalesce(c.token, cp.token) AS token,
       coalesce(c.address, cp.address) AS address, cp.balance AS stored_balance,
       CAST(c.s AS DECIMAL(38,0)) AS computed_balance,
       CAST(coalesce(cp.balance, 0) - coalesce(c.s, 0) AS DECIMAL(38,0)) AS difference
FROM computed c FULL JOIN cp ON c.network = cp.network AND c.token = cp.token AND c.address = cp.address
WHERE cp.balance IS NULL OR c.s IS NULL OR cp.balance <> c.s
"""

BALANCE_AT_TIME_SQL = TRANSFERS_CTE + """
SELECT network, token, account AS address, CAST(sum(delta) AS DECIMAL(38,0)) AS balance,
       max(block_number) AS last_updated_block
FROM deltas WHERE timestamp IS NOT NULL AND timestamp <= TIMESTAMP '2026-03-16 00:00:00'
GROUP BY network, token, account
"""

TOP_TOKEN_HOLDERS_SQL = TRANSFERS_CTE + """
, bal AS (SELECT network, token, account AS address, sum(delta) AS balance FROM deltas GROUP BY ALL)
SELECT network, token, address, CAST(balance AS DECIMAL(38,0)) AS balance,
       CAST(rank() OVER (PARTITION BY network, token ORDER BY balance DESC) AS INTEGER) AS rank
FROM bal WHERE balance > 0 QUALIFY rank <= 10
"""

TOP_SENDERS_BY_VOLUME_SQL = TRANSFERS_CTE + """
, sent AS (SELECT network, token, from_address AS address, sum(value) AS sent, count(*) AS transfers
           FROM transfers GROUP BY ALL)
SELECT network, token, address, CAST(sent AS DECIMAL(38,0)) AS sent, transfers,
       CAST(rank() OVER (PARTITION BY network, token ORDER BY sent DESC) AS INTEGER) AS rank
FROM sent QUALIFY rank <= 10
"""

HOLDER_COUNTS_DAILY_SQL = TRANSFERS_CTE + """
, daily AS (
    SELECT network, token, account, seconds // 86400 AS dn, sum(delta) AS net
    FROM deltas WHERE seconds IS NOT NULL GROUP BY ALL
), span AS (
    SELECT d.network, d.token, min(d.dn) AS lo, max(h.head // 86400 - 1) AS hi
    FROM daily d JOIN heads h ON h.network = d.network GROUP BY ALL
), cal AS (
    SELECT network, token, unnest(range(lo, hi + 1)) AS dn FROM span
), accts AS (SELECT DISTINCT network, token, account FROM daily)
SELECT c.network, c.token, CAST(DATE '1970-01-01' + INTERVAL (c.dn) DAY AS DATE) AS day,
       (SELECT count(*) FROM (
            SELECT x.account FROM daily x
            WHERE x.network = c.network AND x.token = c.token AND x.dn <= c.dn
            GROUP BY x.account HAVING sum(x.net) > 0)) AS holders
FROM cal c
"""

TOKEN_BALANCE_CHANGES_SQL = TRANSFERS_CTE + """
, daily AS (
    SELECT network, token, account, seconds // 86400 AS dn, sum(delta) AS net
    FROM deltas WHERE seconds IS NOT NULL GROUP BY ALL
), ends AS (
    SELECT a.network, a.token, a.account, a.dn, sum(b.net) AS after,
           sum(CASE WHEN b.dn < a.dn THEN b.net ELSE 0 END) AS before
    FROM daily a JOIN daily b ON b.network = a.network AND b.token = a.token AND b.account = a.account AND b.dn <= a.dn
    GROUP BY ALL
)
SELECT e.network, e.token, CAST(DATE '1970-01-01' + INTERVAL (e.dn) DAY AS DATE) AS day, e.account AS address,
       e.after > 0 AS became_holder, CAST(e.after AS DECIMAL(38,0)) AS balance
FROM ends e JOIN heads h ON h.network = e.network
WHERE (e.after > 0) <> (e.before > 0) AND (e.dn + 1) * 86400 <= h.head
"""

BALANCES_FROM_START_BLOCK_SQL = TRANSFERS_CTE + """
, cut AS (SELECT network, max(checkpoint_block) AS c FROM balance_checkpoint GROUP BY network)
SELECT d.network, d.token || d.account AS id, d.token, d.account AS address,
       CAST(sum(d.delta) AS DECIMAL(38,0)) AS balance, max(d.block_number) AS last_updated_block
FROM deltas d LEFT JOIN cut ON cut.network = d.network
WHERE d.block_number > coalesce(cut.c, -1) GROUP BY d.network, d.token, d.account
"""

ENTITY_FEED_SQL = TRANSFERS_CTE + """
, cut AS (SELECT network, max(checkpoint_block) AS c FROM balance_checkpoint GROUP BY network),
entities AS (
    SELECT network, 'Token' AS entity, '0x' || lower(hex(address)) AS id, address AS token, min(block_number) AS block_number
    FROM candidates GROUP BY network, address
    UNION ALL SELECT network, 'Transfer', CAST(id AS VARCHAR), token, block_number FROM transfers
)
SELECT e.* FROM entities e LEFT JOIN cut ON cut.network = e.network WHERE e.block_number > coalesce(cut.c, -1)
"""

REORG_CANDIDATES_SQL = """
WITH headers AS (SELECT DISTINCT ON (network, hash) * FROM chain_heads),
r AS (SELECT *, row_number() OVER (PARTITION BY network, number ORDER BY seen_at, hash) AS n FROM headers)
SELECT o.network, o.number,
       f.hash AS first_hash, f.parent_hash AS first_parent_hash, f.timestamp AS first_timestamp,
       f.author AS first_author, f.gas_used AS first_gas_used, f.seen_at AS first_seen_at,
       o.hash AS other_hash, o.parent_hash AS other_parent_hash, o.timestamp AS other_timestamp,
       o.author AS other_author, o.gas_used AS other_gas_used, o.seen_at AS other_seen_at
FROM r o JOIN r f ON f.network = o.network AND f.number = o.number AND f.n = 1 WHERE o.n > 1
"""

TOKEN_SUPPLY_DAILY_SQL = TRANSFERS_CTE + """
, daily AS (
    SELECT network, token, seconds // 86400 AS dn,
           sum(CASE WHEN from_address = unhex(repeat('00', 20)) THEN value ELSE 0 END) AS minted,
           sum(CASE WHEN to_address = unhex(repeat('00', 20)) THEN value ELSE 0 END) AS burned
    FROM transfers WHERE seconds IS NOT NULL GROUP BY ALL
)
SELECT d.network, d.token, CAST(DATE '1970-01-01' + INTERVAL (d.dn) DAY AS DATE) AS day,
       CAST(d.minted AS DECIMAL(38,0)) AS minted, CAST(d.burned AS DECIMAL(38,0)) AS burned,
       CAST(sum(d.minted - d.burned) OVER (PARTITION BY d.network, d.token ORDER BY d.dn) AS DECIMAL(38,0))
           AS supply
FROM daily d JOIN heads h ON h.network = d.network
QUALIFY (d.dn + 1) * 86400 <= h.head
"""

DAILY_TOKEN_ACTIVITY_SQL = TRANSFERS_CTE + """
, t AS (SELECT *, CAST(timestamp AS DATE) AS day FROM transfers WHERE seconds IS NOT NULL)
, a AS (SELECT network, token, day, count(DISTINCT account) AS n FROM (
            SELECT network, token, day, from_address AS account FROM t
            UNION ALL SELECT network, token, day, to_address FROM t) GROUP BY ALL)
SELECT t.network, t.token, t.day, count(*) AS transfers, CAST(sum(t.value) AS DECIMAL(38,0)) AS volume,
       count(DISTINCT t.from_address) AS senders, count(DISTINCT t.to_address) AS receivers,
       any_value(a.n) AS active_accounts
FROM t JOIN a ON a.network = t.network AND a.token = t.token AND a.day = t.day
GROUP BY t.network, t.token, t.day
"""

COUNTERPARTY_FLOWS_SQL = TRANSFERS_CTE + """
SELECT network, token, from_address, to_address, count(*) AS transfers,
       CAST(sum(value) AS DECIMAL(38,0)) AS total_value, min(block_number) AS first_block,
       max(block_number) AS last_block
FROM transfers GROUP BY ALL
"""

WALLET_ACTIVITY_SUMMARY_SQL = TRANSFERS_CTE + """
, sides AS (
    SELECT network, token, block_number, from_address AS account, 1 AS s, 0 AS r FROM transfers
    UNION ALL SELECT network, token, block_number, to_address, 0, 1 FROM transfers
)
SELECT network, account, CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received,
       count(DISTINCT token) AS tokens, min(block_number) AS first_block, max(block_number) AS last_block
FROM sides GROUP BY network, account
"""

TRANSFER_VALUE_HISTOGRAM_SQL = TRANSFERS_CTE + """
SELECT network, token, CAST(CASE WHEN value = 0 THEN 0 ELSE length(CAST(value AS VARCHAR)) END AS INTEGER)
           AS digits,
       count(*) AS transfers, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
FROM transfers GROUP BY ALL
"""

TRAILING_WEEK_VOLUME_SQL = TRANSFERS_CTE + """
, daily AS (SELECT network, token, seconds // 86400 AS dn, count(*) AS n, sum(value) AS v
            FROM transfers WHERE seconds IS NOT NULL GROUP BY ALL)
, span AS (SELECT network, token, min(dn) AS lo, max(dn) AS hi FROM daily GROUP BY ALL)
, cal AS (SELECT network, token, unnest(range(lo, hi + 1)) AS dn FROM span)
SELECT c.network, c.token, CAST(DATE '1970-01-01' + INTERVAL (c.dn) DAY AS DATE) AS day,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS transfers_7d,
       CAST(coalesce(sum(d.v), 0) AS DECIMAL(38,0)) AS volume_7d
FROM cal c LEFT JOIN daily d ON d.network = c.network AND d.token = c.token AND d.dn BETWEEN c.dn - 6 AND c.dn
GROUP BY c.network, c.token, c.dn
"""

BLOCK_INDEX_CTE = """
WITH bidx AS (
    SELECT DISTINCT ON (network, number) hash AS id, network, number, timestamp, parent_hash, author,
           difficulty, total_difficulty, gas_used, gas_limit, size, receipts_root, transactions_root,
           state_root, uncles_hash
    FROM chain_blocks
    WHERE hash IS NOT NULL AND network IS NOT NULL AND number IS NOT NULL AND timestamp IS NOT NULL
)
"""

BLOCK_INDEX_SQL = BLOCK_INDEX_CTE + "SELECT * FROM bidx"

BLOCK_TIME_INDEX_SQL = BLOCK_INDEX_CTE + "SELECT id, network, number, timestamp FROM bidx"

BLOCK_SERIES_SQL = BLOCK_INDEX_CTE + """
SELECT network, number * 4294967296 AS id, make_timestamp(timestamp * 1000000) AS timestamp, id AS hash, number,
       CAST(number % 10 AS INTEGER) AS group_1, CAST(number % 100 AS INTEGER) AS group_2,
       CAST(number % 1000 AS INTEGER) AS group_3, parent_hash, author, difficulty, total_difficulty, gas_used,
       gas_limit, size, receipts_root, transactions_root, state_root, uncles_hash
FROM bidx
"""

ROLLUP_CTE = """
WITH ub AS (
    SELECT DISTINCT ON (network, number) network, number, timestamp, gas_used, difficulty,
           CAST(number % 10 AS INTEGER) AS group_1, CAST(number % 100 AS INTEGER) AS group_2,
           CAST(number % 1000 AS INTEGER) AS group_3
    FROM chain_blocks WHERE network IS NOT NULL AND number IS NOT NULL AND timestamp IS NOT NULL
), heads AS (
    SELECT network, max(timestamp) AS head FROM chain_blocks GROUP BY network
), intervals AS (
    SELECT * FROM (VALUES ('hour', 3600), ('day', 86400)) v(interval, d)
), bucketed AS (
    SELECT ub.*, i.interval, i.d, ub.timestamp - ub.timestamp % i.d AS b
    FROM ub CROSS JOIN intervals i JOIN heads h ON h.network = ub.network
    WHERE ub.timestamp - ub.timestamp % i.d + i.d <= h.head
)
"""

SIX_SQL = """count(*) AS count, max(number) AS max, min(number) AS min,
       CAST(sum(number) AS DECIMAL(38,0)) AS sum, arg_min(number, number) AS first, arg_max(number, number) AS last"""

STATS_ROLLUP_SQL = ROLLUP_CTE + f"""
SELECT network, interval, make_timestamp(b * 1000000) AS timestamp, {SIX_SQL},
       max(gas_used) AS max_gas, max(difficulty) AS max_difficulty
FROM bucketed GROUP BY network, interval, b
"""


def _group_rollup_sql(dim: str) -> str:
    return ROLLUP_CTE + f"""
SELECT network, interval, make_timestamp(b * 1000000) AS timestamp, {dim}, {SIX_SQL}
FROM bucketed GROUP BY network, interval, b, {dim}
"""


GROUP_1_ROLLUP_SQL = _group_rollup_sql("group_1")
GROUP_2_ROLLUP_SQL = _group_rollup_sql("group_2")
GROUP_3_ROLLUP_SQL = _group_rollup_sql("group_3")

GROUPS_ROLLUP_SQL = ROLLUP_CTE + f"""
, g AS (
    SELECT network, interval, b, group_1, group_2, group_3, {SIX_SQL}
    FROM bucketed GROUP BY network, interval, b, group_1, group_2, group_3
)
SELECT network, interval, make_timestamp(b * 1000000) AS timestamp, group_1, group_2, group_3,
       count, max, min, sum, first, last,
       CAST(sum(count) OVER w AS BIGINT) AS total_count, max(max) OVER w AS total_max,
       min(min) OVER w AS total_min, CAST(sum(sum) OVER w AS DECIMAL(38,0)) AS total_sum,
       first_value(first) OVER w AS total_first, last AS total_last
FROM g
WINDOW w AS (PARTITION BY network, interval, group_3 ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BUCKET_BOUNDARY_BLOCKS_SQL = ROLLUP_CTE + """
, s AS (SELECT network, interval, b, min(number) AS lo, max(number) AS hi FROM bucketed GROUP BY ALL)
, bt AS (SELECT DISTINCT ON (network, number) network, number, timestamp FROM chain_blocks
         WHERE hash IS NOT NULL AND timestamp IS NOT NULL)
SELECT s.network, s.interval, make_timestamp(s.b * 1000000) AS timestamp, bt.number, bt.timestamp AS block_timestamp
FROM s JOIN bt ON bt.network = s.network AND (bt.number = s.lo OR bt.number = s.hi)
"""

BLOCKS_BY_HASH_SQL = BLOCK_INDEX_CTE + """
SELECT * FROM bidx WHERE id IN (SELECT parent_hash FROM chain_blocks)
"""

LOOKUP_PARAMS_CTE = BLOCK_INDEX_CTE + """
, p AS (
    SELECT network, min(number) + (max(number) - min(number)) // 4 AS lo,
           max(number) - (max(number) - min(number)) // 4 AS hi,
           min(timestamp) + (max(timestamp) - min(timestamp)) // 4 AS t0,
           max(timestamp) - (max(timestamp) - min(timestamp)) // 4 AS t1
    FROM bidx GROUP BY network ORDER BY network LIMIT 1
)
"""

BLOCKS_IN_NUMBER_RANGE_SQL = LOOKUP_PARAMS_CTE + """
SELECT b.id, b.number, b.timestamp FROM bidx b JOIN p ON b.network = p.network AND b.number BETWEEN p.lo AND p.hi
"""

BLOCKS_IN_TIME_RANGE_SQL = LOOKUP_PARAMS_CTE + """
SELECT b.id, b.number, b.timestamp FROM bidx b JOIN p ON b.network = p.network
WHERE b.timestamp >= p.t0 AND b.timestamp < p.t1
"""

BLOCK_AT_TIME_SQL = BLOCK_INDEX_CTE + """
, m AS (
    SELECT p.probe_id, arg_max(b.number, b.timestamp * 4294967296 + b.number) AS number
    FROM time_probes p JOIN bidx b ON b.network = p.network AND make_timestamp(b.timestamp * 1000000) <= p.probe_time::TIMESTAMP
    GROUP BY p.probe_id
)
SELECT p.probe_id, p.network, p.probe_time::TIMESTAMP AS probe_time, b.number, b.id AS hash,
       b.timestamp AS block_timestamp
FROM time_probes p LEFT JOIN m ON m.probe_id = p.probe_id
LEFT JOIN bidx b ON b.network = p.network AND b.number = m.number
"""

BLOCK_FEED_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM chain_blocks),
n AS (SELECT network, number, count(*) AS variants FROM d GROUP BY ALL),
raw AS (SELECT network, count(*) AS rows, count(DISTINCT number) AS blocks,
               count(*) FILTER (WHERE hash IS NULL OR timestamp IS NULL) AS missing_required,
               min(number) AS first_number, max(number) AS last_number FROM chain_blocks GROUP BY network),
dd AS (SELECT network, count(*) AS distinct_rows, count(*) FILTER (WHERE author IS NULL) AS null_author,
              count(*) FILTER (WHERE gas_used IS NULL) AS null_gas_used,
              count(*) FILTER (WHERE parent_hash IS NULL) AS null_parent_hash FROM d GROUP BY network),
c AS (SELECT network, count(*) FILTER (WHERE variants > 1) AS conflicting_numbers FROM n GROUP BY network)
SELECT raw.network, raw.rows, raw.blocks, raw.rows - dd.distinct_rows AS repeated_rows, c.conflicting_numbers,
       raw.missing_required, dd.null_author, dd.null_gas_used, dd.null_parent_hash, raw.first_number,
       raw.last_number, raw.last_number - raw.first_number + 1 - raw.blocks AS missing_numbers
FROM raw JOIN dd USING (network) JOIN c USING (network)
"""

LOG_FEED_QUALITY_SQL = TRANSFERS_CTE + """
, raw AS (SELECT network, count(*) AS rows FROM chain_logs GROUP BY network)
, bh AS (SELECT DISTINCT ON (network, number) network, number, hash FROM chain_blocks)
SELECT l.network, any_value(raw.rows) AS rows, count(*) AS logs, any_value(raw.rows) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE l.topic0 = (SELECT topic0 FROM transfer_topic)) AS transfer_topic,
       count(*) FILTER (WHERE l.topic0 = (SELECT topic0 FROM transfer_topic) AND NOT (
           coalesce(octet_length(l.topic1) = 32, false) AND coalesce(octet_length(l.topic2) = 32, false)
           AND l.topic3 IS NULL AND octet_length(l.data) = 32)) AS malformed,
       count(*) FILTER (WHERE l.topic0 IS NULL) AS anonymous,
       count(*) FILTER (WHERE bh.number IS NULL) AS missing_block,
       count(*) FILTER (WHERE bh.number IS NOT NULL AND l.block_hash IS DISTINCT FROM bh.hash) AS hash_mismatch
FROM ulogs l JOIN raw ON raw.network = l.network
LEFT JOIN bh ON bh.network = l.network AND bh.number = l.block_number
GROUP BY l.network
"""

CHAIN_CONTINUITY_CHECK_SQL = BLOCK_INDEX_CTE + """
SELECT b.network, count(*) AS blocks, max(b.number) - min(b.number) + 1 - count(*) AS gaps,
       count(*) FILTER (WHERE p.id IS NOT NULL AND (b.parent_hash IS NULL OR b.parent_hash <> p.id))
           AS parent_mismatches,
       count(*) FILTER (WHERE p.id IS NOT NULL AND b.timestamp < p.timestamp) AS time_regressions,
       count(*) FILTER (WHERE p.id IS NOT NULL AND b.timestamp = p.timestamp) AS same_second
FROM bidx b LEFT JOIN bidx p ON p.network = b.network AND p.number = b.number - 1
GROUP BY b.network
"""

BLOCK_INTERVAL_STATS_SQL = BLOCK_INDEX_CTE + """
, g AS (SELECT b.network, b.timestamp // 86400 AS dn, b.timestamp - p.timestamp AS gap
        FROM bidx b LEFT JOIN bidx p ON p.network = b.network AND p.number = b.number - 1)
SELECT network, CAST(DATE '1970-01-01' + INTERVAL (dn) DAY AS DATE) AS day, count(*) AS blocks,
       count(gap) AS gaps, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap
FROM g GROUP BY network, dn
"""

BLOCK_PRODUCER_SHARE_SQL = BLOCK_INDEX_CTE + """
SELECT network, CAST(DATE '1970-01-01' + INTERVAL (timestamp // 86400) DAY AS DATE) AS day, author,
       count(*) AS blocks,
       count(*) / sum(count(*)) OVER (PARTITION BY network, timestamp // 86400) AS share
FROM bidx GROUP BY network, timestamp // 86400, author
"""

EVENT_TOPIC_COUNTS_SQL = TRANSFERS_CTE + """
, bidx AS (SELECT DISTINCT ON (network, number) network, number, timestamp FROM chain_blocks
           WHERE hash IS NOT NULL AND timestamp IS NOT NULL)
SELECT l.network, CAST(DATE '1970-01-01' + INTERVAL (b.timestamp // 86400) DAY AS DATE) AS day,
       CASE WHEN l.topic0 IS NULL THEN 'anonymous' ELSE coalesce(e.name, 'unknown') END AS event,
       count(*) AS logs, count(DISTINCT l.address) AS contracts
FROM ulogs l LEFT JOIN bidx b ON b.network = l.network AND b.number = l.block_number
LEFT JOIN event_topics e ON e.topic0 = l.topic0
GROUP BY ALL
"""

HOURLY_NETWORK_ACTIVITY_SQL = TRANSFERS_CTE + """
, bidx AS (SELECT DISTINCT ON (network, number) network, number, timestamp - timestamp % 3600 AS h, gas_used
           FROM chain_blocks WHERE hash IS NOT NULL AND timestamp IS NOT NULL)
, bl AS (SELECT network, h, count(*) AS blocks, CAST(sum(gas_used) AS DECIMAL(38,0)) AS gas_used,
                max(gas_used) AS max_gas_used FROM bidx GROUP BY ALL)
, lg AS (SELECT b.network, b.h, count(*) AS logs FROM ulogs l
         JOIN bidx b ON b.network = l.network AND b.number = l.block_number GROUP BY ALL)
, tf AS (SELECT b.network, b.h, count(*) AS transfers FROM transfers t
         JOIN bidx b ON b.network = t.network AND b.number = t.block_number GROUP BY ALL)
SELECT bl.network, make_timestamp(bl.h * 1000000) AS hour, bl.blocks, coalesce(lg.logs, 0) AS logs,
       coalesce(tf.transfers, 0) AS transfers, bl.gas_used, bl.max_gas_used
FROM bl LEFT JOIN lg USING (network, h) LEFT JOIN tf USING (network, h)
"""

NETWORK_SUMMARY_SQL = TRANSFERS_CTE + """
, bidx AS (SELECT DISTINCT ON (network, number) network, number, timestamp FROM chain_blocks
           WHERE hash IS NOT NULL AND timestamp IS NOT NULL AND number IS NOT NULL)
, nets AS (SELECT DISTINCT network FROM chain_blocks WHERE network IS NOT NULL)
, b AS (SELECT network, count(*) AS blocks, min(number) AS first_number, max(number) AS last_number,
               make_timestamp(min(timestamp) * 1000000) AS first_time,
               make_timestamp(max(timestamp) * 1000000) AS last_time FROM bidx GROUP BY network)
, l AS (SELECT network, count(*) AS logs FROM ulogs GROUP BY network)
, t AS (SELECT network, count(*) AS transfers FROM transfers GROUP BY network)
, k AS (SELECT network, count(DISTINCT address) AS active_tokens FROM candidates GROUP BY network)
, a AS (SELECT network, count(DISTINCT account) AS accounts FROM deltas GROUP BY network)
SELECT n.network, coalesce(b.blocks, 0) AS blocks, b.first_number, b.last_number, b.first_time, b.last_time,
       coalesce(l.logs, 0) AS logs, coalesce(t.transfers, 0) AS transfers,
       coalesce(k.active_tokens, 0) AS active_tokens, coalesce(a.accounts, 0) AS accounts
FROM nets n LEFT JOIN b USING (network) LEFT JOIN l USING (network) LEFT JOIN t USING (network)
LEFT JOIN k USING (network) LEFT JOIN a USING (network)
"""

TOKEN_SUMMARY_SQL = TRANSFERS_CTE + """
, bal AS (SELECT network, token, account, sum(delta) AS balance FROM deltas GROUP BY ALL)
, h AS (SELECT network, token, count(*) AS holders FROM bal WHERE balance > 0 GROUP BY ALL)
SELECT t.network, t.token, any_value(r.symbol) AS symbol, count(*) AS transfers,
       CAST(sum(t.value) AS DECIMAL(38,0)) AS volume, coalesce(any_value(h.holders), 0) AS holders,
       CAST(sum(CASE WHEN t.from_address = unhex(repeat('00', 20)) THEN t.value ELSE 0 END)
          - sum(CASE WHEN t.to_address = unhex(repeat('00', 20)) THEN t.value ELSE 0 END) AS DECIMAL(38,0)) AS supply,
       min(t.block_number) AS first_block, max(t.block_number) AS last_block
FROM transfers t LEFT JOIN registry r ON r.network = t.network AND r.address = t.token
LEFT JOIN h ON h.network = t.network AND h.token = t.token
GROUP BY t.network, t.token
"""

TRANSFERS_WITH_TOKENS_SQL = TRANSFERS_CTE + """
, s AS (SELECT t.*, r.symbol, r.decimals, CAST(t.value AS VARCHAR) AS digits
        FROM transfers t JOIN registry r ON r.network = t.network AND r.address = t.token)
, p AS (SELECT *, lpad(digits, CAST(greatest(length(digits), decimals + 1) AS INTEGER), '0') AS padded FROM s)
SELECT network, block_number, log_index, token, symbol, decimals, value,
       CASE WHEN decimals = 0 THEN padded
            ELSE substr(padded, 1, length(padded) - decimals) || '.' || substr(padded, length(padded) - decimals + 1)
       END AS amount
FROM p
"""

# Query name -> reference SQL, for the queries whose result the SQL states exactly.
DECODE_KNOWN_EVENTS_SQL = """
WITH ulogs AS (SELECT DISTINCT ON (network, block_number, log_index) * FROM chain_logs),
shaped AS (
    SELECT l.*, e.name AS event, e.indexed_inputs AS k, hex(l.data) AS hx, [hex(topic1), hex(topic2), hex(topic3)] AS topics,
           list_filter(string_split(regexp_extract(signature, '[(](.*)[)]', 1), ','), lambda t: t <> '') AS types
    FROM ulogs l JOIN event_topics e ON l.topic0 = e.topic0
    WHERE e.data_words IS NOT NULL AND octet_length(l.data) = 32 * e.data_words
), fitting AS (
    SELECT * FROM shaped
    WHERE len(list_filter(topics, lambda t: t IS NOT NULL)) = k
      AND len(list_filter(topics[1:k], lambda t: len(t) = 64)) = k
), inputs AS (
    SELECT *, unnest(range(len(types))) AS i FROM fitting
), raws AS (
    SELECT *, types[i + 1] AS type, CASE WHEN i < k THEN topics[i + 1] ELSE substr(hx, 1 + 64 * (i - k), 64) END AS raw FROM inputs
)
SELECT network, block_number, log_index, CAST(i AS INTEGER) AS position, address, event, type,
       CASE WHEN starts_with(type, 'uint') THEN CAST(
                list_reduce(range(128), lambda acc, i: acc + acc, ('0x' || substr(raw, 1, 32))::UHUGEINT::BIGNUM)
                + ('0x' || substr(raw, 33, 32))::UHUGEINT::BIGNUM AS VARCHAR)
            WHEN type = 'address' THEN '0x' || lower(substr(raw, 25)) ELSE '0x' || lower(raw) END AS value
FROM raws
"""

WIDE_WALLET_BALANCES_SQL = TRANSFERS_CTE + """
, sides AS (
    SELECT network, address AS token, to_address AS address, block_number, uint256 AS change FROM decoded WHERE well_formed
    UNION ALL
    SELECT network, address, from_address, block_number, -uint256 FROM decoded WHERE well_formed
)
SELECT network, token, address, CAST(sum(change) AS VARCHAR) AS balance, max(block_number) AS last_updated_block
FROM sides GROUP BY network, token, address
"""

TOKEN_APPROVALS_SQL = TRANSFERS_CTE + """
, latest AS (
    SELECT DISTINCT ON (l.network, l.address, substr(hex(topic1), 25), substr(hex(topic2), 25))
           l.*, unhex(substr(hex(topic1), 25)) AS owner, unhex(substr(hex(topic2), 25)) AS spender, hex(data) AS hx
    FROM ulogs l JOIN registry r ON l.network = r.network AND l.address = r.address AND l.block_number >= r.start_block
    WHERE l.topic0 = (SELECT topic0 FROM event_topics WHERE name = 'Approval') AND octet_length(topic1) = 32
      AND octet_length(topic2) = 32 AND topic3 IS NULL AND octet_length(data) = 32
    ORDER BY l.block_number DESC, l.log_index DESC
), held AS (
    SELECT network, token, account, sum(delta) AS balance FROM deltas GROUP BY network, token, account
), valued AS (
    SELECT l.*, greatest(coalesce(balance, 0), 0)::DECIMAL(38,0) AS held,
           list_reduce(range(128), lambda acc, i: acc + acc, ('0x' || substr(hx, 1, 32))::UHUGEINT::BIGNUM)
           + ('0x' || substr(hx, 33, 32))::UHUGEINT::BIGNUM AS value
    FROM latest l LEFT JOIN held h ON h.network = l.network AND h.token = l.address AND h.account = l.owner
    WHERE hx <> repeat('0', 64)
)
SELECT network, address AS token, owner, spender, CAST(value AS VARCHAR) AS value, block_number, log_index,
       CASE WHEN len(CAST(value AS VARCHAR)) > 38 THEN held
            ELSE least(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,0)), held) END AS exposed
FROM valued
"""

CANONICAL_CHAIN_SQL = """
WITH RECURSIVE headers AS (SELECT DISTINCT ON (network, hash) network, hash, number, parent_hash, seen_at FROM chain_heads),
chain AS (
    SELECT * FROM (SELECT DISTINCT ON (network) network, hash, number, parent_hash FROM headers
                   ORDER BY number DESC, seen_at, hash)
    UNION ALL
    SELECT p.network, p.hash, p.number, p.parent_hash
    FROM chain c JOIN headers p ON p.network = c.network AND p.hash = c.parent_hash AND p.number = c.number - 1
), orphans AS (
    SELECT h.network, h.hash, h.number, h.parent_hash FROM headers h ANTI JOIN chain c ON h.network = c.network AND h.hash = c.hash
), walk AS (
    SELECT network, hash, number, parent_hash AS up, number - 1 AS at FROM orphans
    UNION ALL
    SELECT w.network, w.hash, w.number, o.parent_hash, w.at - 1
    FROM walk w JOIN orphans o ON o.network = w.network AND o.hash = w.up AND o.number = w.at
), met AS (
    SELECT w.network, w.hash, w.at AS fork_number FROM walk w JOIN chain c ON c.network = w.network AND c.hash = w.up AND c.number = w.at
)
SELECT h.network, h.hash, h.number, c.hash IS NOT NULL AS canonical, m.fork_number
FROM headers h LEFT JOIN chain c ON c.network = h.network AND c.hash = h.hash
LEFT JOIN met m ON m.network = h.network AND m.hash = h.hash
"""

REORG_SAFE_BALANCES_SQL = TRANSFERS_CTE + f"""
, chain AS (SELECT * FROM ({CANONICAL_CHAIN_SQL}) WHERE canonical),
standing AS (
    SELECT t.* FROM transfers t LEFT JOIN chain c ON c.network = t.network AND c.number = t.block_number
    WHERE c.hash IS NULL OR c.hash = t.block_hash
), changes AS (
    SELECT network, token, from_address AS address, -value AS delta, block_number FROM standing
    UNION ALL SELECT network, token, to_address, value, block_number FROM standing
)
SELECT network, token || address AS id, token, address,
       CAST(sum(delta) AS DECIMAL(38,0)) AS balance, max(block_number) AS last_updated_block
FROM changes GROUP BY network, token, address
"""

OPEN_TOKEN_LOTS_SQL = TRANSFERS_CTE + """
, moved AS (SELECT * FROM transfers WHERE value > 0 AND from_address <> to_address),
sent AS (SELECT network, token, from_address AS address, sum(value) AS sent FROM moved GROUP BY ALL),
lots AS (
    SELECT *, sum(value) OVER (PARTITION BY network, token, to_address ORDER BY id) AS so_far FROM moved
)
SELECT l.network, id, l.token, to_address AS address, timestamp, block_number, value,
       CAST(least(value, so_far - coalesce(sent, 0)) AS DECIMAL(38,0)) AS remaining
FROM lots l LEFT JOIN sent s ON s.network = l.network AND s.token = l.token AND s.address = l.to_address
WHERE so_far > coalesce(sent, 0)
"""

TOKEN_SWAPS_SQL = TRANSFERS_CTE + """
, sides AS (
    SELECT network, block_number, transaction_hash, timestamp, token, to_address AS address, value AS change FROM transfers
    UNION ALL
    SELECT network, block_number, transaction_hash, timestamp, token, from_address, CAST(0 - value AS DECIMAL(38,0)) FROM transfers
), nets AS (
    SELECT network, block_number, transaction_hash, address, token, max(timestamp) AS timestamp, sum(change) AS net
    FROM sides WHERE address <> unhex(repeat('00', 20)) GROUP BY ALL HAVING sum(change) <> 0
)
SELECT network, block_number, transaction_hash, address, max(timestamp) AS timestamp,
       max(token) FILTER (WHERE net < 0) AS sold_token, -max(net) FILTER (WHERE net < 0) AS sold,
       max(token) FILTER (WHERE net > 0) AS bought_token, max(net) FILTER (WHERE net > 0) AS bought
FROM nets GROUP BY network, block_number, transaction_hash, address
HAVING count(*) FILTER (WHERE net < 0) = 1 AND count(*) FILTER (WHERE net > 0) = 1
"""

HOLDER_CONCENTRATION_SQL = TRANSFERS_CTE + """
, held AS (
    SELECT network, token, account, CAST(sum(delta) AS DECIMAL(38,0)) AS b FROM deltas GROUP BY network, token, account HAVING sum(delta) > 0
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY network, token ORDER BY b) AS i, count(*) OVER (PARTITION BY network, token) AS n,
           CAST(sum(b) OVER (PARTITION BY network, token) AS DECIMAL(38,0)) AS total,
           CAST(sum(b) OVER (PARTITION BY network, token ORDER BY b DESC, account ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,0)) AS top
    FROM held
)
SELECT network, token, n AS holders, total, max(b)::DOUBLE / total AS top_share,
       1 + count(*) FILTER (WHERE top <= total - top) AS majority_holders,
       sum((2 * i - n - 1) * (b::DOUBLE / total)) / n AS gini
FROM placed GROUP BY network, token, n, total
"""

BY_QUERY = {
    "token_registry": TOKEN_REGISTRY_SQL,
    "erc20_transfer_index": ERC20_TRANSFER_INDEX_SQL,
    "decode_transfer_logs": DECODE_TRANSFER_LOGS_SQL,
    "malformed_transfer_logs": MALFORMED_TRANSFER_LOGS_SQL,
    "balance_deltas": BALANCE_DELTAS_SQL,
    "accounts_first_seen": ACCOUNTS_FIRST_SEEN_SQL,
    "active_tokens": ACTIVE_TOKENS_SQL,
    "transfer_stats": TRANSFER_STATS_SQL,
    "account_balance_history": ACCOUNT_BALANCE_HISTORY_SQL,
    "transfers_with_tokens": TRANSFERS_WITH_TOKENS_SQL,
    "transfer_records": TRANSFER_RECORDS_SQL,
    "transfer_record_collisions": TRANSFER_RECORD_COLLISIONS_SQL,
    "wide_token_totals": WIDE_TOKEN_TOTALS_SQL,
    "untracked_transfer_contracts": UNTRACKED_TRANSFER_CONTRACTS_SQL,
    "composed_wallet_balances": COMPOSED_WALLET_BALANCES_SQL,
    "resume_wallet_balances": RESUME_WALLET_BALANCES_SQL,
    "checkpoint_reconciliation": CHECKPOINT_RECONCILIATION_SQL,
    "balance_at_time": BALANCE_AT_TIME_SQL,
    "top_token_holders": TOP_TOKEN_HOLDERS_SQL,
    "top_senders_by_volume": TOP_SENDERS_BY_VOLUME_SQL,
    "holder_counts_daily": HOLDER_COUNTS_DAILY_SQL,
    "token_supply_daily": TOKEN_SUPPLY_DAILY_SQL,
    "daily_token_activity": DAILY_TOKEN_ACTIVITY_SQL,
    "counterparty_flows": COUNTERPARTY_FLOWS_SQL,
    "wallet_activity_summary": WALLET_ACTIVITY_SUMMARY_SQL,
    "transfer_value_histogram": TRANSFER_VALUE_HISTOGRAM_SQL,
    "trailing_week_volume": TRAILING_WEEK_VOLUME_SQL,
    "event_topic_counts": EVENT_TOPIC_COUNTS_SQL,
    "hourly_network_activity": HOURLY_NETWORK_ACTIVITY_SQL,
    "network_summary": NETWORK_SUMMARY_SQL,
    "token_summary": TOKEN_SUMMARY_SQL,
    "block_index": BLOCK_INDEX_SQL,
    "block_time_index": BLOCK_TIME_INDEX_SQL,
    "block_series": BLOCK_SERIES_SQL,
    "stats_rollup": STATS_ROLLUP_SQL,
    "group_1_rollup": GROUP_1_ROLLUP_SQL,
    "group_2_rollup": GROUP_2_ROLLUP_SQL,
    "group_3_rollup": GROUP_3_ROLLUP_SQL,
    "groups_rollup": GROUPS_ROLLUP_SQL,
    "bucket_boundary_blocks": BUCKET_BOUNDARY_BLOCKS_SQL,
    "token_balance_changes": TOKEN_BALANCE_CHANGES_SQL,
    "balances_from_start_block": BALANCES_FROM_START_BLOCK_SQL,
    "reorg_candidates": REORG_CANDIDATES_SQL,
    "blocks_by_hash": BLOCKS_BY_HASH_SQL,
    "blocks_in_number_range": BLOCKS_IN_NUMBER_RANGE_SQL,
    "blocks_in_time_range": BLOCKS_IN_TIME_RANGE_SQL,
    "block_at_time": BLOCK_AT_TIME_SQL,
    "block_feed_quality": BLOCK_FEED_QUALITY_SQL,
    "log_feed_quality": LOG_FEED_QUALITY_SQL,
    "chain_continuity_check": CHAIN_CONTINUITY_CHECK_SQL,
    "block_interval_stats": BLOCK_INTERVAL_STATS_SQL,
    "block_producer_share": BLOCK_PRODUCER_SHARE_SQL,
    "decode_known_events": DECODE_KNOWN_EVENTS_SQL,
    "wide_wallet_balances": WIDE_WALLET_BALANCES_SQL,
    "token_approvals": TOKEN_APPROVALS_SQL,
    "canonical_chain": CANONICAL_CHAIN_SQL,
    "open_token_lots": OPEN_TOKEN_LOTS_SQL,
    "token_swaps": TOKEN_SWAPS_SQL,
    "holder_concentration": HOLDER_CONCENTRATION_SQL,
}
