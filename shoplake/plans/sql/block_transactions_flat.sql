-- One row per transaction element of each block row, positions from 1.
SELECT block_id, block_timestamp, CAST(generate_subscripts(transactions, 1) AS INT) AS pos,
       unnest(list_transform(transactions, lambda t: t.transaction_id)) AS transaction_id
FROM blocks
