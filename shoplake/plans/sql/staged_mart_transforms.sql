-- Per channel on the latest day both upstream tables hold: hits, sessions, distinct transactions, revenue.
WITH d AS (SELECT max(date) AS day FROM (SELECT date FROM all_sessions_raw INTERSECT SELECT date FROM rev_transactions)
           WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL),
s AS (SELECT channelGrouping, CAST(count(*) AS BIGINT) AS hits,
             CAST(count(DISTINCT (fullVisitorId, visitId)) AS BIGINT) AS sessions
      FROM all_sessions_raw, d WHERE date = d.day GROUP BY channelGrouping),
t AS (SELECT channelGrouping, CAST(count(DISTINCT transactionId) AS BIGINT) AS transactions,
             CAST(sum(productRevenue) AS BIGINT) AS revenue
      FROM (SELECT channelGrouping, hits_transaction_transactionId AS transactionId,
                   hits_product_productRevenue AS productRevenue
            FROM (SELECT DISTINCT * FROM rev_transactions), d WHERE date = d.day)
      GROUP BY channelGrouping)
SELECT (SELECT day FROM d) AS day, coalesce(s.channelGrouping, t.channelGrouping) AS channelGrouping,
       coalesce(s.hits, 0) AS hits, coalesce(s.sessions, 0) AS sessions, coalesce(t.transactions, 0) AS transactions,
       coalesce(t.revenue, 0) AS revenue
FROM s FULL JOIN t ON s.channelGrouping IS NOT DISTINCT FROM t.channelGrouping
