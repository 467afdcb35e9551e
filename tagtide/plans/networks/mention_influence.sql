-- uses: tweets
WITH RECURSIVE edges AS MATERIALIZED (
    FROM (SELECT DISTINCT author, substr(unnest(mentions), 2) AS target
          FROM tweets WHERE source = 'archive')
    WHERE author != target
), accounts AS MATERIALIZED (
    SELECT account, sum(outgoing) AS out_degree, sum(1 - outgoing)::BIGINT AS mentioned_by,
           count(*) OVER () AS n
    FROM (SELECT unnest([author, target]) AS account, unnest([1, 0]) AS outgoing FROM edges)
    GROUP BY account
), scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, account, out_degree, mentioned_by, n,
           0.15 / n + 0.85 * (sum(if(out_degree = 0, score, 0)) OVER () / n + coalesce(inflow, 0))
    FROM scores
    LEFT JOIN (SELECT target, sum(score / out_degree) AS inflow
               FROM scores JOIN edges ON account = author GROUP BY target) ON account = target
    WHERE step < 20
)
SELECT account, score, mentioned_by FROM scores WHERE step = 20
