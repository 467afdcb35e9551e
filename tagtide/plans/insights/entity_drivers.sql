-- uses: occurrences
WITH authored AS (
    SELECT *, count(*) OVER (PARTITION BY entity, author) AS uses
    FROM occurrences WHERE source = 'archive' AND author IS NOT NULL
)
SELECT entity, count(*) AS cnt, count(DISTINCT author) AS authors,
       first(author ORDER BY ts, author) AS first_author,
       first(author ORDER BY uses DESC, author) AS top_author,
       max(uses) / count(*) AS top_share
FROM authored GROUP BY entity
