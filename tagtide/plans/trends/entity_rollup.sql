-- uses: occurrences
SELECT date_trunc('hour', ts) AS hour_start, if(entity[1] = '#', 'hashtag', 'mention') AS kind,
       count(*) AS cnt, count(DISTINCT entity) AS entities, count(DISTINCT id) AS tweets
FROM occurrences WHERE source = 'archive'
GROUP BY CUBE (hour_start, kind) HAVING cnt > 0
