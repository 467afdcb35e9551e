-- uses: occurrences
SELECT list_name, filter_mode, entity, cnt
FROM (SELECT entity, count(*) AS cnt FROM occurrences WHERE source = 'archive' GROUP BY entity),
     term_lists,
     (VALUES ('keep'), ('drop')) modes(filter_mode)
WHERE terms IS NULL
   OR list_contains(string_split(lower(terms), ','), entity) = (filter_mode = 'keep')
