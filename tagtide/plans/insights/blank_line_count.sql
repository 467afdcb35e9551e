SELECT count(*) AS line_count,
       count(*) FILTER (NOT regexp_matches(line, '[^\x00-\x20]')) AS blank_lines,
       coalesce(sum(len(regexp_extract_all(line, '[a-zA-Z'']+'))), 0)::BIGINT AS word_count
FROM (SELECT unnest(string_split(tweet_text, chr(10))) AS line FROM tweet_archive)
