SELECT id, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word
FROM (SELECT id,
             [word FOR word IN regexp_split_to_array(tweet_text, '[^a-zA-Z'']+') IF word != '']
             AS words
      FROM tweet_archive)
