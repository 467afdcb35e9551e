-- uses: archivable_rows
SELECT * EXCLUDE (source, record_id, pull_id, entry_pos) FROM archivable_rows
WHERE source = 'topic' AND id NOT IN (SELECT id FROM tweet_archive)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
