-- uses: archivable_rows
SELECT * EXCLUDE (source, pull_id, entry_pos) FROM archivable_rows WHERE source = 'topic'
