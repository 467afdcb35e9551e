-- uses: decoded_messages
SELECT source AS via, coalesce(pull_id, push_id) AS delivery_id,
       coalesce(entry_pos, 1)::INT AS entry_pos, payload
FROM decoded_messages WHERE source IN ('pull', 'push')
