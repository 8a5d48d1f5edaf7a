-- uses: member_changes
SELECT dimension, member_id, snapshot_date::TIMESTAMP AS etl_load, change_type, member_name
FROM member_changes
WHERE change_type IN ('historical', 'changing')
