-- uses: last_changes
SELECT member_id, member_source, status, created_datetime, CAST(NULL AS BIGINT) AS last_change_id
FROM members ANTI JOIN last_changes USING (member_id)
UNION ALL
SELECT c.member_id, c.member_source, c.status,
       CASE WHEN m.member_id IS NOT NULL THEN created_datetime
            ELSE (SELECT min(changed_datetime) FROM member_changes e WHERE e.member_id = c.member_id) END,
       change_id
FROM last_changes c LEFT JOIN members m ON m.member_id = c.member_id
WHERE change_type <> 'D'
