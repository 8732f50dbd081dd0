-- uses: last_changes
SELECT member_id, status, change_id, changed_datetime FROM last_changes WHERE change_type <> 'D' AND status <> 0
UNION ALL
SELECT member_id, status, NULL, NULL FROM members ANTI JOIN last_changes USING (member_id) WHERE status <> 0
