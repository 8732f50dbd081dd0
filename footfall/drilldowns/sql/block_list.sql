SELECT member_id FROM members WHERE status <> 0
