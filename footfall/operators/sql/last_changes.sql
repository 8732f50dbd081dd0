SELECT * FROM member_changes
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_datetime DESC, change_id DESC) = 1
