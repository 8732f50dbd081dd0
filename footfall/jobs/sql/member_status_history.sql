WITH instants AS (
  SELECT member_id, changed_datetime AS valid_from,
         CASE WHEN change_type = 'D' THEN 'deleted' WHEN status <> 0 THEN 'frozen' ELSE 'active' END AS state
  FROM member_changes
  QUALIFY row_number() OVER (PARTITION BY member_id, changed_datetime ORDER BY change_id DESC) = 1
), starts AS (
  SELECT * FROM instants QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY member_id ORDER BY valid_from)
)
SELECT member_id, state, valid_from, lead(valid_from) OVER in_order AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY member_id ORDER BY valid_from)
