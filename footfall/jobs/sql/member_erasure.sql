-- uses: last_changes
WITH named AS (
  SELECT 'members' AS table_name, member_id FROM members
  UNION ALL SELECT 'member_changes', member_id FROM member_changes
  UNION ALL SELECT 'shop_sales', member_id FROM shop_sales
  UNION ALL SELECT 'point_issues', member_id FROM point_issues
  UNION ALL SELECT 'coupons', member_id FROM coupons
), judged AS (
  SELECT table_name, member_id, coalesce(change_type = 'D', false) AS erased
  FROM named LEFT JOIN last_changes USING (member_id)
)
SELECT table_name, count(*) FILTER (NOT (erased AND drops_rows) AND erased IS NOT NULL) AS n_rows,
       count(DISTINCT member_id) FILTER (NOT erased) AS n_members,
       count(*) FILTER (NOT erased AND member_id IS NULL OR erased AND NOT drops_rows) AS n_anonymous,
       count(*) FILTER (erased AND drops_rows) AS n_removed, count(*) FILTER (erased AND NOT drops_rows) AS n_anonymised
FROM (VALUES ('members', true), ('member_changes', true), ('shop_sales', false), ('point_issues', false),
             ('coupons', false)) AS tables (table_name, drops_rows)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
