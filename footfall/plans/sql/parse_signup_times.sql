WITH texts AS (
  SELECT DISTINCT change_id, created_text, trim(created_text, ' ') AS t FROM member_changes
), split AS (
  SELECT *, CAST(CASE
    WHEN regexp_full_match(t, '[0-9]{8}') THEN [t[1:4], t[5:6], t[7:8]]
    WHEN regexp_full_match(t, '[0-9]{14}') THEN [t[1:4], t[5:6], t[7:8], t[9:10], t[11:12], t[13:14]]
    WHEN regexp_full_match(t, '[0-9]{4}([-/.][0-9]{1,2}){2}([ T][0-9]{1,2}(:[0-9]{1,2}){2})?')
      THEN regexp_extract_all(t, '[0-9]+')
  END AS INT[]) AS n
  FROM texts
), dated AS (
  SELECT *, CASE WHEN n[1] >= 1 AND (len(n) = 3 OR n[4] < 24 AND n[5] < 60 AND n[6] < 60)
                 THEN try(make_date(n[1], n[2], n[3])) END AS created_date
  FROM split
)
SELECT change_id, created_text, created_date + to_seconds(n[4] * 3600 + n[5] * 60 + n[6]) AS created_datetime,
       created_date
FROM dated
