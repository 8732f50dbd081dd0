-- uses: unfrozen_grants
SELECT sales_id, point AS point_issue FROM unfrozen_grants
WHERE sales_id IS NOT NULL AND created_datetime >= '2016-02-06' AND created_datetime < '2016-02-13'
