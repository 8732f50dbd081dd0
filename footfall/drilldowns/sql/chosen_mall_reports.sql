-- uses: dated_snapshot_rerun
SELECT * EXCLUDE run_date FROM dated_snapshot_rerun WHERE period_end IN ('2016-02-13', '2016-04-09')
