SELECT period_end - 7 AS period_start, period_end
FROM (SELECT DATE '2015-01-10' + CAST(7 * range AS INT) AS period_end FROM range(61))
