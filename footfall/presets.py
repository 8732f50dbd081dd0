"""Fixed dates that make the results of the predefined ``*_query`` functions reproducible.

Plans, jobs and models take their dates as arguments and never default to these.
"""

from footfall.periods import Period

REPORT_WEEK = Period.between("2016-02-06", "2016-02-13")

# Every report week since sales began.
ALL_WEEKS = Period.between("2015-01-03", "2016-03-05")

# A week after the last sale.
IDLE_WEEK = Period.between("2016-04-02", "2016-04-09")

# The eight-week prediction period for the member models, excluded from training.
HOLDOUT = Period.between("2016-01-09", "2016-03-05")
