"""Structured Streaming jobs that keep stored tables up to date.

Sales and changes can arrive months late and must still be processed, so no job sets a watermark. State that is one
small value per key lives in Spark's state store. State that grows with sales volume lives in a table partitioned by
month, from which each micro-batch reads only the affected partitions.

Each ``follow_*`` function returns its running query. The ``*_query`` convenience functions run a job over all
available data in a scratch folder and return its output table.
"""
