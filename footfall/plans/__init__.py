"""Reports and analyses: functions from the programme's tables to a DataFrame.

A function named ``*_query`` is the ready-made form of a plan. It takes a session and a folder of Parquet
tables, and uses the dates in ``footfall.presets``. The ``sql`` folder states the same results in plain SQL.
"""
