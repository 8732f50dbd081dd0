"""Batch jobs that write data: publishing, extracts, loads, merges and backfills.

Each job writes to a caller-supplied ``Store`` or ``Archive`` and is safe to interrupt or rerun at any time.
The ``*_query`` convenience functions run a job in a scratch folder and return its stored output.
"""
