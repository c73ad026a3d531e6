"""End-to-end jobs over a folder of tables, one function per job.

Each job takes a session and the folder holding the record logs
(``task_log.parquet``, ``shift_log.parquet`` ...) and returns a DataFrame.
"""
