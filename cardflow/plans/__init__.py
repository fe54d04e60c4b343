"""Ready-made jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables as
``<name>.parquet`` and returns the job's result as a DataFrame.  Jobs that
write (sinks, loads, streams) write under a fresh folder in the session's
checkpoint directory and return what they wrote, read back.
"""
