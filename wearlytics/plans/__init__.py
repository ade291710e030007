"""Named end-to-end jobs over a snapshot folder of the upload store.

Every job takes ``(spark, root)`` - ``root`` holds the input tables as
``<name>.parquet`` - plus keyword parameters, and returns a DataFrame.
"""
