"""Jobs: read the stored tables by folder and compose operators.

Every job takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame
(or writes and returns a summary); parameters default to the documented
report settings, with ``as_of`` the reporting cut-off.
"""
