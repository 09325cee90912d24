"""Jobs: each function takes a session and the folder holding the chain's tables.

A job reads the tables, composes operators and returns the result as a DataFrame.
Jobs that maintain tables (bronze loads, the silver merge, publishing, model training)
write under the session's shared folder (``spark.checkpoint.dir``).
"""
