"""End-to-end jobs: each reads the tables of a folder and returns a DataFrame.

Functions named after a result take ``(spark, tables_dir)`` and return that
result lazily; ``write_*`` functions run a job and persist its tables.
"""
