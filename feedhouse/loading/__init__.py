"""The load pipeline: validate files, sequence them, merge by key, write and record the outcomes.

Each step processes all files of a run as one batch. The number of Spark jobs scales with the
number of tables, never with the number of files.
"""
