"""Row-level parsing and validation of the feed format, using only Spark built-in functions.

The rules are nested inside array lambdas, so most functions take and return SQL expressions.
Types and delimiters are read from columns rather than hard-coded, so a single scan can process
files with any mix of schemas and dialects.
"""
