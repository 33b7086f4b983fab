"""Named end-to-end jobs: each reads a folder of input tables and returns a DataFrame.

Every public job function takes ``(spark, folder)``; jobs that publish files
also take an output location in their ``*_job`` form.  Module-level ``*_SQL``
constants state the same results as plain SQL over the input tables and are
used by the test-suite as an independent check.
"""
