"""quarry: text and numeric data jobs expressed as Spark DataFrame plans.

The package groups reusable column expressions (``functions``), table and
file readers/writers (``sources``), DataFrame-to-DataFrame operators
(``operators``), Structured Streaming jobs (``streaming``) and the named,
end-to-end jobs that read a folder of tables (``plans``).
"""

__version__ = "0.1.0"
