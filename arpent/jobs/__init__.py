"""Built-in jobs that run on a territory's input tables (see ``arpent.jobs.tables``).

A job is a function that takes a SparkSession and the input folder. It writes its output tables (see
``arpent.jobs.outputs``) and returns a flat summary report. Jobs that can be expressed in plain SQL also
define an equivalent DuckDB query as ``<JOB NAME>_SQL``; the tests compare the two results.
"""
