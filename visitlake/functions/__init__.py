"""Column expressions shared by the visit-report jobs.

Everything here builds a :class:`pyspark.sql.Column` from built-in Spark SQL
functions, so the expressions stay inside whole-stage code generation and
never call back into Python.
"""
