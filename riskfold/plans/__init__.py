"""Whole jobs over a folder of source tables.

Every public function here takes ``(spark, root)``, where ``root`` is a folder
holding the source tables as ``{name}.parquet``, and returns a DataFrame.
Reference SQL for a job, where the result can be stated in SQL, sits beside
it in ``plans/sql/{name}.sql`` and reads the same tables as views.
"""
