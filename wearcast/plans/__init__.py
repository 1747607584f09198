"""End-to-end jobs over the fleet tables.

Every public function named after a job takes ``(spark, root, ...)``, where
``root`` is the folder holding the tables, and returns a lazy DataFrame.
The DataFrame-level building blocks beside them take and return DataFrames.
"""
