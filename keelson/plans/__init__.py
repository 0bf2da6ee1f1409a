"""Named jobs over a folder of tables.

Each public function here takes ``(spark, tables_dir)`` where ``tables_dir``
holds ``<table>.parquet`` files, reads what it needs under declared
schemas and returns the job's result DataFrame.
"""
