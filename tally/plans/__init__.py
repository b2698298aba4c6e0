"""End-to-end plans over a folder of landing tables.

Each public function takes ``(spark, tables_dir, ...)``, reads the Parquet
landing tables it needs from ``tables_dir`` and returns a DataFrame. The
parameters keep the defaults of the original batch jobs.
"""
