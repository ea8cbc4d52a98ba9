"""Jobs: each reads a folder of Parquet tables, composes operators and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` and reads whole tables. Jobs that write
datasets or quarantine tables put them under the shared folder named by
``spark.checkpoint.dir`` unless an output folder is given.
"""
