"""Jobs: each reads the landed tables of a folder and returns (or writes) a result.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one
``<table>.parquet`` per landed table.
"""
