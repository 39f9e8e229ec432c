"""Publishing jobs. Each module's ``run`` reads its inputs and overwrites its Parquet datasets.

An input is a DataFrame or a path to Parquet files or CSV files with headers. Every dataset is fully
overwritten, so jobs are idempotent and safe to rerun after a failure.
"""
