"""Jobs over a folder of tables. Each job takes (spark, tables_dir) and returns a DataFrame.

The folder holds one Parquet table per name (see :mod:`seriesflow.sources.tables`).
Jobs whose name describes a result (for example ``missing_station_days``) only read;
the run jobs in :mod:`seriesflow.plans.runs` write to a table store.
"""
