"""Ready-made jobs over a folder of input tables.

Each job takes `(spark, data_dir)`, where `data_dir` holds `log_lines.parquet`
(the landing-line table), `ip_lines.parquet` (the IP-location file, one row per
line), `staged_windows.parquet` and `saved_bandwidth.parquet`, and returns a
DataFrame. Jobs with outputs write them under the session's shared checkpoint
folder and return what they read back.
"""
