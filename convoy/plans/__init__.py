"""The jobs.  Each public job takes ``(spark, data_dir, **parameters)``,
reads the tables it needs from ``data_dir`` and returns a lazy DataFrame."""
