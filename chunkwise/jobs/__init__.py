"""Ready-made jobs over a folder of ``<table>.parquet`` tables; each takes ``(spark, data_dir)``."""
