"""End-to-end jobs. Each takes ``(spark, base_dir)``, reads the tables it names from
``base_dir`` and returns its result as a DataFrame."""
