"""Named queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The queries apply operators and jobs to the toxic-comment tables defined in ``inputs``. Queries
that write reports use a new directory under ``spark.checkpoint.dir``. To set the output
directory, call the job in ``labellens.plans`` or use the CLI.

The ``*_sql`` modules contain equivalent DuckDB SQL, used as the reference in tests.
"""
