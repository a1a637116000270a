"""Built-in queries over a directory of tables. Each takes `(spark, data_dir)`.

Queries that write also accept an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a companion `_sql` module with the equivalent DuckDB SQL.
"""
