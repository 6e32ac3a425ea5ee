"""Predefined queries over a directory of tables, using the default settings.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Those that
also write data take an `output` directory, which defaults to a new one in the shared workspace.
The `sql` directory holds reference SQL implementations of many of them; see `definitions`.
"""
