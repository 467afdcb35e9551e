"""Predefined analyses of a recorded event.

Every public function of a `queries` module takes a Spark session and the directory of a
`tagtide.sources.dataset.Dataset`, runs one operator or job over full tables and returns the
result. Job output is written to a new directory under `spark.checkpoint.dir`.

Each `.sql` file next to a module is the DuckDB SQL equivalent of the function with the same name.
"""
