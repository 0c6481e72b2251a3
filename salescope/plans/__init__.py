"""Named jobs over a folder of input tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result.  Jobs that write
outputs put them under ``session.output_dir``.  Beside some jobs lies a
``.sql`` file that states the same result in plain SQL, for checking.
"""
