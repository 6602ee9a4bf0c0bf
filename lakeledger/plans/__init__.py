"""Jobs of the lending warehouse.  Each ``run_*(spark, tables_dir)`` runs one job over a folder of
tables and returns its result; the ``*_SQL`` constants state the same results in plain SQL."""
