"""Complete jobs.

Functions named after a result take ``(spark, root)``, where ``root`` is the folder holding the
stored tables (``graph_edges.parquet``, ``adjacency_lists.parquet``, ...), and return a DataFrame.
Functions ending in ``_job`` are entry points over text files and output locations.  The
``*_SQL`` constants state the same results in plain SQL over the tables and are used as
independent checks.
"""
