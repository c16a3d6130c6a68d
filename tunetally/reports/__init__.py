"""The store's reports.

Reports read their tables through :class:`tunetally.sources.store.Store`, so they accept Parquet, CSV exports with
headers or a database. The standard reports include duplicate rows and the others count them once; each docstring
states which applies. :mod:`tunetally.plans.sql_views` exposes standard reports as Spark SQL views, and
:mod:`tunetally.plans.publishing` writes them to storage.

The tests compare each exact (non-approximate) report with its DuckDB reference query in ``sql/``.
"""
