"""PySpark sales analytics for a digital music store.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` specifies the location of the
store's tables; see :class:`tunetally.sources.store.Store`.
"""
