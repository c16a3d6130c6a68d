"""Jobs that read, transform and write data.

Each job takes an ``output`` folder, overwrites the output of any previous run and returns the data it wrote. If
``output`` is omitted, it writes to a new folder under ``spark.checkpoint.dir``.
"""
