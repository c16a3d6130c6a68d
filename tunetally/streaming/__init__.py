"""Streaming jobs that incrementally update tables as files arrive in ``source/TABLE.parquet`` or ``source/TABLE.csv``.

Each job stores its table and checkpoint in ``output``. By default, it processes all available files, stops and
returns the table; rerunning with the same ``output`` resumes from the checkpoint. Pass a :class:`Pace` with
an interval to keep it running instead.

Invoices can arrive months late and duplicates arbitrarily far apart, so no data is dropped by a watermark. Results
do not depend on arrival order, batch sizes or restarts. State is stored on disk in RocksDB.
"""
