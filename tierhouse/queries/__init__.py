"""Entry points for every job and report, each a function of ``(spark, data_dir)``.

``data_dir`` holds the six Parquet tables described in :mod:`tierhouse.queries.inputs`. For the
reports in ``inspection``, ``audits``, ``commerce`` and ``behaviour`` it may also be a warehouse.
It is never modified. A query that writes tables uses its own temporary warehouse, and its
result stays readable for the lifetime of the Spark session.
"""
