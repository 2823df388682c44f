"""End-to-end jobs and reports.

Most take ``(spark, data_dir)``, where ``data_dir`` holds the tables defined in
:mod:`tonewire.sources.tables`, and return a DataFrame. Jobs that write data also take
``output``; if it is omitted, they write to a temporary directory that lasts until Spark exits.
"""
