"""Named queries over the raw tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
raw tables stored under ``data_dir`` and returns its result without
collecting anything to the driver.
"""
