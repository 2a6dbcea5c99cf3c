"""Trip jobs composed from the generic operators.

Each module has DataFrame-level builders (inputs in, result out) and job
functions taking ``(spark, root)``, where ``root`` is the folder holding the
source tables as ``<name>.parquet``.
"""
