"""tripkit: batch and streaming ELT for taxi-trip tables on Apache Spark.

Every job is a plain function over DataFrames. Sources read Parquet, CSV or
CSV text; transforms conform, deduplicate and enrich; sinks replace, append,
merge or window-replace stored tables; plans compose them into the star
schema, the daily report and the loading jobs; streaming keeps the same
results current as files arrive.
"""

__version__ = "0.1.0"
