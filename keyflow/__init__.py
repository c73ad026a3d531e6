"""keyflow: analytics over keyed event logs on Spark.

Message-log records (key, value, topic, partition, offset, timestamp, headers) are
read as batch or streaming DataFrames, decoded with fixed schemas, re-keyed,
counted, joined as of each event, and kept as latest-value tables that honour
deletes.  Every job is a plain DataFrame -> DataFrame function, so the same code
runs over landed Parquet files and over a live Kafka subscription.
"""

__version__ = "0.1.0"
