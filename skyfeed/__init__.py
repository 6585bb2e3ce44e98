"""skyfeed: aircraft position feed analytics on Apache Spark.

The package turns landed feed snapshots into position reports, publishes and
consumes them as keyed topic messages, keeps the latest state of every
aircraft, counts reports per aircraft model in short intervals and answers the
dashboard, lookup and operations questions asked of that data.  Every job is a
DataFrame plan, shared by batch tables and Structured Streaming.

Layout:

* ``skyfeed.functions`` - Column expressions (tokenising, parsing, time, geo).
* ``skyfeed.sources``   - table schemas, readers and writers (Parquet, Kafka).
* ``skyfeed.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``skyfeed.plans``     - named queries of ``(spark, tables_dir)``.
* ``skyfeed.streaming`` - Structured Streaming jobs and their sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
