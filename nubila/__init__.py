"""nubila: weather-station readings and webcam frames on Apache Spark.

The package turns raw broker messages, fetched station pages and bulk
NDJSON archives into typed tables, keeps keyed observations and daily
summaries current, scores readings with a linear regression, classifies
webcam frames and derives cloudy-weather alerts and camera-restart
requests, in batch and as Structured Streaming jobs.

Layout:

* ``nubila.functions``  column expressions (strict JSON typing, times, numbers)
* ``nubila.sources``    tables, file-backed topics, archives, station pages
* ``nubila.operators``  DataFrame -> DataFrame building blocks
* ``nubila.plans``      one ``(spark, base_dir)`` job per named query
* ``nubila.streaming``  resumable ``foreachBatch`` streaming jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
