"""The live service: the readings and frames streams side by side.

    spark-submit --packages <Spark's Kafka connector> --py-files nubila.zip \\
        nubila/streaming/service.py --brokers kafka:9092 --root hdfs:///weather --regression hdfs:///models/ridge

reads both topics from Kafka, keeps the tables below ``--root`` and publishes a
restart request for every frame and an alert for every cloudy streak.  Checkpoints lie below
the root as well, so a restarted service goes on where it stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nubila.operators import frames, regression
from nubila.operators.ingest import FRAMES_TOPIC, READINGS_TOPIC, RESTART_TOPIC
from nubila.sources.topics import kafka_topic, write_kafka
from nubila.streaming.frames import FrameTables, start_frame_stream
from nubila.streaming.readings import ReadingTables, start_reading_stream

POLL_SECONDS = 2


def run_service(
    reading_source: DataFrame,
    frame_source: DataFrame,
    readings: ReadingTables,
    frame_tables: FrameTables,
    checkpoints: str,
    model: regression.LinearModel,
    frame_model=None,
    publish: Callable[[DataFrame], None] | None = None,
    trigger: dict | None = None,
    stations: DataFrame | None = None,
    publish_alerts: Callable[[DataFrame], None] | None = None,
    others: Sequence[Callable[[], StreamingQuery]] = (),
) -> None:
    """Run both streams until they end; if one fails, stop the other and raise its error.

    ``publish`` gets each batch's restart requests as ``key, value`` rows, ``publish_alerts``
    its new cloudy-streak alerts.  ``others`` start further streams to run beside the two.
    Without a ``trigger`` each stream runs at its own interval, without end.
    """
    queries = [start_reading_stream(reading_source, readings, f"{checkpoints}/readings", model, trigger)]
    try:
        queries.append(
            start_frame_stream(
                frame_source, frame_tables, f"{checkpoints}/frames", frame_model, trigger, publish, stations, publish_alerts
            )
        )
        queries += [start() for start in others]
        while not all([query.awaitTermination(POLL_SECONDS) for query in queries]):  # raises a failed stream's error
            pass
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--brokers", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--root", required=True, help="shared folder for tables and checkpoints")
    parser.add_argument("--regression", required=True, help="saved regression pipeline")
    parser.add_argument("--classifier", help="ONNX file of the frame classifier (default: mean brightness)")
    parser.add_argument("--readings", default=READINGS_TOPIC, help="topic of reading messages")
    parser.add_argument("--frames", default=FRAMES_TOPIC, help="topic of frame messages")
    parser.add_argument("--control", default=RESTART_TOPIC, help="topic for restart requests")
    parser.add_argument("--alerts", default="weather_alerts", help="topic for cloudy-streak alerts")
    parser.add_argument("--stations", help="Parquet table of stations and their cameras, to name them in alerts")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("nubila-service").getOrCreate()
    run_service(
        kafka_topic(spark, args.brokers, args.readings),
        kafka_topic(spark, args.brokers, args.frames),
        ReadingTables(f"{args.root}/readings"),
        FrameTables(f"{args.root}/frames"),
        f"{args.root}/checkpoints",
        regression.model_from_pipeline(PipelineModel.load(args.regression)),
        frames.OnnxModel(args.classifier) if args.classifier else None,
        publish=lambda requests: write_kafka(requests, args.brokers, args.control),
        stations=spark.read.parquet(args.stations) if args.stations else None,
        publish_alerts=lambda alerts: write_kafka(
            alerts.select(F.col("Camera").alias("key"), F.col("message").alias("value")), args.brokers, args.alerts
        ),
    )


if __name__ == "__main__":
    main()
