"""Run one job from the command line or ``spark-submit``.

    spark-submit --py-files panecraft.zip --conf spark.checkpoint.dir=hdfs:///panecraft \\
        panecraft/cli.py session_mean_points_feed hdfs:///data/tables hdfs:///out/session_means

(``panecraft.zip`` is the zipped package, shipped to the executors.) The job
reads the tables in the data folder and its result is written as Parquet to
the output folder, which must not exist yet. Feed jobs take ``--run-dir``: run
again with the same folder, they go on from where they were stopped.

With ``--live``, a streaming job runs until it is stopped. It reads a folder or a broker
(``-`` as the source, with options) and keeps its results below the output folder:

    panecraft/cli.py --live wall_clock_panes - hdfs:///panecraft/panes --trigger "1 second" \\
        --source-format kafka --source-option subscribe=sales --source-option kafka.bootstrap.servers=host:9092 \\
        --sink-format kafka --sink-option topic=profit --sink-option kafka.bootstrap.servers=host:9092
"""

from __future__ import annotations

import argparse

from panecraft.plans import cities, daily, event_time, feed_jobs, feeds, game, players, prices, sales
from panecraft.session import build_session
from panecraft.sources.sinks import Topic
from panecraft.sources.streams import Feed
from panecraft.streaming import corrections, directory, live, wall_clock

MODULES = (sales, cities, event_time, daily, game, players, prices, feeds, feed_jobs, live, corrections, wall_clock, directory)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def start_live(spark, args: argparse.Namespace) -> list:
    """Start the queries of a live job with the source and sink that the command line names."""
    feed = Feed(None if args.data_dir == "-" else args.data_dir, args.source_format, _options(args.source_option))
    topic = Topic(None, args.sink_format, _options(args.sink_option))
    return find_job(f"start_{args.job}")(spark, feed, args.output, trigger=args.trigger, topic=topic)


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. store_profit_tumbling")
    parser.add_argument("data_dir", help="folder holding the input tables, or a live job's source")
    parser.add_argument("output", help="folder for the result (Parquet), or for a live job's results and progress")
    parser.add_argument("--run-dir", help="folder for a feed job's progress")
    parser.add_argument("--live", action="store_true", help="run a streaming job, e.g. store_profit, until it is stopped")
    parser.add_argument("--trigger", help="how often a live job looks for messages, e.g. '10 seconds'")
    for end in ("source", "sink"):
        parser.add_argument(f"--{end}-format", default="parquet")
        parser.add_argument(f"--{end}-option", action="append", default=[], metavar="NAME=VALUE")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.live:
        spark = build_session(app_name=f"panecraft-{args.job}")
        start_live(spark, args)
        spark.streams.awaitAnyTermination()
        return
    extra = {"run_dir": args.run_dir} if args.run_dir else {}
    spark = build_session(app_name=f"panecraft-{args.job}")
    find_job(args.job)(spark, args.data_dir, **extra).write.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
