"""Run one job or query from the command line.

    python -m clickflow.cli job_click_pv --base-dir /data/wh
    python -m clickflow.cli job_click_pv --base-dir /data/wh --brokers b:9092 --group-id pv \\
        --job-dir hdfs:///jobs/pv --every "5 seconds"
    python -m clickflow.cli event_time_counts --base-dir /data/wh --out /data/out/counts

Jobs drain their topics (or keep consuming with ``--every``) and deliver to
their stores under ``--job-dir``, where a job started again goes on; queries write their result as
Parquet to ``--out`` or print a sample.
"""

from __future__ import annotations

import argparse
import inspect

from clickflow.plans import jobs, records, reports, streams, windows
from clickflow.session import builder
from clickflow.streaming.runner import Trigger

MODULES = (jobs, records, reports, streams, windows)


def _catalog() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None, spark=None) -> None:
    """Parse ``argv`` and run; ``spark`` reuses an existing session as is."""
    catalog = _catalog()
    parser = argparse.ArgumentParser(prog="clickflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", choices=sorted(catalog))
    parser.add_argument("--base-dir", required=True, help="folder holding the topic and store tables")
    parser.add_argument("--brokers", help="broker list; consume the topic live instead of its backlog")
    parser.add_argument("--group-id", help="consumer identity prefix")
    parser.add_argument("--job-dir", help="the job's checkpoint, stores and rejects; needed with --brokers")
    parser.add_argument("--starting-offsets", help="where the first start on a job folder begins: earliest or latest")
    parser.add_argument("--max-offsets-per-trigger", type=int, help="messages of a broker in one micro-batch at most")
    parser.add_argument("--max-files-per-trigger", type=int, help="backlog files in one micro-batch at most")
    parser.add_argument("--topics", nargs=2, metavar=("ACTIONS", "EXPERIMENTS"), help="topic names, when the job reads both")
    parser.add_argument("--topic", help="topic name, when the job reads one topic")
    parser.add_argument("--every", help="run continuously with this trigger interval, e.g. '5 seconds'")
    parser.add_argument("--out", help="write a query's result as Parquet here")
    args = parser.parse_args(argv)

    spark = spark or builder(f"clickflow-{args.name}").getOrCreate()
    fn = catalog[args.name]
    accepted = inspect.signature(fn).parameters
    source = ("brokers", "group_id", "starting_offsets", "max_offsets_per_trigger", "max_files_per_trigger")
    kwargs = {}
    for key in ("job_dir", "topic", "topics", *source):
        value = getattr(args, key)
        if value is None:
            continue
        if key not in accepted and not (key in source and "source" in accepted):
            parser.error(f"{args.name} takes no --{key.replace('_', '-')}")
        kwargs[key] = value
    if args.every and "trigger" in accepted:
        kwargs["trigger"] = Trigger.every(args.every)
    result = fn(spark, args.base_dir, **kwargs)
    if args.every:
        spark.streams.awaitAnyTermination()
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
