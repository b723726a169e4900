"""Command line: list the jobs, or run one over a table folder.

    python -m threadlens list
    python -m threadlens run good_questions /data/forum --out /data/results/good_questions
    python -m threadlens run linked_hosts /data/forum --show 20
    python -m threadlens run user_score_in_range /data/forum --set start=01-03-2010 --set end=31-03-2010
    python -m threadlens stream good_questions --questions /in/q --answers /in/a \
        --log /state/good/log --checkpoint /state/good/checkpoint

With ``spark-submit`` the master and resources come from the submit command;
``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from threadlens.plans import jobs


def available_jobs() -> dict[str, object]:
    """Public functions of ``threadlens.plans.jobs`` taking ``(spark, folder, ...)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def job_parameters(job, given: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as keyword arguments, of the type of the job's default values."""
    known = {
        name: p.default
        for name, p in list(inspect.signature(job).parameters.items())[2:]
        if p.default is None or isinstance(p.default, (str, int, float))
    }
    found = {}
    for text in given:
        name, is_set, value = text.partition("=")
        if name not in known or not is_set:
            raise ValueError(f"{text!r} sets no parameter; known: {', '.join(known) or 'none'}")
        found[name] = value if known[name] is None else type(known[name])(value)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="threadlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet (replaced)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", dest="parameters",
        help="a parameter of the job, e.g. start=01-01-2010; may be repeated",
    )
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    stream = sub.add_parser("stream", help="keep one analysis up to date as files arrive")
    stream.add_argument("job")
    stream.add_argument("--questions", help="watched folder of question files")
    stream.add_argument("--answers", help="watched folder of answer files")
    stream.add_argument("--log", required=True, help="change log of the counters")
    stream.add_argument("--checkpoint", required=True, help="the job's own checkpoint folder")
    stream.add_argument("--format", default="parquet", help="file format arriving (parquet, json, csv)")
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.add_argument("--state-partitions", type=int, help="state partitions of a new checkpoint")
    stream.add_argument("--master", help="Spark master for local runs")
    args = parser.parse_args(argv)

    if args.command == "stream":
        return _stream(args)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in found:
        print(f"unknown job {args.job!r}; see 'python -m threadlens list'", file=sys.stderr)
        return 2

    try:
        parameters = job_parameters(found[args.job], args.parameters)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2

    from threadlens.session import build_session

    spark = build_session(args.master, app_name=f"threadlens-{args.job}")
    result = found[args.job](spark, args.folder, **parameters)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _stream(args) -> int:
    from threadlens.session import build_session
    from threadlens.streaming import jobs as streaming

    if args.job not in streaming.STREAMING_JOBS:
        known = ", ".join(sorted(streaming.STREAMING_JOBS))
        print(f"unknown streaming job {args.job!r}; known: {known}", file=sys.stderr)
        return 2
    spark = build_session(args.master, app_name=f"threadlens-stream-{args.job}")
    inputs = {k: v for k, v in (("questions", args.questions), ("answers", args.answers)) if v}
    query = streaming.start(
        spark, args.job, inputs, args.log, args.checkpoint, once=args.once, fmt=args.format,
        state_partitions=args.state_partitions,
    )
    streaming.run_until_idle(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
