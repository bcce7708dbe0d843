"""Run one job from the command line.

    python -m moodlens naive_bayes.predict_polarity /data/polarity --out /data/out/predictions
    python -m moodlens messages.label_shares_by_key /data/polarity --show 20
    python -m moodlens naive_bayes.train_polarity_model_job /data/polarity --store /data/models
    python -m moodlens naive_bayes.predict_polarity /data/polarity --store /data/models --model polarity-nb:1

The job is a function ``job(spark, root)`` of a module in ``moodlens.plans``.
With ``--out`` the result is written as Parquet to a path that must not exist
yet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from moodlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m moodlens", description="Run one moodlens job.")
    p.add_argument("job", help="module.function under moodlens.plans, e.g. naive_bayes.predict_polarity")
    p.add_argument("root", help="folder holding the input tables as <name>.parquet")
    p.add_argument("--out", help="write the result as Parquet to this new path")
    p.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    p.add_argument("--store", help="folder of trained model versions, for jobs that take one")
    p.add_argument("--model", help="NAME:VERSION of the model to score with, for jobs that take one")
    p.add_argument("--folder", help="folder with a stream job's progress and output, to go on from there")
    p.add_argument("--master", default=None, help="Spark master (default: the session's own)")
    args = p.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    fn = getattr(importlib.import_module(f"moodlens.plans.{module}"), name)
    spark = build_session(args.master) if args.master else build_session()
    given = {k: v for k, v in (("store", args.store), ("folder", args.folder)) if v}
    if args.model:
        model, _, version = args.model.rpartition(":")
        given["model"] = (model, int(version))
    df = fn(spark, args.root, **given)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
