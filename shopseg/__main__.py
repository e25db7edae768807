"""Run one job from the command line (for ``spark-submit`` or ``python -m``).

    python -m shopseg [JOB] --data DIR [--output DIR] [--show N]

With no job named, the default metrics job (``user_metrics_etl``) runs.
The scoring image runs ``new_client_scoring``.  ``--output`` names the folder
of the tables these jobs replace; it also holds the working files of any job
when ``spark.checkpoint.dir`` is not set.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shopseg.plans import etl, reports, scoring, training

DEFAULT_JOB = "user_metrics_etl"
#: Jobs that replace a named table in the output folder.
WITH_TABLE = {"user_metrics_etl", "new_client_scoring", "new_client_scoring_model_scaling"}

JOBS = {
    "user_metrics_etl": etl.user_metrics_etl,
    "user_metrics_export_write": etl.user_metrics_export_write,
    "rejected_event_quarantine": etl.quarantine_shop_events,
    "rfm_preparation": etl.rfm_preparation,
    "events_to_rfm": etl.events_to_rfm,
    "rfm_kmeans_sweep": training.rfm_kmeans_sweep,
    "events_to_segments": training.events_to_segments,
    "segment_model_training": training.segment_model_training,
    "segment_drift": training.segment_drift,
    "new_client_scoring": scoring.new_client_scoring,
    "new_client_scoring_model_scaling": scoring.new_client_scoring_model_scaling,
    "classified_clients_merge": scoring.classified_clients_merge,
    "segment_model_load_check": scoring.segment_model_load_check,
    "cluster_profile": reports.cluster_profile,
    "segment_size_report": reports.segment_size_report,
    "fixed_model_elbow_scores": reports.fixed_model_elbow_scores,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopseg", description="Run a customer-segmentation job.")
    parser.add_argument("job", nargs="?", default=DEFAULT_JOB, choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="folder for the job's table and working files, one that all executors reach")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shopseg-{args.job}").getOrCreate()
    if args.output and not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(f"{args.output}/_work")
    named = {"out": args.output} if args.output and args.job in WITH_TABLE else {}
    result = JOBS[args.job](spark, args.data, **named)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
