"""The ingest job for spark-submit: text log in, request table and report out.

    spark-submit --py-files loglens.zip loglens/plans/text_log_job.py TEXT TABLE REPORT

All three are locations that the cluster's file systems understand. The job ends
with an error if the log is missing or empty, or if a write fails.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loglens.plans.ingest import text_log_to_report


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Store a plain-text access log as a request table and save its report.")
    parser.add_argument("text", help="the log: a text file or a folder of them")
    parser.add_argument("table", help="where the request table goes; earlier contents are replaced")
    parser.add_argument("report", help="where the report table goes; earlier contents are replaced")
    where = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("text-log-to-report").getOrCreate()
    text_log_to_report(spark, where.text, where.table, where.report)


if __name__ == "__main__":
    main()
