"""Command line: run the cleaning job, the result suites, the workbook ingest or a SQL query.

    python -m sightline clean   --source DIR --out DIR
    python -m sightline suite   --source DIR --out DIR
    python -m sightline charts  --source DIR --out DIR
    python -m sightline release --source DIR --out DIR
    python -m sightline ingest  --forest DIR --grassland DIR --out DIR
    python -m sightline sql     --source DIR --query "SELECT ... FROM bird_observations"

``--source`` is a folder holding forest_sightings, grassland_sightings and
park_units as Parquet. Use ``--master`` for a local run; under spark-submit the
cluster's session settings are used.
"""

from __future__ import annotations

import argparse

from sightline.plans import pipeline
from sightline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sightline")
    parser.add_argument("command", choices=["clean", "suite", "charts", "release", "ingest", "sql"])
    parser.add_argument("--source")
    parser.add_argument("--out")
    parser.add_argument("--forest")
    parser.add_argument("--grassland")
    parser.add_argument("--query")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "clean":
        pipeline.run_cleaning_job(spark, args.source, args.out).groupBy("Location_Type").count().show()
    elif args.command == "suite":
        pipeline.eda_query_suite(spark, args.source, args.out).show(truncate=False)
    elif args.command == "charts":
        pipeline.chart_dataset_export(spark, args.source, args.out).show(truncate=False)
    elif args.command == "release":
        pipeline.publish_survey_release(spark, args.source, args.out).show(40, truncate=False)
    elif args.command == "ingest":
        pipeline.ingest_survey_workbooks(spark, args.forest, args.grassland, args.out).groupBy(
            "Location_Type"
        ).count().show()
    else:
        pipeline.sql_over_observations(spark, args.source, args.query).show(truncate=False)


if __name__ == "__main__":
    main()
