"""Command line: run the batch jobs, the scoring stream, the refresh cycle or any report.

    python -m aerisk build-features --root DATA --out FEATURES
    python -m aerisk build-baseline --root DATA --out BASELINE
    python -m aerisk build-manifest --features FEATURES --out MANIFEST
    python -m aerisk publish-events --root DATA --manifest MANIFEST --geocodes GEOCODES (--bootstrap SERVERS | --out DIR | --dry-run)
    python -m aerisk score-stream --records RECORDS_DIR --cohort FEATURES_groups --out SCORES --checkpoint CHK
    python -m aerisk refresh-cycle --root DATA --base BASE [--cycle-id ID]

The refresh cycle reads BASE/lake/patient_features (build-features) and BASE/lake/risk_scores (score-stream) and
keeps its tables under BASE/warehouse.
    python -m aerisk report high_risk_towns --root DATA [--base BASE] [--now TIME] [--rows 20]
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging

from aerisk.session import build_session


def _reports() -> dict:
    from aerisk.plans import alerts, cycle, features, locations, patients, producer, reports, scoring

    out = {}
    for module in (features, scoring, locations, reports, patients, alerts, producer, cycle):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerisk", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("build-features")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--csv", action="store_true", help="DATA holds CSV exports as DATA/*/*/csv/<table>.csv")
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="reference date (default: the latest encounter)")
    p.add_argument("--lookback-days", type=int, default=90, help="how far back visits and prescriptions count")
    p = sub.add_parser("build-baseline")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--csv", action="store_true", help="DATA holds CSV exports as DATA/*/*/csv/<table>.csv")
    p.add_argument("--multi-line", action="store_true", help="values of the exports hold line breaks")
    p = sub.add_parser("build-manifest")
    p.add_argument("--features", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("publish-events")
    p.add_argument("--root", required=True, help="folder with the landed provider and geocoder responses")
    p.add_argument("--manifest", required=True, help="location manifest (build-manifest)")
    p.add_argument("--geocodes", required=True, help="folder of the kept geocodes, extended by new locations")
    p.add_argument("--geocode-cache", default=None, help="JSON cache from which new kept geocodes start")
    p.add_argument("--min-patients", type=int, default=1, help="fewest patients of a location")
    p.add_argument("--first-poll", type=int, default=None, help="leave out responses to earlier polls")
    p.add_argument("--topic", default="environment_raw")
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--bootstrap", help="Kafka bootstrap servers")
    target.add_argument("--out", help="folder for broker-shaped records, instead of a broker")
    target.add_argument("--dry-run", action="store_true", help="show some records and publish none")
    p = sub.add_parser("score-stream")
    p.add_argument("--records", help="folder of landed broker records")
    p.add_argument("--records-glob", default=None, help="file-name pattern of the record files in that folder")
    p.add_argument("--bootstrap", help="Kafka bootstrap servers (instead of --records)")
    p.add_argument("--max-offsets-per-trigger", type=int, default=None)
    p.add_argument("--cohort", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--available-now", action="store_true", help="drain the backlog and stop")
    p = sub.add_parser("refresh-cycle")
    p.add_argument("--root", required=True)
    p.add_argument("--base", required=True, help="folder holding the warehouse tables")
    p.add_argument("--cycle-id", default=None)
    p.add_argument("--now", type=dt.datetime.fromisoformat, default=None, help="UTC time to alert at (default: the current time)")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--root", required=True)
    p.add_argument("--base", default=None, help="folder of the warehouse tables, to report on them instead of the raw records")
    p.add_argument("--now", type=dt.datetime.fromisoformat, default=None, help="UTC time of the report (default: the current time)")
    p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)

    spark = build_session("aerisk", master=args.master)
    now = getattr(args, "now", None) or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if args.command == "build-features":
        from aerisk.plans.context import Tables
        from aerisk.plans.exports import ExportTables
        from aerisk.plans.features import run_feature_build

        print(json.dumps(run_feature_build((ExportTables if args.csv else Tables)(spark, args.root, as_of=args.as_of, days=args.lookback_days), args.out).summary))
    elif args.command == "build-baseline":
        from aerisk.plans.exports import ExportTables
        from aerisk.plans.features import patient_baseline_frame, run_baseline_build

        source = ExportTables(spark, args.root, multi_line=args.multi_line) if args.csv else args.root
        print(run_baseline_build(patient_baseline_frame(spark, source), args.out), "baseline rows")
    elif args.command == "build-manifest":
        from aerisk.operators.locations import location_manifest
        from aerisk.sources.manifest import write_manifest

        manifest = location_manifest(spark.read.parquet(args.features))
        write_manifest(manifest, args.out)
        print(spark.read.option("header", True).csv(args.out).count(), "locations")
    elif args.command == "publish-events":
        from aerisk.plans.context import Tables
        from aerisk.plans.producer import publish_responses
        from aerisk.sources.geocodes import geocode_table, read_geocodes
        from aerisk.sources.manifest import read_manifest

        geocodes = geocode_table(spark, args.geocodes)
        if not geocodes.versions():
            geocodes.merge(read_geocodes(spark, args.geocode_cache), "cache")
        records = publish_responses(
            Tables(spark, args.root), read_manifest(spark, args.manifest, args.min_patients), geocodes, args.first_poll, topic=args.topic,
            kafka_options={"kafka.bootstrap.servers": args.bootstrap} if args.bootstrap else None, path=args.out, dry_run=args.dry_run)
        if args.dry_run:
            records.selectExpr("cast(key as string) as key", "cast(value as string) as value").show(truncate=False)
    elif args.command == "score-stream":
        from aerisk.plans.scoring import load_cohort
        from aerisk.sources.sinks import large_dated_writes
        from aerisk.streaming.score_stream import read_event_stream, stream_scores, write_score_stream

        cohort = load_cohort(spark, args.cohort)
        rows = cohort.count()
        kafka = {"kafka.bootstrap.servers": args.bootstrap} if args.bootstrap else None
        records = read_event_stream(spark, kafka_options=kafka, path=args.records, starting_offsets="earliest",
                                    max_offsets_per_trigger=args.max_offsets_per_trigger, file_glob=args.records_glob)
        scores = stream_scores(records, cohort, rows, max_events_per_batch=args.max_offsets_per_trigger if kafka else None)
        with large_dated_writes(spark):
            write_score_stream(scores, args.out, args.checkpoint, available_now=args.available_now).awaitTermination()
    elif args.command == "refresh-cycle":
        from aerisk.plans import cycle
        from aerisk.plans.scoring import Warehouse

        wh = Warehouse(spark, args.root, "cycle", base=args.base)
        cycle.seed_alert_log(spark, wh.wh_alerts, wh.tables.raw("alert_log"))
        result = cycle.refresh_cycle_run(wh, now, cycle_id=args.cycle_id)
        print(json.dumps({"cycle_id": result.cycle_id, "new_alerts": result.new_alerts.count(),
                          "row_counts": result.row_counts}))
        for message in result.digest:
            print(message["subject"])
            print(message["body"])
    elif args.command == "report":
        from aerisk.plans.context import Tables
        from aerisk.plans.scoring import Warehouse
        from aerisk.plans.stored import StoredTables

        source = Tables(spark, args.root, now=now)
        if args.base:
            source = StoredTables(Warehouse(spark, source, "report", base=args.base), now)
        _reports()[args.name](spark, source).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
