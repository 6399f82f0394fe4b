"""The command line runs a job with explicit paths and a report by name."""

import json
import os

from aerisk.__main__ import main


def test_publish_events(spark, data_dir, tmp_path, capsys):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    main(["build-features", "--root", root, "--out", f"{out}/features"])
    main(["build-manifest", "--features", f"{out}/features", "--out", f"{out}/manifest"])
    publish = ["publish-events", "--root", root, "--manifest", f"{out}/manifest", "--geocodes", f"{out}/geocodes"]
    main([*publish, "--out", f"{out}/topic"])
    records = spark.read.parquet(f"{out}/topic")
    assert records.count() > 0 and records.where("topic != 'environment_raw' or key is null").isEmpty()
    polls = spark.read.parquet(f"{root}/provider_payloads.parquet").selectExpr("max(poll)").first()[0]
    main([*publish, "--out", f"{out}/later", "--first-poll", str(polls)])
    assert 0 < spark.read.parquet(f"{out}/later").count() < records.count()
    capsys.readouterr()
    main([*publish, "--dry-run"])
    assert "event_id" in capsys.readouterr().out
