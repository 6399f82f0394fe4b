"""The kept table of current scores: merging in steps equals a full run, whatever comes late or twice."""

import datetime as dt
import os

from aerisk import schemas
from aerisk.operators.current import current_score_table, current_scores, score_changes
from aerisk.streaming.loader import merge_new_files

T0 = dt.datetime(2026, 3, 30, 12)


def scores(spark, *rows):
    """Score rows of (patient, hour of the event, hour of the record, score); all made up for the test."""
    filled = [{"patient_id": p, "event_time": None if h is None else T0 + dt.timedelta(hours=h), "kafka_timestamp": T0 + dt.timedelta(hours=k),
               "event_id": f"{p}-{h}", "final_risk_score": float(s), "final_risk_level": "high" if s > 20 else "low"} for p, h, k, s in rows]
    names = schemas.SCORES.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], schemas.SCORES)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_merges_in_steps_equal_a_full_run(spark, tmp_path):
    table = current_score_table(spark, str(tmp_path / "current"))
    assert table.read().count() == 0
    steps = [
        scores(spark, ("a", 1, 1, 5), ("a", 2, 2, 25), ("b", 1, 1, 7), (None, 3, 3, 9), ("e", None, 1, 3)),
        scores(spark, ("a", 0, 9, 30), ("c", 1, 9, 4)),  # a late event for a
        scores(spark, ("b", 1, 10, 7), ("c", 1, 9, 4), ("e", 0, 0, 2)),  # b's record again but later, c's the same
        scores(spark).limit(0),
    ]
    for number, step in enumerate(steps):
        table.merge(step, f"step {number}")
    want = {("step 0", "a", 25.0, None), ("step 0", "b", 7.0, None), ("step 0", None, 9.0, None), ("step 0", "e", 3.0, None),
            ("step 1", "c", 4.0, None), ("step 2", "b", 7.0, 7.0), ("step 2", "e", 2.0, 3.0)}
    assert {(r.merge, r.patient_id, r.final_risk_score, r.old_score) for r in score_changes(table).collect()} == want
    whole = steps[0].union(steps[1]).union(steps[2])
    assert rows(table.read()) == rows(current_scores(whole))

    before = rows(table.read())
    table.merge(scores(spark, ("a", 50, 50, 1)), "step 1")  # a merge of that id has been made
    assert rows(table.read()) == before and table.merge_ids() == [f"step {n}" for n in range(4)]


def test_a_merge_reads_only_the_buckets_of_its_rows(spark, tmp_path):
    table = current_score_table(spark, str(tmp_path / "current"), patients=3_500_000)
    table.merge(scores(spark, *((f"p{i}", 1, 1, i) for i in range(200))), "first")
    old = set(table.read().inputFiles())
    table.merge(scores(spark, ("p7", 2, 2, 999)), "second")
    new = set(table.read().inputFiles())
    assert len(old - new) == len(new - old) == 1 and len(old) == table.buckets == 8
    assert len(table.superseded()) == 1
    assert table.read().count() == 200 and table.read().where("final_risk_score = 999").count() == 1


def test_a_broken_merge_leaves_the_table(spark, tmp_path):
    table = current_score_table(spark, str(tmp_path / "current"))
    table.merge(scores(spark, ("a", 1, 1, 5)), "first")
    table._commit, commit = lambda *_: 1 / 0, table._commit
    try:
        table.merge(scores(spark, ("a", 2, 2, 6)), "second")
    except ZeroDivisionError:
        table._commit = commit
    assert [r.final_risk_score for r in table.read().collect()] == [5.0]
    table.merge(scores(spark, ("a", 2, 2, 6)), "second")
    assert [r.final_risk_score for r in table.read().collect()] == [6.0]


def test_each_file_is_merged_once(spark, tmp_path):
    source, table = str(tmp_path / "scores"), current_score_table(spark, str(tmp_path / "current"))
    for step in (scores(spark, ("a", 1, 1, 5), ("b", 1, 1, 5)), scores(spark, ("a", 0, 2, 6), ("b", 3, 3, 8))):
        step.write.mode("append").parquet(source)
        merge_new_files(source, table, str(tmp_path / "checkpoint"))
    merge_new_files(source, table, str(tmp_path / "checkpoint"))
    assert {(r.patient_id, r.final_risk_score) for r in table.read().collect()} == {("a", 5.0), ("b", 8.0)}
    assert len(table.merge_ids()) == 2
