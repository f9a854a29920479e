"""Jobs that stop half-way and run again neither lose nor repeat rows."""

from __future__ import annotations

import tempfile

import pytest

from tabclass.plans import jobs, runs
from tabclass.sources.tables import read_card_txns, read_table


def test_appended_rows_survive_a_stop_without_success_markers(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/table"
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(marker, "false")
    try:
        spark.range(6).write.parquet(f"{path}/_writing-stopped")  # left by a stopped run
        assert jobs.append_new_rows(spark, spark.range(6), path, "id").count() == 6
        assert sorted(r.id for r in jobs.append_new_rows(spark, spark.range(10), path, "id").collect()) == list(range(10))
    finally:
        conf.unset(marker)


def test_requested_runs_resume_after_a_stop(spark, sf001, monkeypatch):
    specs = read_table(spark, sf001, "run_specs").where("model = 'logreg'").limit(2)
    folder, txns, done = tempfile.mkdtemp(prefix="runs-") + "/results", read_card_txns(spark, sf001), []
    one = runs.run_one

    def stops(spark, spec, rows):
        if len(done) == 1:
            raise RuntimeError("stopped")
        done.append(spec["run_id"])
        return one(spark, spec, rows)

    monkeypatch.setattr(runs, "run_one", stops)
    with pytest.raises(RuntimeError):
        runs.run_spec_experiments(spark, specs, txns, folder)
    monkeypatch.setattr(runs, "run_one", one)
    assert runs.run_spec_experiments(spark, specs, txns, folder).count() == 2


def test_saved_models_keep_text_names(spark):
    rows = spark.createDataFrame([("0012", 1, 0, -1, 0.5)], "model_id string, layer int, unit int, input int, weight double")
    assert jobs.save_model_rows(spark, rows, tempfile.mkdtemp(prefix="models-") + "/t").first().model_id == "0012"


def test_report_labels_lose_all_white_space(spark):
    from tabclass.operators.reports import cast_report_labels

    texts = ["\t1", "1 \n", " 0 ", "1 1"]  # made-up reports
    df = spark.createDataFrame([(i, i, None, t) for i, t in enumerate(texts)], "feedback_id long, txn_id long, reported_ts timestamp, label_text string")
    assert [r.label for r in cast_report_labels(df).orderBy("feedback_id").collect()] == [1.0, 1.0, 0.0, None]
