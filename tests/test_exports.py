from routewise.plans import attempt_jobs, routing_jobs
from routewise.session import data_work_dir
from routewise.sources import store


def test_current_exports_are_found_and_a_rerun_replaces_them(spark, data_dir, tmp_path):
    base = str(tmp_path)
    report = routing_jobs.monthly_report_range(spark, data_dir, out_dir=base)
    first = store.latest_version(spark, f"{base}/csv")
    assert spark.read.csv(first, header=True).count() == report.count() > 0
    routing_jobs.monthly_report_range(spark, data_dir, start="2025-03-01", end="2025-03-31", out_dir=base)
    assert spark.read.parquet(store.latest_version(spark, f"{base}/parquet")).count() == 1
    assert store.latest_version(spark, f"{base}/csv") > first


def test_current_clean_attempts_are_found(spark, data_dir, tmp_path):
    labelled = attempt_jobs.validate_attempts(spark, data_dir, out_dir=str(tmp_path))
    rows = spark.read.parquet(store.latest_version(spark, f"{tmp_path}/rows"))
    assert rows.where("status = 'clean'").count() == labelled.where("reason is null").count() > 0


def test_data_folders_never_share_a_default_folder(spark):
    assert data_work_dir(spark, "/data/a", "features") == data_work_dir(spark, "/data/a/", "features")
    assert data_work_dir(spark, "/data/a", "features") != data_work_dir(spark, "/data/b", "features")
