"""The whole batch run writes the same reports as the single jobs."""

from conftest import data_dir, rows_of
from jobsight.plans import models as M
from jobsight.plans import postings as P
from jobsight.plans import report as R


def test_reports_can_read_single_columns(spark, monkeypatch):
    given = []

    def write_one(raw, clean, root, workers):
        given.append(clean)
        clean.limit(1).write.parquet(f"{root}/one")
        return ["one"]

    monkeypatch.setattr(R, "write_reports", write_one)
    assert R.batch_report(spark, data_dir("sf0.001")).first().rows == 1
    assert given[0].select("Title").inputFiles()  # columns are read from files, not from whole stored rows


def test_batch_report_matches_single_jobs(spark, tmp_path):
    tables = data_dir("sf0.01")
    out = str(tmp_path / "reports")
    summary = {r["report"]: r["rows"] for r in R.batch_report(spark, tables, out_dir=out).collect()}
    assert summary["jobs_by_company"] > 0 and summary["kmeans_centers"] >= 2
    for name, job in [
        ("jobs_by_company", P.jobs_by_company),
        ("skill_demand", P.skill_demand),
        ("bar_series", P.bar_series),
        ("pie_shares", P.pie_shares),
        ("experience_cohorts", P.experience_cohorts),
        ("regression_formula", M.regression_formula),
        ("regress_title", M.regress_title),
    ]:
        stored = spark.read.parquet(f"{out}/{name}")
        assert rows_of(stored) == rows_of(job(spark, tables)), name
    assert summary["cluster_title"] == M.cluster_title(spark, tables).count()
