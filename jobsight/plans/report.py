"""The whole batch run and the read-and-profile entry job.

``batch_report`` reads the postings export once, stores the clean table once
in the shared checkpoint folder, and computes every report from it: profiles,
rankings, skills, experience, chart series, both regressions and both
code clusterings.  Each report is written under ``out_dir/<report>``; the job
returns one row per report with its row count.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.operators import charts, experience, modeling, profiling, ranking, skills
from jobsight.operators.cleaning import clean_postings
from jobsight.plans.ingest import scan_exports
from jobsight.plans.models import CLUSTER_FEATURES, TARGET_IDS, clustering_inputs
from jobsight.schema import HIDDEN_COMPANY, POSTING_FIELDS
from jobsight.session import run_concurrently, store, work_dir
from jobsight.sources.sinks import write_table
from jobsight.sources.tables import read_postings


def csv_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and per-column statistics of the raw export and of the clean table.

    The eight columns are validated by name on read; the clean table is
    stored once and profiled from the stored copy.
    """
    raw = read_postings(spark, tables_dir)
    clean = store(clean_postings(raw), "clean")
    parts = [
        profiling.column_statistics(raw).select(F.lit("raw").alias("stage"), "*"),
        profiling.column_statistics(clean).select(F.lit("clean").alias("stage"), "*"),
    ]
    return parts[0].unionByName(parts[1])


def batch_reports(raw: DataFrame, clean: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of every report of the batch run, from one raw and one stored clean table.

    Builders run when called, so reports that store an intermediate (ranked
    positions, codes, fitted models) can be built side by side.
    """
    parsed = experience.parse_experience(clean)
    builders: dict[str, Callable[[], DataFrame]] = {
        "profile_raw": lambda: profiling.profile_raw(raw),
        "profile_clean": lambda: profiling.column_statistics(clean),
        "preview_rows": lambda: profiling.preview_rows(raw),
        "jobs_by_company": lambda: ranking.rank_by_count(clean, "Company"),
        "jobs_by_named_company": lambda: ranking.top_by_count(clean, "Company", 10, exclude=HIDDEN_COMPANY),
        "jobs_by_title": lambda: ranking.rank_by_count(clean, "Title"),
        "jobs_by_location": lambda: ranking.rank_by_count(clean, "Location"),
        "skill_demand": lambda: skills.skill_demand(clean),
        "jobs_by_experience": lambda: experience.jobs_by_experience(parsed),
        "experience_cohorts": lambda: experience.experience_cohorts(parsed),
        "bar_series": lambda: charts.bar_series(clean, parsed),
        "pie_shares": lambda: charts.pie_shares(clean),
    }
    codes = run_concurrently({f: (lambda f=f: modeling.value_codes(clean, f)) for f in TARGET_IDS})
    split = modeling.split_postings(clean)
    regressions = {f: modeling.regress_code_on_years(split, clean, f, id_name, codes[f]) for f, id_name in TARGET_IDS.items()}
    for field, reg in regressions.items():
        builders[f"regress_{field.lower()}"] = lambda reg=reg: reg.scored
    builders["regression_formula"] = lambda: modeling.formula_row(regressions["Title"].fit, "Title").unionByName(
        modeling.formula_row(regressions["Company"].fit, "Company")
    )
    inputs = clustering_inputs(clean, codes)
    inputs.rows = store(inputs.rows, "model-rows")
    fits = run_concurrently(
        {m: (lambda m=m: modeling.fit_kmeans_1d(inputs.rows, CLUSTER_FEATURES[m], inputs.k)) for m in ("title", "company")}
    )
    for model, fit in fits.items():
        builders[f"cluster_{model}"] = lambda model=model, fit=fit: fit.assign(
            inputs.rows.select(*POSTING_FIELDS, CLUSTER_FEATURES[model])
        )
    builders["kmeans_centers"] = lambda: modeling.cluster_sizes(fits["title"], "title").unionByName(
        modeling.cluster_sizes(fits["company"], "company")
    )
    return builders


def write_reports(raw: DataFrame, clean: DataFrame, root: str, workers: int = 8) -> list[str]:
    """Write every report of the batch run to its own table under ``root``; returns their names.

    Reports are built and written from ``workers`` threads, so their many
    small jobs share the cluster instead of queueing one after another.
    """
    builders = batch_reports(raw, clean)
    run_concurrently(
        {name: (lambda name=name, build=build: write_table(build(), f"{root}/{name}")) for name, build in builders.items()},
        workers,
    )
    return list(builders)


def batch_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, workers: int = 8) -> DataFrame:
    """Run the whole batch: write every report and return ``(report, rows)`` per report."""
    root = (out_dir or work_dir(spark, "batch-report")).rstrip("/")
    raw = read_postings(spark, tables_dir)
    clean = store(clean_postings(raw), "clean")
    written = [
        spark.read.parquet(f"{root}/{name}").select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
        for name in write_reports(raw, clean, root, workers)
    ]
    return reduce(DataFrame.unionByName, written)


#: Rankings of the batch run: table, its key and the name under which they are returned together.
RANKINGS = [
    ("jobs_by_company", "Company", "company"),
    ("jobs_by_title", "Title", "title"),
    ("jobs_by_location", "Location", "location"),
    ("skill_demand", "Skills", "skills"),
    ("jobs_by_experience", "YearsExp", "experience"),
]


def export_batch_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, workers: int = 8) -> DataFrame:
    """The whole batch run straight from CSV export files.

    Files may order their columns differently.  Those that lack a required column are left
    out and named in ``out_dir/rejected_files``.  All reports of the batch run are written
    under ``out_dir``: column statistics before and after cleaning, rankings, chart series,
    formulas and scored rows of the regressions, centres and assigned rows of the
    clusterings.  Returns the full rankings as ``(report, position, label, value)``.
    """
    root = (out_dir or work_dir(spark, "export-batch")).rstrip("/")
    raw = store(scan_exports(spark, tables_dir, root).select(*POSTING_FIELDS), "postings")
    write_reports(raw, store(clean_postings(raw), "clean"), root, workers)
    rankings = [
        spark.read.parquet(f"{root}/{table}").select(
            F.lit(name).alias("report"), "position", F.col(key).cast("string").alias("label"), F.col("count").alias("value")
        )
        for table, key, name in RANKINGS
    ]
    return reduce(DataFrame.unionByName, rankings)
