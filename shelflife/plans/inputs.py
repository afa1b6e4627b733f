"""Plans that load and validate the metadata that the audit reports rely on."""

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.names import JOB_KEY, TABLE_KEY
from shelflife.operators import job_exports, validation
from shelflife.plans.common import save_and_reload
from shelflife.sources.schemas import INPUT_SCHEMAS
from shelflife.sources.tolerant_scan import scan_sources
from shelflife.sources.warehouse import CATALOG_KEY, SOURCE_KEYS, Warehouse


def scan_project_logs(projects_df: DataFrame, logs_path: str) -> DataFrame:
    """Read each listed project's log from ``<logs>/job_project=<id>``, and tell how each went."""
    project_keys = [tuple(row) for row in projects_df.select("project_id").collect()]
    spark = projects_df.sparkSession
    scan = scan_sources(
        spark,
        logs_path,
        SOURCE_KEYS["job_log"],
        INPUT_SCHEMAS["job_log"],
        wanted=project_keys,
    )
    return validation.compute_log_coverage(projects_df, scan)


def dataset_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each dataset is listed, and its coverage in the table and column catalogs."""
    warehouse = Warehouse(spark, folder)
    return validation.compute_dataset_coverage(
        warehouse.projects(),
        warehouse.datasets(),
        warehouse.tables(),
        warehouse.columns(),
    )


def job_export_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load jobs from raw export lines, quarantine rejected lines and return each line's outcome."""
    lines_df = Warehouse(spark, folder).export_lines()
    jobs_df = job_exports.deduplicate_jobs(job_exports.parse_lines(lines_df))
    jobs_df = save_and_reload(jobs_df, output, "exported_jobs")
    quarantine_df = save_and_reload(
        job_exports.get_rejected_lines(lines_df, jobs_df), output, "export_quarantine"
    )
    return job_exports.get_line_outcomes(jobs_df, quarantine_df)


def job_log_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the job log schema and save the jobs that the audit would ignore or misread."""
    required_cols = [
        "user_email",
        "job_type",
        "start_time",
        "end_time",
        "query",
        "referenced_tables",
    ]
    jobs_df = Warehouse(spark, folder).jobs(required=[*JOB_KEY, *required_cols])
    return save_and_reload(
        validation.find_job_problems(jobs_df), output, "job_log_problems"
    )


def catalog_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the catalog schemas and save the tables that are inconsistent across catalogs."""
    warehouse = Warehouse(spark, folder)
    problems_df = validation.find_catalog_problems(
        warehouse.tables(required=[*TABLE_KEY, "size_bytes", "type"]),
        warehouse.columns(required=[*CATALOG_KEY, "column_name"]),
        warehouse.views(required=[*CATALOG_KEY, "view_definition"]),
    )
    return save_and_reload(problems_df, output, "catalog_problems")
