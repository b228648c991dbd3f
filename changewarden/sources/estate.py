"""Schemas and catalog for the input tables: repositories, their files and validation runs."""

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewarden.errors import UsageError
from changewarden.operators.secret_columns import mark_secret
from changewarden.storage.folders import Location

SCHEMAS = {
    "repos": "repo_id bigint, repo_name string, team string, origin_url string, base_branch string",
    "repo_files": (
        "repo_id bigint, rel_path string, kind string, content string, cached_sha256 string"
    ),
    "git_commits": (
        "commit_id bigint, repo_id bigint, parent_id bigint, merge_parent_id bigint, "
        "committed_at timestamp, refs array<string>"
    ),
    "rule_catalog": (
        "rule_id string, severity string, title string, find_regex string, unless_regex string, "
        "is_enabled boolean"
    ),
    "runs": (
        "run_id bigint, repo_id bigint, developer string, started_at timestamp, "
        "ended_at timestamp, head_commit_id bigint, upstream string, "
        "settings array<struct<setting: string, layer: string, raw_value: string>>, "
        "keep_workspace boolean, db_host string, db_port int, alias_host string, alias_port int, "
        "db_name string, db_user string, db_password string, deploy_password string, "
        "secrets array<string>, teardown array<struct<resource: string, error: string>>"
    ),
    "input_files": "run_id bigint, rel_path string, kind string, content string",
    "rule_reports": "run_id bigint, received_at timestamp, body string",
    "run_steps": (
        "run_id bigint, step_no int, step_name string, status string, exit_code int, "
        "cancelled boolean, duration_ms bigint, error string, trace string"
    ),
    "step_events": (
        "run_id bigint, step_name string, done boolean, failed boolean, event_at timestamp, "
        "arrived_at timestamp"
    ),
    "log_lines": "run_id bigint, repo_id bigint, line_no int, line string, arrived_at timestamp",
    "run_reports": "report_id bigint, repo_id bigint, received_at timestamp, body string",
    "archive_entries": (
        "run_id bigint, entry_no int, entry_name string, kind string, size_bytes bigint"
    ),
}

# These ``runs`` columns are masked if they are written to an output table unchanged.
SECRET_COLUMNS = ("db_password", "deploy_password", "secrets", "settings")

# Tables in this size range benefit from full parallelism and are still cheap to shuffle.
_REPARTITION_MIN_BYTES = 256 << 10
_REPARTITION_MAX_BYTES = 512 << 20
_SPLIT_BYTES = 4 << 20

# By default, a file stream ignores late-arriving files with timestamps more than a week old.
_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def _get_schema(name: str) -> StructType:
    return mark_secret(StructType.fromDDL(SCHEMAS[name]), SECRET_COLUMNS)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan that would otherwise leave most cores idle."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= cores:
        return df
    total_bytes = sum(Location(spark, unquote(file)).size_bytes() for file in files)
    if not _REPARTITION_MIN_BYTES <= total_bytes <= _REPARTITION_MAX_BYTES:
        return df
    # Files split only at row group boundaries, so size alone does not determine parallelism.
    nonempty_partitions = (
        1
        if total_bytes < _SPLIT_BYTES
        else df.select(F.spark_partition_id()).distinct().count()
    )
    return df.repartition(cores) if nonempty_partitions * 2 <= cores else df


class Estate:
    """A directory of tables, each stored as a file or subdirectory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._root = Location(spark, str(data_dir))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(_get_schema(name)).parquet(
            self._locate(name).path
        )

    def balanced(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning if the scan leaves cores idle."""
        return repartition_small_scan(self.table(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's files as a stream, oldest first."""
        self._locate(name)
        reader = self.spark.readStream.schema(_get_schema(name)).options(
            **_STREAM_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file source requires a directory or a glob; this glob matches a file or a directory.
        return reader.parquet((self._root / f"{{{name}.parquet}}").path)

    def add(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        df.to(_get_schema(name)).write.parquet(
            (self._root / f"{name}.parquet").path, mode="append"
        )

    def present_tables(self) -> list[str]:
        """Return the names of the declared tables that exist in the catalog."""
        return [name for name in SCHEMAS if (self._root / f"{name}.parquet").exists()]

    def require(self, *names: str) -> None:
        """Raise ``UsageError`` on a missing table, missing column or column type mismatch.

        Reading with the declared schema alone would silently fill missing columns with nulls.
        """
        for name in names:
            try:
                actual_types = dict(
                    self.spark.read.parquet(self._locate(name).path).dtypes
                )
            except AnalysisException as error:
                raise UsageError(f"table {name} holds no Parquet files") from error
            invalid_columns = [
                f"{field.name} {field.dataType.simpleString()}"
                for field in StructType.fromDDL(SCHEMAS[name])
                if actual_types.get(field.name) != field.dataType.simpleString()
            ]
            if invalid_columns:
                raise UsageError(
                    f"table {name} lacks the columns: {', '.join(invalid_columns)}"
                )

    def _locate(self, name: str) -> Location:
        location = self._root / f"{name}.parquet"
        if not location.exists():
            raise UsageError(
                f"table {name} is missing: there is nothing at {location.path}"
            )
        return location
