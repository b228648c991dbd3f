"""Detect developers changing the same table within a week, which per-run validation misses.

A running count avoids a self-join on runs: each change is added at run start and expires a week
later. Windows are partitioned by calendar week to spread frequently changed tables across tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract_all, matches
from changewarden.functions.times import MICROS_PER_HOUR, period_index
from changewarden.operators.joins import lookup_join
from changewarden.plans.scripts.corpus import readable_scripts
from changewarden.plans.scripts.sql_text import strip_quotes, strip_comments
from changewarden.sources.estate import Estate

CONFLICT_WINDOW_MICROS = 168 * MICROS_PER_HOUR

# Patterns for statements that change a table; each captures the table name.
_TABLE_CHANGE_PATTERNS = (
    r"(?i)\b(?:(?:CREATE|ALTER|DROP)\s+TABLE|INSERT\s+INTO|DELETE\s+FROM)\s+"
    r'(?:IF\s+(?:NOT\s+)?EXISTS\s+)?(?:ONLY\s+)?([\w."]+)',
    r'(?i)\bUPDATE\s+(?:ONLY\s+)?([\w."]+)\s+SET\b',
)
_TABLE_WEEK_KEY = ["repo_id", "table_name", "week"]


def changed_tables(input_files: DataFrame) -> DataFrame:
    """Return the distinct tables changed by each run's forward scripts."""
    forward_scripts = readable_scripts(input_files).filter(
        ~matches("rel_path", r"(?i)_RB\.sql$")
    )
    names = F.concat(
        *(
            extract_all(strip_comments("content"), pattern)
            for pattern in _TABLE_CHANGE_PATTERNS
        )
    )
    tables = forward_scripts.select("run_id", F.explode(names).alias("name"))
    return tables.select(
        "run_id", F.lower(strip_quotes(F.col("name"))).alias("table_name")
    ).distinct()


def find_conflicting_runs(runs: DataFrame, input_files: DataFrame) -> DataFrame:
    """Per run and table, count other developers' runs that changed it in the preceding week."""
    run_starts = runs.filter(F.col("developer").isNotNull()).select(
        "run_id",
        "repo_id",
        "developer",
        F.unix_micros("started_at").alias("start"),
        period_index("started_at", CONFLICT_WINDOW_MICROS).alias("own_week"),
    )
    events = lookup_join(
        changed_tables(input_files), run_starts, "run_id", "inner"
    ).selectExpr(
        "*",
        f"""stack(3, own_week, start, 1, own_week + 1, start, 1,
            own_week + 1, start + {CONFLICT_WINDOW_MICROS + 1}, -1) AS (week, time, move)""",
    )
    developer_window = Window.partitionBy(*_TABLE_WEEK_KEY, "developer")
    table_window = Window.partitionBy(*_TABLE_WEEK_KEY)
    developer_run_count = F.sum("move").over(developer_window.orderBy("time", "run_id"))
    developer_delta = F.sign(developer_run_count) - F.sign(
        developer_run_count - F.col("move")
    )

    # The latest run is the latest conflict unless it belongs to the same developer. In that case,
    # use the run that precedes that developer's consecutive runs.
    sequence_window = Window.partitionBy(*_TABLE_WEEK_KEY, "move").orderBy(
        "time", "run_id"
    )
    developer_changed = F.lag("developer").over(sequence_window) != F.col("developer")
    previous_conflict_id = F.last("displaced", ignorenulls=True).over(sequence_window)
    start_event = F.when(
        F.col("move") == 1, F.struct("time", "run_id", "developer", "followed")
    )
    cumulative_window = table_window.orderBy("time")
    return (
        events.repartition(*_TABLE_WEEK_KEY)
        .withColumn("developer_move", developer_delta.cast("bigint"))
        .withColumn("own_runs", F.sum("move").over(developer_window.orderBy("time")))
        .withColumn(
            "displaced",
            F.when(developer_changed, F.lag("run_id").over(sequence_window)),
        )
        .withColumn("followed", previous_conflict_id)
        .withColumns(
            {
                "rival_runs": F.sum("move").over(cumulative_window) - F.col("own_runs"),
                "rival_developers": F.sum("developer_move").over(cumulative_window) - 1,
                "latest": F.max(start_event).over(cumulative_window),
            }
        )
        .filter("week = own_week AND rival_runs > 0")
        .selectExpr(
            *("run_id", "table_name", "repo_id", "rival_runs", "rival_developers"),
            "if(latest.developer = developer, latest.followed, latest.run_id) AS latest_rival_id",
        )
    )


def concurrent_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that change a table another developer changed in the preceding week."""
    catalog = Estate(spark, data_dir)
    return find_conflicting_runs(catalog.table("runs"), catalog.balanced("input_files"))
