"""Evaluate each run's scripts against the threshold in its repository's ruleset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.functions.patterns import extract
from changewarden.functions.text import trim
from changewarden.functions.values import case_when, map_values
from changewarden.operators.joins import lookup_join
from changewarden.operators.rows import explode_numbered
from changewarden.plans.lint.catalog import CatalogRule, collect_pattern_rules
from changewarden.plans.lint.findings import (
    BUILT_IN_RULES,
    CHECK_METHOD,
    find_violations,
)
from changewarden.plans.lint.texts import (
    deduplicate_texts,
    join_findings_to_scripts,
    submissions,
)
from changewarden.plans.repositories.layout import RULESET_FILE
from changewarden.plans.rule_reports.metrics import SEVERITIES, weighted_score
from changewarden.plans.scripts.sql_text import statements, strip_comments
from changewarden.sources.estate import Estate
from changewarden.storage.scratch import materialize
from changewarden.storage.tables import Table, resolve_output_folder

# Description and suggested fix for each built-in rule.
RULE_GUIDANCE = {
    "audit_columns": (
        "Tables have the three audit columns.",
        "Add the missing audit columns.",
    ),
    "table_name": (
        "Table names are short and have a standard prefix.",
        "Rename the table.",
    ),
    "tablespace": (
        "Tables are placed in a tablespace.",
        "End the statement with TABLESPACE.",
    ),
    "primary_key": (
        "Tables get their key separately.",
        "Add a PRIMARY KEY by ALTER TABLE.",
    ),
    "keyword_case": (
        "Reserved words are in upper case.",
        "Write the word in upper case.",
    ),
}
EXCERPT_LENGTH = 200

_THRESHOLD = r"(?m)^threshold:[^\S\n]*(\d+(?:\.\d+)?)[^\S\n]*(?:#|\n|$)"
_ROUNDING_ERROR = 1e-9


def explain_violations(texts: DataFrame, catalog_rules: list[CatalogRule]) -> DataFrame:
    """Return violations with a ``description``, ``solution`` and literal-masked ``excerpt``."""
    violations = materialize(find_violations(texts, catalog_rules))
    masked_sql = F.regexp_replace(
        F.regexp_replace("piece", r"'[^']*+(?:'|\z)", "'...'"), r"\s+", " "
    )
    excerpt = F.left(trim(masked_sql), F.lit(EXCERPT_LENGTH)).alias("excerpt")

    def with_excerpt(df: DataFrame, position_col: str, fragments) -> DataFrame:
        numbered = explode_numbered(texts, fragments, position_col, "piece")
        return lookup_join(
            df,
            numbered.select("text_id", position_col, excerpt),
            ["text_id", position_col],
        )

    has_statement = F.col("stmt_no").isNotNull()
    rule_id = F.col("rule_id")
    lines = F.split(strip_comments("content"), "\n")
    descriptions, solutions = (
        dict(zip(RULE_GUIDANCE, values)) for values in zip(*RULE_GUIDANCE.values())
    )
    return (
        with_excerpt(violations.filter(has_statement), "stmt_no", statements("content"))
        .unionByName(with_excerpt(violations.filter(~has_statement), "line_no", lines))
        .withColumn("description", map_values(rule_id, descriptions, F.col("message")))
        .withColumn("solution", map_values(rule_id, solutions))
    )


def evaluate_rulesets(
    runs: DataFrame,
    repo_files: DataFrame,
    scripts: DataFrame,
    violations: DataFrame,
    rule_count: int,
) -> DataFrame:
    """Score each run's violations, and compare the score with its repository's threshold.

    Each violation counts as one evaluation, as does each rule that a readable script passes.
    """
    script_counts = scripts.groupBy("run_id").agg(
        F.count("*").alias("scripts"), F.count("text_id").alias("readable")
    )
    violation_counts = violations.groupBy("run_id").agg(
        F.count("*").alias("violation_count"),
        F.count_distinct("rel_path", "rule_id").alias("broken"),
        *(F.count_if(F.lower("severity") == name).alias(name) for name in SEVERITIES),
    )
    rulesets = repo_files.filter(
        (F.col("rel_path") == RULESET_FILE) & F.col("content").isNotNull()
    )
    raw_thresholds = rulesets.select(
        "repo_id", extract("content", _THRESHOLD).alias("stated")
    )
    evaluation_count = (
        F.col("violation_count") + F.col("readable") * rule_count - F.col("broken")
    )
    score = weighted_score({name: F.col(name) for name in SEVERITIES}, evaluation_count)
    threshold = F.col("stated").try_cast("double")
    verdict = case_when(
        [
            (F.col("stated").isNull(), "no_ruleset"),
            (threshold.isNull(), "bad_ruleset"),
            (F.col("scripts") == 0, "no_scripts"),
            (F.col("readable") < F.col("scripts"), "unreadable_script"),
            (score >= threshold - _ROUNDING_ERROR, "passed"),
        ],
        otherwise="failed",
    )
    return (
        lookup_join(runs.select("run_id", "repo_id"), raw_thresholds, "repo_id")
        .join(script_counts, "run_id", "left")
        .join(violation_counts, "run_id", "left")
        .fillna(0)
        .select(
            "run_id", "violation_count", evaluation_count, score, threshold, verdict
        )
        .toDF("run_id", "violation_count", "evaluated", "score", "threshold", "verdict")
    )


def ruleset_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each run's scripts against its repository's threshold.

    A run cannot pass without a readable ruleset. Writes ``ruleset_violations``, tagged as text
    checks and with suggested fixes, and ``ruleset_verdicts``, with scores flagged as inferred.
    """
    catalog = Estate(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    input_files = catalog.table("input_files")
    rules = collect_pattern_rules(catalog.table("rule_catalog"))
    scripts = materialize(submissions(input_files))
    findings = join_findings_to_scripts(
        explain_violations(deduplicate_texts(input_files), rules), scripts
    )
    tagged_findings = findings.withColumn("check_method", F.lit(CHECK_METHOD))
    violations = Table(output / "ruleset_violations").replace(tagged_findings).read()
    verdicts = evaluate_rulesets(
        catalog.table("runs"),
        catalog.table("repo_files"),
        scripts,
        violations,
        len(BUILT_IN_RULES) + len(rules),
    ).withColumn("score_is_inferred", F.lit(True))
    return (
        Table(output / "ruleset_verdicts")
        .replace(verdicts)
        .read()
        .drop("score_is_inferred")
    )
