"""House rules defined as regex patterns in the ``rule_catalog`` table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.functions.arrays import present
from changewarden.functions.patterns import matches
from changewarden.operators.rows import explode_numbered, union_all
from changewarden.plans.scripts.corpus import readable_scripts
from changewarden.plans.scripts.sql_text import statements
from changewarden.sources.estate import Estate

# Rules are configuration and are inlined into the query plan, so each pattern is compiled once.
# Large catalogs are split across several passes to keep each expression small.
RULES_PER_PASS = 250


@dataclass(frozen=True)
class CatalogRule:
    """An enabled rule. Its patterns are case-insensitive, and ``.`` also matches newlines."""

    rule_id: str
    severity: str
    title: str
    find_regex: str | None
    unless_regex: str | None

    @property
    def pattern(self) -> str:
        """The regex that matches a violating statement."""
        return f"(?is){self.find_regex}"

    def is_violated_by(self, statement: Column) -> Column:
        """Return whether the statement matches ``find_regex`` but not ``unless_regex``."""
        is_match, *exemptions = self._tests(statement)
        return is_match & ~exemptions[0] if exemptions else is_match

    def _tests(self, statement: Column) -> list[Column]:
        patterns = (self.find_regex, self.unless_regex)
        return [matches(statement, f"(?is){p}") for p in patterns if p is not None]


def _patterns_compile(spark: SparkSession, rules: Sequence[CatalogRule]) -> bool:
    try:
        spark.sql("VALUES (0)").select(
            *(t for r in rules for t in r._tests(F.lit("")))
        ).collect()
    except PySparkException:
        return False
    return True


def collect_enabled_rules(rule_catalog: DataFrame) -> list[CatalogRule]:
    """Collect the enabled rules, failing fast on invalid patterns before any script is read."""
    spark = rule_catalog.sparkSession
    rows = rule_catalog.filter("is_enabled").drop("is_enabled").collect()
    rules = [CatalogRule(**row.asDict()) for row in sorted(rows)]
    batches = batched(
        (rule for rule in rules if rule.find_regex is not None), RULES_PER_PASS
    )
    rules_to_recheck = (
        rule
        for batch in batches
        if not _patterns_compile(spark, batch)
        for rule in batch
    )
    if invalid_ids := [
        rule.rule_id
        for rule in rules_to_recheck
        if not _patterns_compile(spark, [rule])
    ]:
        raise UsageError(
            f"invalid pattern in the catalog rules: {', '.join(invalid_ids)}"
        )
    return rules


def collect_pattern_rules(rule_catalog: DataFrame) -> list[CatalogRule]:
    """Collect the enabled rules that have a pattern."""
    return [
        rule
        for rule in collect_enabled_rules(rule_catalog)
        if rule.find_regex is not None
    ]


def check_in_passes(
    rules: list[CatalogRule], check_batch: Callable[[Sequence[CatalogRule]], DataFrame]
) -> DataFrame:
    """Apply ``check_batch`` to each batch of rules and union the findings."""
    return union_all(map(check_batch, list(batched(rules, RULES_PER_PASS)) or [()]))


def check_catalog_rules(input_files: DataFrame, rule_catalog: DataFrame) -> DataFrame:
    """Return one row per pending statement and catalog rule that it violates."""
    scripts = readable_scripts(input_files)
    statement_rows = explode_numbered(
        scripts, statements("content"), "stmt_no", "statement"
    )

    def check_batch(rules: Sequence[CatalogRule]) -> DataFrame:
        checks = [
            F.when(
                rule.is_violated_by(F.col("statement")),
                F.struct(F.lit(rule.rule_id), F.lit(rule.severity)),
            )
            for rule in rules
        ]
        violations = present(*checks).cast(
            "array<struct<rule_id: string, severity: string>>"
        )
        return statement_rows.select(
            "run_id", "rel_path", "stmt_no", F.inline(violations)
        )

    return check_in_passes(collect_pattern_rules(rule_catalog), check_batch)


def catalog_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog's pattern rules to every pending statement."""
    catalog = Estate(spark, data_dir)
    return check_catalog_rules(
        catalog.balanced("input_files"), catalog.table("rule_catalog")
    )
