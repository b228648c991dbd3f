"""Apply the rule gate to a stream of rule reports."""

from pyspark.sql import DataFrame, SparkSession

from changewarden.operators.rows import cached
from changewarden.plans.rule_reports.gate import first_deliveries, evaluate_reports
from changewarden.sources.estate import Estate
from changewarden.storage.tables import Table, resolve_output_folder
from changewarden.streaming.runner import Pace, consume_stream


def stream_rules_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Pace = Pace(),
) -> DataFrame:
    """Evaluate each rule report on arrival; a malformed report fails the gate.

    The raw body is written to ``arrived_reports`` before the decision is written to
    ``live_decisions``, so every decision has an audit record. Decisions are immutable once written.
    """
    output = resolve_output_folder(spark, output_dir)
    raw_reports = Table(output / "arrived_reports", key=["run_id"])
    decisions = Table(output / "live_decisions", key=["run_id"])

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(first_deliveries(batch)) as reports:
            raw_reports.insert_new(reports).merge_recent()
            decisions.append(
                evaluate_reports(decisions.without_stored_keys(reports))
            ).merge_recent()

    rule_reports = Estate(spark, data_dir).stream(
        "rule_reports", config.files_per_batch
    )
    consume_stream(rule_reports, process_batch, output, "rules_gate", config)
    return decisions.read().drop("score")
