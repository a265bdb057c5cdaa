"""Queries that load, validate and tune the keyword rules."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import categories, keyword_mining, rule_audit
from tallyhouse.plans import reporting
from tallyhouse.queries.inputs import Inputs
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import rule_files


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules from valid rule files, and record invalid files in a table."""
    parsed_df = reporting.load_rule_files(
        Inputs(spark, data_dir).table("rule_files"), new_scratch_path(spark, "rules")
    )
    return rule_files.rules_of(parsed_df)


def validate_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule file's status and how much of the ledger depends on it."""
    inputs = Inputs(spark, data_dir)
    return rule_audit.build_rule_file_report(
        rule_files.parse_rule_files(inputs.table("rule_files")), inputs.ledger()
    )


def resolve_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules for each ledger sub-account, falling back to the defaults if it has none."""
    inputs = Inputs(spark, data_dir)
    return categories.resolve_rules(
        inputs.ledger(), inputs.rules(), inputs.table("default_rules")
    )


def recategorize_after_rule_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edited rule files to the stored monthly totals, and return the changed cells."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "rule-edit")
    return reporting.apply_rule_edits(
        inputs.ledger(), inputs.rules(), inputs.table("rule_files"), output_dir
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the edited rule files and report the resulting category changes."""
    inputs = Inputs(spark, data_dir)
    parsed_df = rule_files.parse_rule_files(inputs.table("rule_files"))
    edited_rules_df = categories.replace_rules(
        inputs.rules(),
        rule_files.rules_of(parsed_df),
        rule_files.sound_files(parsed_df),
    )
    return rule_audit.compute_rule_change_impact(
        inputs.ledger(), inputs.rules(), edited_rules_df
    )


def keyword_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that are duplicated or shadowed by an earlier rule."""
    inputs = Inputs(spark, data_dir)
    return rule_audit.find_keyword_conflicts(inputs.ledger(), inputs.rules())


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings each keyword matches and categorizes, including keywords with no hits."""
    inputs = Inputs(spark, data_dir)
    return rule_audit.count_keyword_hits(inputs.ledger(), inputs.rules())


def ambiguous_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose category depends on rule order."""
    inputs = Inputs(spark, data_dir)
    return rule_audit.find_ambiguous_bookings(inputs.ledger(), inputs.rules())


def rule_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncategorized share for each rule set and month."""
    inputs = Inputs(spark, data_dir)
    return rule_audit.compute_rule_coverage_by_month(inputs.ledger(), inputs.rules())


def top_uncategorized_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top ten counterparties by uncategorized amount."""
    inputs = Inputs(spark, data_dir)
    return rule_audit.get_top_uncategorized_counterparties(
        inputs.ledger(), inputs.rules()
    )


def direction_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose direction contradicts the income flag of their matching rule."""
    inputs = Inputs(spark, data_dir)
    return rule_audit.find_direction_mismatches(inputs.ledger(), inputs.rules())


def keyword_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncategorized bookings that fail to match a keyword only because of a spelling difference."""
    inputs = Inputs(spark, data_dir)
    return rule_audit.find_keyword_near_misses(inputs.ledger(), inputs.rules())


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords, each with the category it reliably predicts."""
    inputs = Inputs(spark, data_dir)
    return keyword_mining.suggest_keywords(inputs.ledger(), inputs.rules())


def frequent_uncategorized_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in each sub-account's uncategorized bookings."""
    inputs = Inputs(spark, data_dir)
    words_df = keyword_mining.find_frequent_uncategorized_words(
        inputs.ledger(), inputs.rules()
    )
    return words_df.withColumnRenamed("bookings", "estimated_bookings")


def greedy_keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten words per rule set to cover as many uncategorized bookings as possible."""
    inputs = Inputs(spark, data_dir)
    return keyword_mining.compute_greedy_keyword_cover(inputs.ledger(), inputs.rules())
