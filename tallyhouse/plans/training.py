"""Jobs that train on manually labelled bookings and save the resulting models and rules."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.classifier import (
    evaluate_accuracy,
    predict_categories,
    train_classifier,
)
from tallyhouse.learning.labels import split_labelled, with_labels
from tallyhouse.learning.rule_induction import learn_rules
from tallyhouse.operators.skew import collect_or_raise
from tallyhouse.scratch import materialized
from tallyhouse.sinks.folders import VersionedFolder
from tallyhouse.sinks.rule_files import write_rule_file
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.folders import read_rule_folder
from tallyhouse.sources.rule_files import read_rules


def train_and_predict_categories(
    bookings: DataFrame, labels: DataFrame, cutoff: date, output_folder: str
) -> DataFrame:
    """Train on the labels before the cutoff, and return every booking with its predicted category.

    Saves the ``model`` and a table with its ``accuracy`` on the held-out labels from the cutoff onward.
    """
    train_df, test_df = split_labelled(bookings, labels, cutoff)
    model = train_classifier(train_df)
    if model is not None:
        with VersionedFolder(
            bookings.sparkSession, f"{output_folder}/model"
        ).new_version() as model_path:
            model.save(model_path)
    write_table(
        evaluate_accuracy(predict_categories(test_df, model)),
        f"{output_folder}/accuracy",
    )
    return with_labels(predict_categories(bookings, model), labels, cutoff)


def load_classifier(spark: SparkSession, output_folder: str) -> PipelineModel:
    """Load the latest model saved by ``train_and_predict_categories``, for use with ``predict_categories``."""
    return PipelineModel.load(VersionedFolder(spark, f"{output_folder}/model").latest())


def learn_rule_file(
    bookings: DataFrame,
    labels: DataFrame,
    cutoff: date,
    output_folder: str,
    sub_account: str = "00",
) -> DataFrame:
    """Learn starter rules from the labels before the cutoff, write them to a rule file, and read it back."""
    spark = bookings.sparkSession
    train_df, _ = split_labelled(bookings, labels, cutoff)
    rules = collect_or_raise(materialized(learn_rules(train_df)), "learned rules")
    rules.sort(key=lambda rule: (-rule["precision"], rule["category"]))
    return read_rules(
        read_rule_folder(
            spark, write_rule_file(spark, rules, output_folder, sub_account)
        )
    )
