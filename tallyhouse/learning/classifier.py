"""Naive Bayes category classifier trained on manually labelled bookings.

Training is a single aggregation over the labelled bookings, and prediction requires no shuffle.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    count,
    lit,
)

from tallyhouse.functions.bookings import direction
from tallyhouse.functions.text import extract_words, transliterate_umlauts
from tallyhouse.learning.labels import category_names
from tallyhouse.scratch import staged

# Feature hashing retains even the rarest tokens. Each task holds one weight per bucket and
# category; above 64 categories, the bucket count is reduced to cap the weights at 64 MB.
TOKEN_BUCKETS = 2**17
MAX_WEIGHTS = 2**23

# Most payees have only one or two labels, so stronger smoothing would outweigh their counts.
SMOOTHING = 0.03


def _booking_tokens() -> Column:
    """Build feature tokens: words, payee IBAN, and direction plus booking type with and without the sub-account."""
    words = extract_words(
        transliterate_umlauts(concat_ws(" ", "counterparty", "purpose")), 2
    )
    type_token = concat_ws(":", direction(), "booking_type")
    metadata_tokens = array(
        type_token,
        concat_ws(":", type_token, "sub_account"),
        concat(lit("iban:"), "iban"),
    )
    return concat(words, array_compact(metadata_tokens))


def train_classifier(train_df: DataFrame) -> PipelineModel | None:
    """Train a classifier on bookings with a ``label``. Return None if there are no examples."""
    with staged(
        train_df.select("label", _booking_tokens().alias("tokens"))
    ) as examples:
        categories = category_names(examples, "label")
        if not categories:
            return None
        num_buckets = min(TOKEN_BUCKETS, -(-MAX_WEIGHTS // len(categories)))
        vectorizer = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=num_buckets
        )
        indexed_df = examples.withColumn(
            "class_no", array_position(lit(categories), col("label")) - 1
        )
        nb_model = NaiveBayes(labelCol="class_no", smoothing=SMOOTHING).fit(
            vectorizer.transform(indexed_df)
        )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=categories
    )
    return PipelineModel([vectorizer, nb_model, label_decoder])


def predict_categories(bookings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_category`` and its probability as ``confidence``. Both are null if ``model`` is None."""
    if model is None:
        return bookings.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )
    predictions = model.transform(bookings.withColumn("tokens", _booking_tokens()))
    confidence = array_max(vector_to_array(col("probability")))
    return predictions.select(
        *bookings.columns, "predicted_category", confidence.alias("confidence")
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of predictions on labelled bookings."""
    is_correct = col("predicted_category").eqNullSafe(col("label"))
    return predictions.agg(
        count("*").alias("labels"), avg(is_correct.cast("int")).alias("accuracy")
    )
