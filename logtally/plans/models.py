"""Machine learning models trained on word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, trim

from logtally.keys import MESSAGE_KEY
from logtally.operators.classifier import NaiveBayes
from logtally.operators.repeats import deduplicate_messages
from logtally.operators.themes import compute_theme_distribution
from logtally.session import new_temp_path
from logtally.sources.tables import read_table, read_text_table

_HOLD_OUT_EVERY = 5


def topic_family_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a topic family classifier, and return its predictions on held-out messages.

    A topic's family is its name up to the first dot. Every fifth offset is held out of training.
    """
    log = deduplicate_messages(read_table(spark, data_dir, "log_messages"), "msg_value")
    family = substring_index("topic", ".", 1)
    messages = log.filter(trim("msg_value") != "").withColumn("family", family)
    is_holdout = col("msg_offset") % _HOLD_OUT_EVERY == 0
    model = NaiveBayes.fit(messages.filter(~is_holdout), "msg_value", "family")
    saved_model = model.save(output or new_temp_path(spark, "topic_family_classifier"))
    return saved_model.predict(
        messages.filter(is_holdout), "msg_value", [*MESSAGE_KEY, "family"]
    )


def file_themes(spark: SparkSession, data_dir: str, themes: int = 8) -> DataFrame:
    """Fit a topic model and return each text file's theme distribution, with top terms per theme."""
    return compute_theme_distribution(
        read_text_table(spark, data_dir, "text_files"), "file_text", "file_path", themes
    )
