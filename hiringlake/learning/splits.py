"""Train/test splits. Posts are split by time because models always score later posts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hiringlake.functions.expressions import first_match

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def with_split(posts: DataFrame, target_col: str, test_start_date: date) -> DataFrame:
    """Add ``split``. Labelled posts that landed before ``test_start_date`` form the training set."""
    split = first_match(
        [
            (col(target_col).isNull(), UNLABELLED),
            (col("run_date") < lit(test_start_date), TRAIN),
        ],
        TEST,
    )
    return posts.withColumn("split", split)


def filter_split(posts: DataFrame, split: str) -> DataFrame:
    """Return the posts in the given split."""
    return posts.filter(col("split") == split)
