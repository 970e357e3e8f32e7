"""Parsing and splitting of character models' train, dev and test files. Each line is a sentence, a space and a label."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.defaults import SEED, TRAIN_PERCENT
from tickertone.functions.fields import null_if_empty
from tickertone.functions.statistics import random_sort_key
from tickertone.operators.rows import NumberedRows, number_rows


def parse_sentence_lines(lines: DataFrame) -> DataFrame:
    """Add `sentence`, `label` and a `status` indicating which of them are present. No lines are dropped.

    Quotes are treated as literal characters and nothing is trimmed. Both are null for lines with over two fields.
    """
    has_extra_fields = F.size("_fields") > 2
    sentence, label = (
        F.when(~has_extra_fields, null_if_empty(F.get("_fields", i))) for i in (0, 1)
    )
    status = (
        F.when(has_extra_fields, "too_many_fields")
        .when(
            F.isnotnull("sentence"),
            F.when(F.isnotnull("label"), "labelled").otherwise("unlabelled"),
        )
        .when(F.isnotnull("label"), "no_sentence")
        .otherwise("blank")
    )
    return (
        lines.withColumn("_fields", F.split("raw_line", " "))
        .withColumns({"sentence": sentence, "label": label})
        .withColumn("status", status)
        .drop("_fields")
    )


def extract_raw_sentences(lines: DataFrame) -> DataFrame:
    """Return each line's `line_id` and `sentence`, parsed leniently as the text before the first space."""
    return lines.select(
        "line_id", F.substring_index("raw_line", " ", 1).alias("sentence")
    )


def shuffle_and_split(
    samples: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> NumberedRows:
    """Number samples in a seeded random order, and split them into train and validation sets of exact sizes."""
    keyed = samples.withColumn("_order", random_sort_key("line_id", seed))
    shuffled, sizes = number_rows(keyed, ["_order", "line_id"], "sample_no")
    n_train = sizes.total() * train_percent // 100
    subset = F.when(F.col("sample_no") <= n_train, "train").otherwise("validation")
    return NumberedRows(
        shuffled.drop("_order").withColumn("subset", subset),
        Counter(train=n_train, validation=sizes.total() - n_train),
    )


def shuffle_train_only(samples: DataFrame, seed: int = SEED) -> NumberedRows:
    """Number the train file in a seeded random order, and the dev file (the validation set) in line order."""
    is_train = F.col("file_name") == "train"
    keyed = samples.withColumns(
        {
            "subset": F.when(is_train, "train").otherwise("validation"),
            "_order": F.when(is_train, random_sort_key("line_id", seed)).otherwise(
                F.col("line_id")
            ),
        }
    )
    numbered, sizes = number_rows(
        keyed, ["_order", "line_id"], "sample_no", per="subset"
    )
    return NumberedRows(
        numbered.drop("_order"),
        Counter(train=sizes["train"], validation=sizes["validation"]),
    )
