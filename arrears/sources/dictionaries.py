"""Dictionary files: pipe-delimited ``id|label`` text, labels kept exactly as written.

Delivered files are named for the column that they number, as in ``state.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_SCHEMA = "id int, label string"


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write ``(id, label)`` rows as pipe-delimited text without a header."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    dictionary.select("id", "label").write.mode("errorifexists").options(sep="|", **spaces).csv(path)


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id|label`` lines; an empty label is NULL, spaces and case are kept."""
    return (
        spark.read.option("sep", "|")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(DICTIONARY_SCHEMA)
        .csv(path)
        .select(F.col("id").cast("int"), "label")
    )


def parse_dictionary_lines(lines: DataFrame) -> DataFrame:
    """Delivered dictionary lines as ``(file_name, line_no, feature, label, id)``; a bad line has no id.

    A good line has one ``|`` behind a whole number; everything after it is the
    label, even if that is empty. Files that aren't dictionaries are left out.
    """
    good = r"\A([0-9]+)\|([^|]*)\z"
    return lines.where(F.col("file_name").endswith(".csv")).select(
        "file_name",
        "line_no",
        F.regexp_replace("file_name", r"\.csv\z", "").alias("feature"),
        F.regexp_extract("line", good, 2).alias("label"),
        F.when(F.col("line").rlike(good), F.regexp_extract("line", good, 1)).try_cast("int").alias("id"),
    )


def compare_dictionaries(delivered: DataFrame, built: DataFrame) -> DataFrame:
    """Each delivered label beside the id built for it from the data, and built labels that no file has."""
    file_id, built_id = F.col("file_id"), F.col("built_id")
    status = (
        F.when(file_id.isNull(), "not_in_file")
        .when(built_id.isNull(), "not_built")
        .when(file_id == built_id, "match")
        .otherwise("other_id")
    )
    return (
        delivered.withColumnRenamed("id", "file_id")
        .join(built.select("feature", "label", F.col("id").alias("built_id")), ["feature", "label"], "full")
        .select("feature", "line_no", "label", "file_id", "built_id", status.alias("status"))
    )
