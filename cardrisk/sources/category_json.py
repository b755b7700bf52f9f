"""Reader for the merchant category lookup, which is stored as a single JSON object."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit, ltrim


def read_category_codes(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``(code, label)`` row per entry in the JSON object. Malformed JSON fails the job.

    The object is parsed as a map, so its keys become row values instead of thousands of columns.
    """
    json_text = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    labels_by_code = from_json(json_text, "map<string,string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        explode(labels_by_code).alias("code", "label")
    )
