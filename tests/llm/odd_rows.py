"""Small document tables that the tests build."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, n_tokens string, fingerprint string, rank int"


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Texts numbered from 1, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i + 1, t, None, "kept", None, i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


ODD_TEXTS = [None, "", "   \n\t\n ", "one", "one", "ONE", "é ß 中文 😀", "a\x00b", "x " * 3000, "\n\n\n", "tie tie tie tie tie tie"]
