"""Small made-up documents with the oddities that real tables have."""

from pyspark.sql import DataFrame, SparkSession

PROSE = (
    "The river rose slowly through the night and by morning the lower fields were under water. "
    "Nobody in the village had seen it come so far since the old bridge was built, and the miller "
    "said that it would fall again before the week was out. Children stood on the wall and counted "
    "the planks and barrels that drifted past, while their parents carried chairs and blankets "
    "upstairs in case he was wrong about the weather and the dam above the mill."
)

TEXTS = [
    (1, PROSE),
    (2, PROSE + " Later it did."),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "one"),
    (7, "spam and eggs " * 400),
    (8, PROSE),
    (9, "Été à Paris — naïve 漢字 🙂 <|endoftext|> a  b\n\n c"),
    (9, "Été à Paris — naïve 漢字 🙂 <|endoftext|> a  b\n\n c"),
    (10, "word " * 30_000),
]


def documents(spark: SparkSession, texts=TEXTS) -> DataFrame:
    """(doc_id, text) with further columns whose names the operators use themselves."""
    rows = [(i, t, "x", "y", 1, 2.0, True, "z") for i, t in texts]
    names = "doc_id long, text string, quality string, spans string, piece int, fingerprint double, kept boolean, matches string"
    return spark.createDataFrame(rows, names)


def empty(spark: SparkSession) -> DataFrame:
    return documents(spark, []).limit(0)
