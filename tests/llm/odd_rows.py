"""Small tables with odd rows, made up for these tests."""

LONG = "Lorem ipsum dolor sit amet consectetur. " * 3000
PLAIN = "the quick brown fox jumps over the lazy dog and then sleeps in the warm sun all day long"


def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, ties, a null source, and columns with clashing names."""
    rows = [(1, PLAIN, "a", "en"), (2, PLAIN, "a", "en"), (3, PLAIN.upper() + " now", "b", "en"), (4, None, "b", None),
            (5, "", None, "en"), (6, " \t\n ", "b", "fr"), (7, LONG, "a", "en"), (8, "two words", None, "en"),
            (8, "two words", None, "en"), (9, "été 漢字 😀 ×", "c", "fr"), (10, "x" * 5000, "c", "de")]
    clash = "0 AS size, 'k' AS key, true AS kept, 1 AS block, 2 AS doc, 'u' AS unit, 'c' AS cluster, 0.5D AS quality, 3 AS row"
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    return docs.selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars", clash.replace(", ", " , ").split(" , ")[0],
                           *clash.split(", ")[1:])


def empty_documents(spark):
    return odd_documents(spark).limit(0)
