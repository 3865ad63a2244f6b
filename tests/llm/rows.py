"""Small tables of documents for the tests, all made up."""

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, size int, fingerprint string, _text string"


def documents(spark, rows):
    """Rows of (doc_id, text[, source[, lang]]), with further columns whose names operators use themselves."""
    full = [(r[0], r[1], r[3] if len(r) > 3 else None, r[2] if len(r) > 2 else None, "x", 1, "y", "z") for r in rows]
    return spark.createDataFrame(full, SCHEMA)
