"""Rows that every text operator must cope with."""

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


def documents(spark, texts, ids=None, lang=None, source=None):
    """A documents table of made-up texts, with ids from 0 unless given."""
    ids = range(len(texts)) if ids is None else ids
    lang, source = lang or [None] * len(texts), source or [None] * len(texts)
    return spark.createDataFrame(
        [(i, t, a, s, None if t is None else len(t)) for i, t, a, s in zip(ids, texts, lang, source)], SCHEMA)


#: Made-up odd texts: null, empty, blanks, one long word, other alphabets, control characters, repeats.
ODD = [None, "", "   \n\t ", "x" * 70_000, "漢字 étéß \U0001f600", "a\x00b \x1c c", "one", "one", "one\n\none",
       "the cat. " * 3000]


def with_clashing_columns(df):
    """The same rows with columns named like those that operators make."""
    from pyspark.sql import functions as F

    for name in ("score", "n_words", "key", "size", "kept", "n_tokens", "component_id", "fingerprint", "toxic"):
        df = df.withColumn(name, F.lit("clash"))
    return df
