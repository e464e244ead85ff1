"""Name keys and cross-source matching."""

import unicodedata

from pyspark.sql import functions as F

from turfstat.functions.text import normalize_name

SCOPE = ["snapshot_id", "league", "season"]


def test_name_key_folds_accents_case_and_punctuation(spark):
    decomposed = unicodedata.normalize("NFD", "Jos\u00e9 \u00d8deg\u00e5rd")
    df = spark.createDataFrame([("José  Ødegård",), ("jose odegard",), (decomposed,), ("Kim O'Dell-Ray.",)], "n string")
    keys = [r.k for r in df.select(normalize_name(F.col("n")).alias("k")).collect()]
    assert keys == ["jose odegard", "jose odegard", "jose odegard", "kim odell-ray"]
