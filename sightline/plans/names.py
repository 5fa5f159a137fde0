"""Names that are probably another name, misspelt."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_FIELDS = ["Observer", "Common_Name", "Scientific_Name"]
MAX_DISTANCE = 2


def _shortened(text: Column) -> Column:
    """The text without each of its characters in turn."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))


def likely_misspelt_names(obs: DataFrame) -> DataFrame:
    """Pairs of names in use that differ by at most ``MAX_DISTANCE`` characters, the rarer one first.

    Letter case and Unicode form don't count as differences. Two texts so close
    become equal when at most that many characters are taken out of each, so names
    meet by what is left of them, and only those that meet are compared.
    """

    def compared(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFC", name.lower()))

    used = obs.select(NAME_FIELDS).unpivot([], NAME_FIELDS, "field", "name").dropna().groupBy("field", "name").agg(F.count(F.lit(1)).alias("rows"))
    names = used.withColumn("text", F.pandas_udf(compared, "string")("name"))
    left = shorter = F.array("text")
    for _ in range(MAX_DISTANCE):
        shorter = F.array_distinct(F.flatten(F.transform(shorter, _shortened)))
        left = F.concat(left, shorter)
    meeting = names.withColumn("left", F.explode(F.array_distinct(left)))
    a, b = (meeting.select("field", "left", F.struct("rows", "name", "text").alias(side)) for side in ("a", "b"))
    pairs = a.join(b, ["field", "left"]).where("a.rows < b.rows or a.rows = b.rows and a.name < b.name").select("field", "a", "b").distinct()
    distance = F.levenshtein("a.text", "b.text").alias("distance")
    found = pairs.select("field", F.col("a.name").alias("name"), F.col("b.name").alias("likely_name"), distance, F.col("a.rows").alias("name_rows"), F.col("b.rows").alias("likely_rows"))
    return found.where(F.col("distance") <= MAX_DISTANCE)
