"""Likely catalog songs for plays whose artist or title is spelled differently.

Two names with at most two edits between them agree in at least one of three
parts: if the catalog's name (artist and title as one text) is cut into three,
one part stands unchanged in the play's name, at most two places away. So each
catalog name is indexed by its three parts, each play's name is looked up by all
parts that it can share with names of a similar length, and only names that
meet are compared letter by letter.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDITS = 2
PARTS = EDITS + 1


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower case, composed accents, no spaces at the ends."""
    return names.map(lambda x: unicodedata.normalize("NFC", x.lower()).strip(" "), na_action="ignore")


def _part(text: Column, size: Column, number: Column, moved: Column) -> tuple[Column, Column, Column]:
    """Part `number` of a text of `size` characters, looked for in `text` at its place plus `moved`: (start, length, key)."""
    start = F.floor(number * size / PARTS)
    length = F.floor((number + 1) * size / PARTS) - start
    return start + moved, length, F.xxhash64(size, number, F.substring(text, (start + moved + 1).cast("int"), length.cast("int")))


def _names(df: DataFrame, artist: str, title: str) -> DataFrame:
    """`df` with both names in plain form, and together as one text."""
    plain = df.select("*", plain_name(artist).alias(f"{artist}_plain"), plain_name(title).alias(f"{title}_plain"))
    return plain.withColumn(f"{title}_both", F.concat(f"{artist}_plain", F.lit("\n"), f"{title}_plain"))


def suggest_catalog_matches(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """The nearest catalog names of each distinct (artist, song) of `unmatched`, if they are at most `EDITS` edits away.

    Edits are inserted, deleted or replaced characters of artist and title
    together; case, composed or decomposed accents and outer spaces don't count.
    Returns artist, song, artist_name, title, distance and plays (rows of the pair).
    """
    asked = unmatched.where("artist IS NOT NULL AND song IS NOT NULL").groupBy("artist", "song").agg(F.count("*").alias("plays"))
    songs = catalog.where("artist_name IS NOT NULL AND title IS NOT NULL").select("artist_name", "title").distinct()
    asked, songs = _names(asked, "artist", "song"), _names(songs, "artist_name", "title")
    numbers = lambda a, b: F.explode(F.sequence(F.lit(a), F.lit(b)))
    index = songs.select("*", F.char_length("title_both").cast("long").alias("size"), numbers(0, PARTS - 1).alias("number"))
    index = index.select("*", _part(F.col("title_both"), F.col("size"), F.col("number"), F.lit(0))[2].alias("key")).drop("size", "number", "title_both")
    own = F.char_length("song_both").cast("long")
    tries = asked.select("*", numbers(-EDITS, EDITS).alias("longer")).select("*", numbers(0, PARTS - 1).alias("number")).select("*", numbers(-EDITS, EDITS).alias("moved"))
    start, length, key = _part(F.col("song_both"), own + F.col("longer"), F.col("number"), F.col("moved"))
    tries = tries.where((own + F.col("longer") > 0) & (start >= 0) & (start + length <= own)).select("artist", "song", "plays", "artist_plain", "song_plain", key.alias("key"))
    far = lambda a, b: F.levenshtein(F.col(a), F.col(b), EDITS)
    met = tries.join(index, "key").select("*", far("artist_plain", "artist_name_plain").alias("in_artist"), far("song_plain", "title_plain").alias("in_title"))
    near = met.where((F.col("in_artist") >= 0) & (F.col("in_title") >= 0) & (F.col("in_artist") + F.col("in_title") <= EDITS))
    best = near.groupBy("artist", "song", "plays", (F.col("in_artist") + F.col("in_title")).alias("distance")).agg(F.collect_set(F.struct("artist_name", "title")).alias("names"))
    nearest = best.groupBy("artist", "song", "plays").agg(F.min("distance").alias("distance"), F.min_by("names", "distance").alias("names"))
    return nearest.select("artist", "song", "plays", "distance", F.explode("names").alias("name")).select("artist", "song", "name.*", "distance", "plays")
