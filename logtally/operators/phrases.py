"""An index of word positions, and exact phrase searches in it.

The words of a file form one sequence over all its lines.  The index holds a
row for each word: its file, position and line, and the two words after it.
Each stored part covers the words of some stretches of text and is sorted by
word, so a search skips the row groups without its words.  Up to three words
are found by equality alone; a longer phrase is looked up in pieces of three
that must lie at the right distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.text import word_tokens
from logtally.operators.joins import join_lookup

WORDS = ["word", "second", "third"]
# Bytes of text whose words one task orders and stores, a few hundred megabytes as rows.
_PART_BYTES = 8 << 20


def word_positions(lines: DataFrame, stretch_lines: int = 20_000) -> DataFrame:
    """``(src_file, position, line_no, word)``: every word with its place in the file, from 0.

    Lines are numbered through in stretches, each starting with the count of
    words before it, so no task has to hold or order a whole file.
    """
    stretch = F.floor(F.col("line_no") / stretch_lines).alias("stretch")
    worded = lines.select("src_file", "line_no", stretch, word_tokens("line").alias("words")).where(F.size("words") > 0)
    counts = worded.groupBy("src_file", "stretch").agg(F.sum(F.size("words")).alias("n"))
    in_file = Window.partitionBy("src_file").orderBy("stretch")
    before = counts.select("src_file", "stretch", (F.sum("n").over(in_file) - F.col("n")).alias("before"))
    in_stretch = Window.partitionBy("src_file", "stretch").orderBy("line_no")
    own = F.sum(F.size("words")).over(in_stretch) - F.size("words")
    placed = join_lookup(worded.withColumn("own", own), before, on=["src_file", "stretch"], how="inner")
    words = placed.select("src_file", "line_no", (F.col("before") + F.col("own")).alias("start"), F.posexplode("words").alias("i", "word"))
    return words.select("src_file", (F.col("start") + F.col("i")).alias("position"), "line_no", "word")


def write_phrase_index(lines: DataFrame, path: str, stretch_words: int = 100_000) -> None:
    """Index ``lines`` (``src_file, line_no, line``, each line once) at ``path``, replacing what is there."""
    # The first two words of a stretch also follow the last ones of the stretch before.
    stretch = F.floor(F.col("position") / stretch_words)
    follows = (F.col("position") % stretch_words < len(WORDS) - 1) & (F.col("position") >= stretch_words)
    copies = F.when(follows, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    spread = word_positions(lines).withColumn("stretch", F.explode(copies)).repartition(size // _PART_BYTES + 1, "src_file", "stretch")
    order = Window.partitionBy("src_file", "stretch").orderBy("position")
    followed = spread.select("*", *(F.lead("word", n).over(order).alias(name) for n, name in enumerate(WORDS[1:], 1)))
    index = followed.where(F.col("stretch") == stretch).select(*WORDS, "src_file", "position", "line_no")
    index.sortWithinPartitions(*WORDS, "src_file", "position").write.mode("overwrite").parquet(path)


def find_phrases(index: DataFrame, phrases: DataFrame, col: str = "phrase") -> DataFrame:
    """``(phrase, src_file, n, first_line)``: where each phrase of ``col`` occurs, overlapping places included.

    Phrases are cut into words like the texts; equal ones are searched once,
    and one without words is found nowhere.
    """
    asked = phrases.select(word_tokens(col).alias("words")).where(F.size("words") > 0).distinct()
    size, width = F.size("words"), len(WORDS)
    last = size - width
    offsets = F.when(last <= 0, F.array(F.lit(0))).otherwise(F.array_union(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(width)), F.array(last)))
    pieces = asked.select("words", F.size(offsets).alias("pieces"), F.explode(offsets).alias("offset")).select(
        F.array_join("words", " ").alias("phrase"),
        "pieces",
        "offset",
        F.least(size, F.lit(width)).alias("known"),
        *(F.get("words", F.col("offset") + i).alias(name) for i, name in enumerate(WORDS)),
    )
    found = None
    for known in range(1, width + 1):
        keys = WORDS[:known]
        places = join_lookup(index, pieces.where(F.col("known") == known).select("phrase", "pieces", "offset", *keys), on=keys, how="inner")
        places = places.select("phrase", "src_file", (F.col("position") - F.col("offset")).alias("start"), "line_no", "pieces")
        found = places if found is None else found.unionByName(places)
    whole = found.groupBy("phrase", "src_file", "start", "pieces").agg(F.count("*").alias("hits"), F.min("line_no").alias("line_no")).where("hits = pieces")
    return whole.groupBy("phrase", "src_file").agg(F.count("*").alias("n"), F.min("line_no").alias("first_line"))
