"""Operators over lines of free text and application logs.

``tokenize`` / ``word_count`` use the *word* rule (runs of characters other
than space, TAB, LF, CR, form feed); ``tokenize_space`` / ``word_count_space``
cut at every single space; ``extract_event`` keeps the text before the first
space.  Counting is a plain ``groupBy().count()``: Spark aggregates partially
on the map side, so a hot word costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.text import leading_event, space_tokens, word_tokens
from logtally.operators.joins import join_lookup
from logtally.session import checkpoint_root


def _keep(df: DataFrame, keep: tuple[str, ...] | list[str]) -> list[str]:
    return [c for c in keep if c in df.columns]


def _explode(df: DataFrame, keep: list[str], tokens, name: str) -> DataFrame:
    """One row per array element.

    Tokens are never null, so an outer explode followed by a null filter is
    the plain explode; it stops Spark from inferring a size filter that would
    be pushed ahead of an exchange and tokenise every line twice.
    """
    out = df.select(*keep, F.explode_outer(tokens).alias(name))
    return out.where(F.col(name).isNotNull())


def tokenize(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns plus ``word``."""
    return _explode(df, _keep(df, keep), word_tokens(col), "word")


def tokenize_space(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """One row per space-cut token: the ``keep`` columns plus ``word`` (possibly empty)."""
    return _explode(df, _keep(df, keep), space_tokens(col), "word")


def extract_event(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """Leading event name of each line; lines without one are dropped silently."""
    ev = leading_event(col)
    return df.where(ev.isNotNull()).select(*_keep(df, keep), ev.alias("event"))


def count_by(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per distinct ``key`` as ``(key, n)``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every word."""
    return count_by(tokenize(df, col, keep=()), "word")


def word_count_space(df: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every space-cut token, the empty token included."""
    return count_by(tokenize_space(df, col, keep=()), "word")


def event_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``(event, n)``: lines per leading event name."""
    return count_by(extract_event(df, col, keep=()), "event")


def event_count_by_file(df: DataFrame, col: str = "line", file_col: str = "src_file") -> DataFrame:
    """``(src_file, event, n)``: lines per file and event name."""
    ev = extract_event(df, col, keep=(file_col,))
    return ev.groupBy(file_col, "event").agg(F.count(F.lit(1)).alias("n"))


def word_file_frequency(df: DataFrame, col: str = "line", file_col: str = "src_file") -> DataFrame:
    """``(word, files, n)``: in how many files each word occurs and how often in total.

    Occurrences are first summed per (word, file) with a map-side partial
    aggregate; the second aggregate then sees one row per (word, file).
    """
    per_file = tokenize(df, col, keep=(file_col,)).groupBy("word", file_col).agg(F.count(F.lit(1)).alias("c"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("c").alias("n"))


def file_keywords(df: DataFrame, k: int = 10, col: str = "line", file_col: str = "src_file") -> DataFrame:
    """``(src_file, rank, word, n, files, score)``: the ``k`` words that tell each file best apart.

    ``score`` is the word's occurrences in the file times the logarithm of how
    rare the word is among files; words of every file are left out, and equal
    scores rank by word.  Occurrences are counted once and checkpointed.
    """
    checkpoint_root(df.sparkSession)
    counts = tokenize(df, col, keep=(file_col,)).groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.count_distinct(file_col)).first()[0]
    spread = count_by(counts, "word", "files").where(F.col("files") < total)
    scored = join_lookup(counts, spread, on="word", how="inner").withColumn(
        "score", F.round(F.col("n") * F.log(F.lit(float(total)) / F.col("files")), 6)
    )
    best = Window.partitionBy(file_col).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(file_col, "rank", "word", "n", "files", "score")


def inverted_index_postings(df: DataFrame, col: str = "line", file_col: str = "src_file") -> DataFrame:
    """``(word, src_file)``: one posting per word and file containing it, fully distributed."""
    return tokenize(df, col, keep=(file_col,)).select("word", file_col).distinct()


def inverted_index(df: DataFrame, col: str = "line", file_col: str = "src_file") -> DataFrame:
    """``(word, files)``: the files containing each word, as an ascending array without repeats.

    The array of a word holds every file it occurs in, so one output row grows
    with the number of files; ``inverted_index_postings`` is the row-per-posting
    form for corpora where that list is too long for one row.
    """
    postings = inverted_index_postings(df, col, file_col)
    return postings.groupBy("word").agg(F.array_sort(F.collect_list(file_col)).alias("files"))


def text_file_stats(df: DataFrame, col: str = "line", file_col: str = "src_file") -> DataFrame:
    """Per file: ``lines``, ``blank_lines`` (null or wordless), ``words`` and ``chars`` (code points)."""
    n_words = F.size(word_tokens(col))
    line = F.col(col)
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(line.isNull() | (n_words == 0), F.lit(1))).alias("blank_lines"),
        F.coalesce(F.sum(F.when(line.isNotNull(), n_words)), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(F.char_length(line)), F.lit(0)).cast("bigint").alias("chars"),
    )


def repeated_lines(df: DataFrame, col: str = "line", file_col: str = "src_file") -> DataFrame:
    """``(line, n, files)`` for lines occurring in two or more rows.

    Null, empty and all-space lines are ignored; lines compare as exact text.
    Counting goes through (line, file) first so that a hot boilerplate line is
    reduced on the map side before the shuffle.
    """
    line = F.col(col)
    kept = df.where(line.isNotNull() & (F.rtrim(line) != F.lit("")))
    per_file = kept.groupBy(col, file_col).agg(F.count(F.lit(1)).alias("c"))
    agg = per_file.groupBy(col).agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("files"))
    return agg.where(F.col("n") >= 2).select(line.alias("line"), "n", "files")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent words, ties broken by word ascending.

    ``orderBy().limit()`` is planned as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so nothing large reaches one task.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def event_case_variants(df: DataFrame, col: str = "line") -> DataFrame:
    """Event names written in more than one case form, grouped by their lower-case form.

    Spellings are counted per name first, so the shuffle carries one row per
    (task, spelling) and the final group holds only the distinct spellings.
    """
    per_name = extract_event(df, col, keep=()).groupBy("event").agg(F.count(F.lit(1)).alias("c"))
    groups = per_name.groupBy(F.lower("event").alias("lower_name")).agg(
        F.array_sort(F.collect_list("event")).alias("spellings"),
        F.sum("c").alias("n"),
    )
    return groups.where(F.size("spellings") >= 2)
