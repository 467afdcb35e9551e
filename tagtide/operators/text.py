"""Line splitting, tokenization and word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    size,
    split,
    when,
    zeroifnull,
)

from tagtide.functions.words import is_blank, words


def split_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Split text on line feeds into one row per `line`, keeping empty lines and skipping nulls."""
    return df.select(explode(split(text_col, "\n")).alias("line"))


def tokenize(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each line into one row per `word`, with its 1-based `position` in the line."""
    tokens = lines.select(
        *passthrough_cols, posexplode(words("line")).alias("place", "word")
    )
    return tokens.selectExpr(*passthrough_cols, "place + 1 AS position", "word")


def word_counts(lines: DataFrame) -> DataFrame:
    """Return `(word, cnt)` rows. Blank lines are counted in the same pass, under a null `word`."""
    line = col("line")
    tokens = when(is_blank(line), array(lit(None))).otherwise(words(line))
    return (
        lines.select(explode(tokens).alias("word"))
        .groupBy("word")
        .agg(expr("count(*) AS cnt"))
    )


def line_metrics(lines: DataFrame) -> DataFrame:
    """Return a single row with the counts of lines, blank lines and words."""
    return lines.agg(
        count("*").alias("line_count"),
        count_if(is_blank(col("line"))).alias("blank_lines"),
        zeroifnull(F.sum(size(words("line")))).alias("word_count"),
    )
