"""Token and character counts over lines of text feeds.

Tokens are the pieces between single delimiters (a space by default), kept
as exact text: case, punctuation and Unicode are not normalised, and empty
tokens between doubled delimiters count.  Character counts take every Unicode
code point, spaces and tabs included.

Word use is skewed and a few lines hold thousands of tokens; counting is a
``groupBy().count()`` whose map-side partial aggregate absorbs both, so no
single reducer receives the raw occurrences of a frequent token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.text import code_points, split_tokens
from clickforge.operators.ranking import first_n
from clickforge.sources.tables import read_table


def tokens(lines: DataFrame, line_col: str = "line", delimiter: str = " ",
           keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence (column ``word``), with the ``keep`` columns."""
    return lines.select(*(keep or []), F.explode(split_tokens(F.col(line_col), delimiter)).alias("word"))


def characters(lines: DataFrame, line_col: str = "line",
               keep: list[str] | None = None) -> DataFrame:
    """One row per code point occurrence (column ``char``)."""
    return lines.select(*(keep or []), F.explode(code_points(F.col(line_col))).alias("char"))


def word_count(lines: DataFrame, line_col: str = "line", delimiter: str = " ") -> DataFrame:
    """Occurrences of every distinct token."""
    return tokens(lines, line_col, delimiter).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def char_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every distinct character (code point)."""
    return characters(lines, line_col).groupBy("char").agg(F.count(F.lit(1)).alias("count"))


def word_frequency_map(lines: DataFrame, group_col: str = "source_file",
                       line_col: str = "line", delimiter: str = " ") -> DataFrame:
    """Per group, one map from token to count; a group without tokens gets an empty map.

    Tokens are counted per (group, token) before the map is built, so a
    map holds one entry per distinct token of its group.  Two maps merge by
    adding counts per token (``merge_frequency_maps``).

    One pass over the lines: a line without tokens yields a single null
    token (``explode_outer``), so a group made only of such lines still
    reaches the map step, where null tokens are left out.
    """
    occurrences = lines.select(
        group_col, F.explode_outer(split_tokens(F.col(line_col), delimiter)).alias("word"))
    counts = occurrences.groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("n"))
    entries = F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "n")))
    return counts.groupBy(group_col).agg(
        F.map_from_entries(entries).cast("map<string,bigint>").alias("freq"))


def merge_frequency_maps(left, right):
    """Column expression adding two token-count maps key by key."""
    return F.map_zip_with(left, right,
                          lambda _k, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in code point order."""
    top = first_n(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return top.select("pos", "word", "count")


def first_lines(lines: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` lines in (source_file, line_no) order with their position."""
    top = first_n(lines.select("source_file", "line_no", "line"),
                  [F.col("source_file").asc(), F.col("line_no").asc()], n)
    return top.select("pos", "source_file", "line_no", "line")


def write_counts_tsv(counts: DataFrame, path: str, key: str = "word") -> None:
    """Write ``key<TAB>count`` lines."""
    counts.select(F.concat(F.col(key), F.lit("\t"), F.col("count").cast("string"))
                  .alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def pair_lines(counts: DataFrame, key: str = "word") -> DataFrame:
    """Render (key, count) pairs as ``(key,count)`` text lines."""
    return counts.select(F.format_string("(%s,%d)", F.col(key), F.col("count")).alias("value"))


def load_lines(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "text_lines", columns or ["source_file", "line_no", "line"])


# Jobs over a table folder.

def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, also written as tab-separated text."""
    from clickforge.session import work_dir
    from clickforge.sinks.snapshot import store_and_reload

    counts = store_and_reload(word_count(load_lines(spark, folder, ["line"])),
                              work_dir(spark, "word_count_rows"))
    write_counts_tsv(counts, work_dir(spark, "word_count"))
    return counts


def run_char_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every character (code point) over all text lines."""
    return char_count(load_lines(spark, folder, ["line"]))


def run_word_frequency_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file, one mergeable map from token to count."""
    return word_frequency_map(load_lines(spark, folder, ["source_file", "line"]))


def run_word_count_top_k(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty most frequent tokens, ties by token."""
    return top_words(word_count(load_lines(spark, folder, ["line"])), k)


def run_first_text_lines(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first three lines of the text feeds in file and line order."""
    return first_lines(load_lines(spark, folder), n)


def run_pair_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts written as ``(word,count)`` lines and read back."""
    from clickforge.session import work_dir
    from clickforge.sinks.text import write_lines
    from clickforge.sources.files import read_lines

    path = work_dir(spark, "word_pairs")
    write_lines(pair_lines(word_count(load_lines(spark, folder, ["line"]))), path)
    return read_lines(spark, path)


def run_word_count_sequence_file(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts written as a sequence file of (text, int) and read back."""
    from clickforge.session import work_dir
    from clickforge.sinks.text import write_sequence_file
    from clickforge.sources.files import read_sequence_file

    path = work_dir(spark, "word_count_seq")
    write_sequence_file(word_count(load_lines(spark, folder, ["line"])), path, "word", "count")
    return read_sequence_file(spark, path, "word string, count bigint")


# Reference SQL (DuckDB) over views named after the tables.
TOKENS_SQL = r"""
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks, source_file
  FROM text_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(toks) AS word FROM ({TOKENS_SQL}) t) w GROUP BY word
"""

CHAR_COUNT_SQL = r"""
SELECT c AS char, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, '')) AS c FROM text_lines WHERE line <> '') t
GROUP BY c
"""

WORD_COUNT_TOP_K_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INTEGER AS pos, word, count
FROM ({WORD_COUNT_SQL}) c
ORDER BY count DESC, word ASC LIMIT 20
"""

FIRST_TEXT_LINES_SQL = """
SELECT (row_number() OVER (ORDER BY source_file, line_no))::INTEGER AS pos,
       source_file, line_no, line
FROM text_lines ORDER BY source_file, line_no LIMIT 3
"""

PAIR_TEXT_SINK_SQL = f"""
SELECT '(' || word || ',' || count::VARCHAR || ')' AS value FROM ({WORD_COUNT_SQL}) c
"""

WORD_FREQUENCY_MAP_SQL = f"""
SELECT f.source_file,
       coalesce(map_from_entries(list({{'k': word, 'v': n}}) FILTER (WHERE word IS NOT NULL)),
                MAP()) AS freq
FROM (SELECT DISTINCT source_file FROM text_lines) f
LEFT JOIN (
  SELECT source_file, word, count(*)::BIGINT AS n
  FROM (SELECT source_file, unnest(toks) AS word FROM ({TOKENS_SQL}) t) w
  GROUP BY ALL
) c ON c.source_file = f.source_file
GROUP BY f.source_file
"""
