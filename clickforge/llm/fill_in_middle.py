"""Rearrange documents for training a model to fill in the middle of a text.

A text is cut at two points that its id decides, and the parts are written with
a marker before each: prefix, suffix, middle (``psm``) or suffix, prefix,
middle (``spm``).  A share of the texts stays as it is (``plain``).

Counting the characters and cutting are regular expressions.  The pattern that
cuts is built per row: two possessive groups of exactly counted characters and
the rest, so one match without backtracking finds all three parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.sources.tables import read_table

#: Markers of the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Characters counted at a time, so that a long text is never split into single ones.
STRIDE = 1000


def count_characters(text: Column) -> Column:
    """Code points of a text: whole strides first, then the characters left over."""
    stride = f"(?s).{{{STRIDE}}}+"
    rest = F.regexp_replace(text, stride, "")
    return (F.regexp_count(text, F.lit(stride)).cast("long") * STRIDE + F.regexp_count(rest, F.lit("(?s).")))


def _quoted(marker: str) -> str:
    return rf"\Q{marker}\E"


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Refuse markers that could be found where a text ends and a marker begins."""
    ends = {m[-k:] for m in markers for k in range(1, len(m))}
    begins = {m[:k] for m in markers for k in range(1, len(m))}
    if len(set(markers)) < 3 or not all(markers) or ends & begins or any("\\E" in m or "$" in m for m in markers):
        raise ValueError(f"markers {markers} must differ, not overlap each other, and hold no $ or \\E")


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
              markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add fim_text, fim_form, fim_length, prefix_chars and middle_chars to ``docs`` (doc_id, text).

    Both cuts, the form and their shares follow from the SHA-256 of the seed and the
    doc_id, so reruns agree and rows with equal ids and texts get equal results.
    Empty texts and texts that hold a marker stay plain; a null text counts as
    empty and a null id as the empty id.  ``fim_length`` counts the code points
    of the text; the two others are null for plain rows.  Columns of these
    names are replaced, all others stay.  An empty table gives an empty result.
    """
    _check_markers(markers)
    docs = docs.drop("fim_text", "fim_form", "fim_length", "prefix_chars", "middle_chars")
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("_digest", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.lit(False)
    for marker in markers:
        marked |= F.contains(text, F.lit(marker))
    plain = (F.col("fim_length") == 0) | marked | (drawn[2] % 100 >= 100 - plain_percent)
    cuts = [drawn[k] % (F.col("fim_length") + 1) for k in (0, 1)]
    prefix, suffix, middle = markers
    parts = F.concat(F.lit("(?s)^(.{"), F.col("prefix_chars").cast("string"), F.lit("}+)(.{"),
                     F.col("middle_chars").cast("string"), F.lit("}+)(.*+)$"))
    order = (F.when(F.col("fim_form") == "psm", f"{prefix}$1{suffix}$3{middle}$2")
             .otherwise(f"{suffix}$3{prefix}$1{middle}$2"))
    return (docs.withColumns({"_digest": digest, "fim_length": count_characters(text)})
            .withColumn("fim_form", F.when(plain, "plain").when(drawn[3] % 100 < spm_percent, "spm").otherwise("psm"))
            .withColumn("prefix_chars", F.when(F.col("fim_form") != "plain", F.least(*cuts)))
            .withColumn("middle_chars", F.when(F.col("fim_form") != "plain", F.greatest(*cuts) - F.least(*cuts)))
            .withColumn("fim_text", F.when(F.col("fim_form") == "plain", text)
                        .otherwise(F.regexp_replace(text, parts, order)))
            .drop("_digest"))


def restore(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of a rearranged one."""
    prefix, suffix, middle = (_quoted(m) for m in markers)
    return (F.when(form == "psm", F.regexp_replace(text, f"(?s)^{prefix}(.*?){suffix}(.*?){middle}(.*+)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(text, f"(?s)^{suffix}(.*?){prefix}(.*?){middle}(.*+)$", "$2$3$1"))
            .otherwise(text))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Lengths, form and checksums of every document's rearranged and restored text."""
    docs = rearrange(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return docs.select("doc_id", F.col("fim_length").alias("n"), F.col("fim_form").alias("form"), "prefix_chars",
                       "middle_chars", F.sha2("fim_text", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("fim_text"), F.col("fim_form")), 256).alias("restored_sha256"))


#: The same result cut by position instead of by pattern (DuckDB).
FILL_IN_MIDDLE_SQL = """
WITH d AS (
  SELECT doc_id, coalesce(text, '') AS t, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS h FROM documents
), k AS (
  SELECT *, ('0x' || h[1:8])::BIGINT % (n + 1) AS x, ('0x' || h[9:16])::BIGINT % (n + 1) AS y,
         CASE WHEN n = 0 OR contains(t, '<P>') OR contains(t, '<S>') OR contains(t, '<M>')
                   OR ('0x' || h[17:24])::BIGINT % 100 >= 90 THEN 'plain'
              WHEN ('0x' || h[25:32])::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM d
), p AS (
  SELECT *, least(x, y) AS a, greatest(x, y) AS b, substr(t, 1, a) AS prefix, substr(t, a + 1, b - a) AS middle,
         substr(t, b + 1) AS suffix
  FROM k
)
SELECT doc_id, n::BIGINT AS n, form, CASE WHEN form <> 'plain' THEN a END::BIGINT AS prefix_chars,
       CASE WHEN form <> 'plain' THEN b - a END::BIGINT AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN t WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(t) AS restored_sha256
FROM p
"""
