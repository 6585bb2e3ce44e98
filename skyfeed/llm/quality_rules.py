"""Rule-based quality filter: text statistics and a learned decision list.

All statistics are Spark SQL expressions over one row, so documents are
filtered where they are read, without Python and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfeed.llm.decision_list import Rule, first_match, learn_rules

#: Word separators, and a character of a word.
_BLANKS, _NOT_BLANK = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
#: What rules may ask for: shares, so that they hold for texts of any length.
RATIOS = ("symbols_per_word", "duplicate_line_share", "repeated_word_share", "word_length",
          "capital_share", "exclamations_per_word", "bars_per_word")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, others: str) -> Column:
    """Characters left when all runs matching ``others`` are taken out."""
    return F.length(F.regexp_replace(text, others, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs more than once."""

    def covered(windows: Column) -> Column:
        at = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(found: Column) -> Column:
            twice = F.filter(found, lambda x, i: (
                F.coalesce(F.get(found, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(found, i + 1)["h"] == x["h"], F.lit(False))))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(_bind(at, positions), start, lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"])

    # The last two windows hold fewer words and equal no other one.
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
                 .otherwise(F.lit(0)))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct ``stats``: counts of a text and the shares of `RATIOS`.  A
    null text counts as an empty one."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, _BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_BLANK))
    per_words = _bind(words, lambda w: F.struct(F.size(w).alias("n_words"),
                                                F.length(F.array_join(w, "")).alias("chars"),
                                                _repeated_words(w).alias("n_repeat_words")))
    per_lines = _bind(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = {"by_word": per_words, "by_line": per_lines,
              "symbols": _count(text, r"[^#*$%&|<>]+"), "capitals": _count(text, r"[^A-Z]+"),
              "exclamations": _count(text, r"[^!]+"), "bars": _count(text, r"[^|]+")}
    # Behind `inline` everything is computed once, however often it is used.
    counted = docs.select("*", F.inline(F.array(F.struct(F.struct(
        *[c.alias(n) for n, c in counts.items()]).alias("stats_raw")))))
    c = lambda name: F.col(f"stats_raw.{name}")
    n_words = F.greatest(c("by_word.n_words"), F.lit(1))
    chars = c("by_word.chars")
    longs = {"n_words": c("by_word.n_words"), "word_chars": chars,
             "n_symbols": c("symbols"), "n_dup_lines": c("by_line.n_dup_lines"),
             "n_repeat_words": c("by_word.n_repeat_words")}
    shares = {"symbols_per_word": c("symbols") / n_words,
              "duplicate_line_share": c("by_line.n_dup_lines") / F.greatest(
                  c("by_line.n_lines"), F.lit(1)),
              "repeated_word_share": c("by_word.n_repeat_words") / n_words,
              "word_length": chars / n_words,
              "capital_share": c("capitals") / F.greatest(chars, F.lit(1)),
              "exclamations_per_word": c("exclamations") / n_words,
              "bars_per_word": c("bars") / n_words}
    return counted.select(*docs.columns, F.struct(
        *[v.cast("bigint").alias(k) for k, v in longs.items()],
        *[v.alias(k) for k, v in shares.items()]).alias("stats"))


def base_failed() -> Column:
    """Too short, or more than half of it inside repeated windows."""
    return ((F.col("stats.n_words") < 50)
            | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words")))


def training_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                    sample: int = 20_000) -> DataFrame:
    """At most ``sample`` labelled ids, chosen by a hash of the id.  Ids whose
    CRC-32 (as text) is a multiple of 5 are held out for measuring."""
    return (labels.select(F.col(id_col).cast("bigint").alias("label_id"),
                          F.col(label_col).cast("int").alias("label"))
            .where("label IN (0, 1) AND crc32(CAST(label_id AS STRING)) % 5 != 0")
            .orderBy(F.xxhash64("label_id"), "label").limit(sample))


def learn_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", sample: int = 20_000) -> list[Rule]:
    """A decision list for low quality, from the statistics of at most
    ``sample`` labelled documents; an empty list when there are none."""
    chosen = F.broadcast(training_labels(labels, sample=sample))  # bounded by ``sample``
    known = (docs.select(F.col(id_col).cast("bigint").alias("label_id"), F.col(text_col))
             .join(chosen, "label_id"))
    rows = (with_statistics(known, text_col).where(~base_failed())
            .select("label_id", "label", *[f"stats.{r}" for r in RATIOS]).collect())
    rows.sort(key=lambda r: (r.label_id, r.label))
    if not rows:
        return []
    return learn_rules({name: np.array([r[name] for r in rows], float) for name in RATIOS},
                       np.array([r.label == 0 for r in rows]))


def apply_quality_rules(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add ``stats``, ``base_failed``, ``rule`` (the first rule met, from 1, or
    0) and ``kept`` to documents; their own columns stay, except ones with these
    names, which are replaced."""
    own = [F.col(c) for c in docs.columns if c not in ("stats", "base_failed", "rule", "kept")]
    judged = with_statistics(docs.select(*own), text_col).withColumn("base_failed", base_failed())
    columns = judged.columns
    ruled = (judged.select("*", *[F.col(f"stats.{r}").alias(f"_{r}") for r in RATIOS])
             .withColumn("rule", first_match([tuple(
                 type(c)(f"_{c.name}", c.above, c.threshold) for c in rule) for rule in rules])))
    return ruled.select(*columns, "rule", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"))
