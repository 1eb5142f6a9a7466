"""Quality rules for documents, compiled from a table of thresholds into one projection.

Everything is measured with built-in functions on the document's own row, so
the rules run inside the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorflow.llm.documents import BLANKS, free_name, read_documents
from sensorflow.llm.spans import let

WINDOW_WORDS = 8

#: Languages whose function words are listed; texts in others are not judged by them.
LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of these languages.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "be", "as", "by", "are", "this", "from", "a", "on", "at",
    "der", "die", "das", "und", "den", "dem", "von", "zu", "mit", "sich", "auf", "nicht", "ein", "eine", "als", "ist", "im", "des",
    "le", "la", "les", "et", "un", "une", "du", "que", "pour", "par", "dans", "au", "est", "elle", "qui", "avec", "sur",
    "el", "los", "las", "de", "y", "en", "se", "del", "con", "su", "no", "al", "lo", "para", "una", "es",
)

#: Measure, least and greatest value allowed; None: no limit.  The ratios are 0 for texts without words.
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("words", 20, None),
    ("repeated_words_per_word", None, 0.3),
    ("echoed_words_per_word", None, 0.2),
    ("chars_per_word", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("stop_words_per_word", 0.05, None),
    ("duplicate_lines_per_line", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW_WORDS`` words found at least twice in the text."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))))

    def repeated_starts(found: Column) -> Column:
        def among(ordered: Column) -> Column:
            same = lambda x, i: F.coalesce(x["hash"] == F.get(ordered, i)["hash"], F.lit(False))
            twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.array_sort(F.transform(twice, lambda x: x["at"]))
        return let(F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), among)

    def covered(starts: Column) -> Column:
        fresh = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS))))
        return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)

    repeated = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), let(repeated_starts(found), covered)).otherwise(0)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW_WORDS, let(let(hashes, windows), repeated)).otherwise(0)


def _counts(text: Column) -> Column:
    """Struct of everything counted in a text."""
    body = F.btrim(text, F.lit(BLANKS))
    words = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, r"[\x20\x09-\x0D]+", -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    of_words = let(words, lambda w: F.struct(
        F.size(w).alias("n"), _repeated_words(w).alias("repeated"), F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).alias("stop"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("echoed")))  # equal to the word before
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    return let(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda n: F.struct(*(count.cast("long").alias(name) for name, count in {
        "n_words": n["words"]["n"], "word_chars": F.char_length(F.translate(text, BLANKS, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", "")),
        "n_lines": n["lines"]["n"], "n_dup_lines": n["lines"]["repeated"], "n_repeat_words": n["words"]["repeated"],
        "n_stop_words": n["words"]["stop"], "n_echoed_words": n["words"]["echoed"]}.items())))


def _failed(counts: Column, listed: Column) -> Column:
    """Names of the rules that a text with these counts breaks; ``listed`` says if its language has stop words here."""
    per = lambda part, whole: F.when(counts[whole] > 0, counts[part] / counts[whole]).otherwise(0.0)
    values = {"words": counts["n_words"], "repeated_words_per_word": per("n_repeat_words", "n_words"),
              "echoed_words_per_word": per("n_echoed_words", "n_words"),
              "chars_per_word": per("word_chars", "n_words"), "symbols_per_word": per("n_symbols", "n_words"),
              "stop_words_per_word": F.when(listed, per("n_stop_words", "n_words")), "duplicate_lines_per_line": per("n_dup_lines", "n_lines")}
    broken = []
    for name, least, most in THRESHOLDS:
        if least is not None:
            broken.append(F.when(values[name] < least, F.lit(name)))
        if most is not None:
            broken.append(F.when(values[name] > most, F.lit(name)))
    return F.array_compact(F.array(*broken))


def measured(docs: DataFrame, text_col: str = "text", into: str = "measured", lang_col: str = "lang") -> DataFrame:
    """``docs`` with a struct ``into`` of ``counts`` and of ``failed``, the names of the rules that the text breaks.

    A null text counts as empty; texts of any length are measured whole.  Stop
    words count only for :data:`LANGUAGES` in ``lang_col``, or for every text if
    there is no such column.  The struct is one expression, so a filter on
    it that moves towards the scan still counts each text once.
    """
    counts = let(F.coalesce(text_col, F.lit("")), _counts)
    listed = F.coalesce(F.col(lang_col).isin(*LANGUAGES), F.lit(False)) if lang_col in docs.columns else F.lit(True)
    return docs.withColumn(into, let(counts, lambda n: F.struct(n.alias("counts"), _failed(n, listed).alias("failed"))))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that break no rule, with their columns unchanged."""
    name = free_name("measured", docs)
    return measured(docs, text_col, name).where(F.size(F.col(f"{name}.failed")) == 0).select(*docs.columns)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document; ``base_failed`` marks those too short or too repetitive to judge further."""
    m = lambda name: F.col(f"measured.counts.{name}")
    base = (m("n_words") < 20) | (100 * m("n_repeat_words") > 30 * m("n_words"))
    return measured(read_documents(spark, tables_dir).select("doc_id", "text", "lang")).select(
        "doc_id", *(m(c).alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base.alias("base_failed"), (~base & (F.size("measured.failed") == 0)).alias("kept"),
        m("n_stop_words").alias("n_stop_words"), m("n_lines").alias("n_lines"), F.col("measured.failed").alias("failed"))
