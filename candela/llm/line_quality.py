"""Line-first quality rules: drop bad lines, then documents that lost too much.

Every line of a text is judged on its own by rules for punctuation, navigation and
boilerplate. Lines that fail are removed; a document is rejected when the removed lines
held more than ``max_loss`` of its characters, when it is too short, or when most of its
words stand in repeated passages. Lines and words are arrays inside the row, so the whole
operator is one pass over the table without a shuffle, and a long or hot source costs no
more than its own text.

Defined cases: a null or empty text has no words and is rejected; blank lines are neither
judged nor counted as loss; repeated rows each get their own verdict; all other columns
pass through, and result columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.columns import WORD_CHARACTER, bind, carried, read_corpus, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOSS = 0.4
SYMBOLS = r"[#*$%&|<>]"

# Lines that a site puts on every page rather than in its articles.
BOILERPLATE = (
    r"(?i)^\W*(all rights reserved|accept (all )?cookies|we use cookies|terms (of (use|service)|and conditions)"
    r"|privacy policy|click here|read more|share (this|on)|subscribe( now| to)|sign (in|up)|log ?in"
    r"|skip to (main )?content|back to top|enable javascript|page \d+ of \d+)\b[^.]{0,60}[.!]?\s*$"
)
# A word said four times in a row. Java's matcher nests once per repetition, so none is open-ended.
STUTTER = r"(?<!\S)(\S++)\s++\1\s++\1\s++\1(?!\S)"


def _matches(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _count(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character), F.lit("")))


def fails_punctuation(line: Column) -> Column:
    """Symbols instead of sentences, an exclamation after every other word, or shouting."""
    size = F.length(line)
    n_words = _count(line, " ") + 1
    symbols = _matches(line, r"[#*$%&<>]") * 10 > size
    exclaimed = _count(line, "!") * 2 > n_words
    shouted = (n_words >= 4) & (line == F.upper(line)) & (line != F.lower(line))
    return symbols | ((n_words >= 4) & exclaimed) | shouted


def fails_navigation(line: Column) -> Column:
    """A menu: at least three separators, with no more than three words to each."""
    separators = _matches(line, r"[|»›•]")
    n_words = _count(line, " ") + 1
    return (separators >= 3) & (separators * 5 >= n_words)


def stuttered_characters(line: Column) -> Column:
    """Characters in runs of at least four equal words, white space between them included."""
    def runs(pieces: Column) -> Column:  # words with the white space behind them
        def closed(run: Column) -> Column:
            return run["total"] + F.when(run["n"] >= 4, run["size"] - run["gap"]).otherwise(0)

        def add(run: Column, piece: Column) -> Column:
            goes_on = piece["word"] == run["word"]
            return F.struct(
                piece["word"].alias("word"), F.when(goes_on, run["n"] + 1).otherwise(1).alias("n"),
                (F.when(goes_on, run["size"]).otherwise(0) + piece["size"]).alias("size"),
                (piece["size"] - F.length(piece["word"])).alias("gap"),
                F.when(goes_on, run["total"]).otherwise(closed(run)).alias("total"),
            )

        none = F.lit(0)
        start = F.struct(F.lit("").alias("word"), none.alias("n"), none.alias("size"), none.alias("gap"), none.alias("total"))
        return F.aggregate(pieces, start, add, closed)

    pieces = F.transform(F.split(line, r"(?<=\s)(?=\S)"), lambda piece: F.struct(
        F.regexp_replace(piece, r"\s++$", "").alias("word"), F.length(piece).alias("size")
    ))
    return F.when(line.rlike(STUTTER), bind(pieces, runs)).otherwise(0)


def fails_boilerplate(line: Column) -> Column:
    """A stock phrase that is the whole line, or mostly words said over and over."""
    return line.rlike(BOILERPLATE) | (stuttered_characters(line) * 2 > F.length(line))


def line_passes(line: Column) -> Column:
    return ~(fails_punctuation(line) | fails_navigation(line) | fails_boilerplate(line))


def repeated_window_words(words_array: Column, width: int = 3) -> Column:
    """Words that stand in a ``width``-word window found at least twice in the text.

    Windows are compared by 64-bit hash. Only a text with a repeated window pays for
    sorting them; the starts found are then merged into covered words.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(placed: Column) -> Column:
            again = F.filter(
                placed,
                lambda x, j: F.coalesce(x["h"] == F.get(placed, j - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(placed, j + 1)["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        return F.aggregate(
            bind(placed, starts),
            F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total")),
            lambda acc, i: F.struct(
                i.alias("last"), (acc["total"] + F.least(F.lit(width), i - acc["last"])).alias("total")
            ),
            lambda acc: acc["total"],
        )

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[w[i + k] for k in range(width)])
        )

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return bind(
        words_array, lambda w: F.when(F.size(w) > width, bind(windows(w), counted)).otherwise(0)
    ).cast("long")


def judged_documents(docs: DataFrame, text: str = "text", max_loss: float = MAX_LOSS) -> DataFrame:
    """All rows with the text's measures, ``clean_text`` (failed lines removed) and ``kept``.

    Added columns: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``lost_share`` (characters in removed lines over all in lines with a word),
    ``base_failed``, ``kept`` and ``clean_text``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n", -1)

    def line_facts(lines: Column) -> Column:
        spoken = F.filter(lines, lambda line: line.rlike(WORD_CHARACTER))
        kept = F.filter(lines, lambda line: ~line.rlike(WORD_CHARACTER) | line_passes(line))
        return F.struct(
            bind(spoken, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join(lines, "")).alias("all_chars"),
            bind(kept, lambda x: F.struct(
                F.length(F.array_join(x, "")).alias("chars"), F.array_join(x, "\n").alias("text")
            )).alias("kept"),
        )

    def word_facts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        )

    measured = docs.withColumns({
        "_lines": bind(lines, line_facts),
        "_words": bind(words(body), word_facts),
        "n_symbols": _matches(body, SYMBOLS).cast("long"),
    })
    n_words, repeated = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    lost = (F.col("_lines.all_chars") - F.col("_lines.kept.chars")) / F.greatest(F.col("_lines.all_chars"), F.lit(1))
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return measured.withColumns({
        "n_words": n_words,
        "word_chars": F.col("_words.word_chars"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": repeated,
        "lost_share": lost,
        "base_failed": failed,
        "kept": ~failed & (lost <= max_loss),
        "clean_text": F.col("_lines.kept.text"),
    }).drop("_lines", "_words")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines, in the input's columns."""
    kept = judged_documents(carried(docs, "text")).filter("kept")
    columns = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[columns.get(c, F.col(f"_row.{c}")).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judged_documents(read_corpus(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_share",
    )
