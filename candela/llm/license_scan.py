"""License detection by ordered signature rules.

Texts are normalised to lower-case words with single spaces. Only a text that holds one of
the rules' keywords goes further, and only against the rules whose keyword it holds. Every
match becomes an interval with the rule's priority; an interval inside another of the same
or a stronger priority is suppressed, so ``licensed under the Apache License 2.0`` counts
once, as that. All of it happens inside the row: no shuffle, and no text limits.

Beside the rules, plain mentions of four licenses are counted by word position (``n_base``,
``first_word``, ``last_word``); their labels always stay.

Defined cases: a null or empty text has no words, no labels and score 0; repeated rows are
scanned each on their own; other columns pass through, and result columns replace input
columns of the same name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.columns import bind, read_corpus
from candela.llm.license_rules import signature_rules

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PLAIN_MENTIONS = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}


def normalized_words(text: Column) -> Column:
    """Lower-case words, each with one space before it and one after the last; or ``''``."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, " "))
    return F.when(plain == "", "").otherwise(F.concat(F.lit(" "), plain, F.lit(" ")))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def plain_mentions(norm: Column) -> Column:
    """Number and first and last word position of the plain mentions in ``norm``."""
    before = " (?=(?:" + "|".join(PLAIN_MENTIONS) + ") )"
    n_words = F.greatest(_spaces(norm) - 1, F.lit(0))

    def facts(pieces: Column) -> Column:
        n = (F.size(pieces) - 1).cast("long")
        return F.struct(
            n_words.alias("n_words"), n.alias("n_base"),
            F.when(n > 0, _spaces(pieces[0])).alias("first_word"),
            F.when(n > 0, n_words - _spaces(F.element_at(pieces, -1))).alias("last_word"),
        )

    return bind(F.split(norm, before, -1), facts)


def mention_labels(norm: Column) -> Column:
    found = [F.when(F.contains(norm, F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PLAIN_MENTIONS.items()]
    return F.array_compact(F.array(*found))


def rule_table() -> Column:
    return F.array(*[
        F.struct(
            F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(priority).alias("priority"),
            F.lit(confidence).alias("confidence"), F.lit(f" (?:{pattern})(?= )").alias("pattern"),
        )
        for label, keyword, priority, confidence, pattern in signature_rules()
    ])


def rule_matches(norm: Column, rule: Column) -> Column:
    """Intervals of all matches of one rule: offsets follow from the pieces between them."""
    found = F.regexp_extract_all(norm, rule["pattern"], F.lit(0))
    pieces = F.split(norm, rule["pattern"], -1)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["pieces"])
        end = start + F.length(x["found"])
        hit = F.struct(
            start.alias("start"), (-end).alias("neg_end"), rule["priority"].alias("priority"),
            rule["confidence"].alias("confidence"), rule["label"].alias("label"),
        )
        return F.struct(end.alias("at"), F.concat(state["hits"], F.array(hit)).alias("hits"))

    def intervals(found: Column) -> Column:
        zipped = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("pieces"), found.alias("found"))
        empty = F.array().cast("array<struct<start:int,neg_end:int,priority:int,confidence:double,label:string>>")
        return F.aggregate(
            zipped, F.struct(F.lit(0).alias("at"), empty.alias("hits")), add, lambda state: state["hits"]
        )

    return bind(found, intervals)


def resolved(hits: Column) -> Column:
    """Labels and best confidence of the intervals that no other one suppresses.

    Intervals come by start, longest first, so one that contains another precedes it; the
    furthest end seen so far for each priority decides in a single pass.
    """

    def add(state: Column, hit: Column) -> Column:
        end, priority = -hit["neg_end"], hit["priority"]
        reach = F.when(priority == 1, state["end1"]).when(
            priority == 2, F.greatest(state["end1"], state["end2"])
        ).otherwise(F.greatest(state["end1"], state["end2"], state["end3"]))
        stands = end > reach
        return F.struct(
            *[F.greatest(state[f"end{p}"], F.when(priority == p, end).otherwise(0)).alias(f"end{p}") for p in (1, 2, 3)],
            F.when(stands, F.array_union(state["labels"], F.array(hit["label"]))).otherwise(state["labels"]).alias("labels"),
            F.when(stands, F.greatest(state["score"], hit["confidence"])).otherwise(state["score"]).alias("score"),
        )

    start = F.struct(
        *[F.lit(0).alias(f"end{p}") for p in (1, 2, 3)],
        F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"),
    )
    return F.aggregate(F.sort_array(hits), start, add, lambda s: F.struct(s["labels"].alias("labels"), s["score"].alias("score")))


def scanned_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows with ``n_words, n_base, first_word, last_word, base_labels, labels, score``."""
    keywords = sorted({rule[1] for rule in signature_rules()})
    gate = F.col("_norm").rlike(" (?:" + "|".join(keywords) + ")")

    def detections(norm: Column) -> Column:
        possible = F.filter(rule_table(), lambda rule: F.contains(norm, rule["keyword"]))
        return resolved(F.flatten(F.transform(possible, lambda rule: rule_matches(norm, rule))))

    none = F.struct(F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    found = docs.withColumn("_norm", normalized_words(F.col(text))).withColumns({
        "_plain": bind(F.col("_norm"), plain_mentions),
        "_base": mention_labels(F.col("_norm")),
        "_rules": F.when(gate, bind(F.col("_norm"), detections)).otherwise(none),
    })
    joined = {
        "n_words": F.col("_plain.n_words"), "n_base": F.col("_plain.n_base"),
        "first_word": F.col("_plain.first_word"), "last_word": F.col("_plain.last_word"),
        "base_labels": F.array_join(F.array_sort(F.array_distinct("_base")), ","),
        "labels": F.array_join(F.array_sort(F.array_union("_base", "_rules.labels")), ","),
        "score": F.greatest(F.col("_rules.score"), F.when(F.size("_base") > 0, F.lit(0.7)).otherwise(F.lit(0.0))),
    }
    return found.withColumns(joined).drop("_norm", "_plain", "_base", "_rules")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions and labels of every document."""
    return scanned_documents(read_corpus(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
