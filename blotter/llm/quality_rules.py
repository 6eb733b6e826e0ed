"""Quality rules whose cutoffs carry a statistical guarantee.

Fixed base rules reject texts of a few words and texts that repeat
themselves. Further rules measure a text (symbols for each word, repeated
lines, repeated words, length of words) and reject it above a cutoff. The
cutoffs come from labelled documents. For each language they are tightened in
a fixed order: rule by rule, each from its highest cutoff to its lowest. A
step that finds no further bad document is left out. After each step an exact
binomial test asks whether all rules together reject at most
``max_false_rejects`` of the good documents, and the last step that passes
counts. Rejections only grow along the order, so one error probability covers
all steps of a language; ``alpha`` is shared among the languages. Steps are
left out by looking at bad documents alone and the tests count good ones, so
every labelled document serves as holdout.

By default a language needs 459 good documents for its first cutoff; with
fewer, even no wrong rejection at all proves too little.

Null texts count as empty and are rejected. Languages outside ``languages``
(null included) share one stratum. Repeated rows are judged alike. Without
labels only the base rules decide. Extra columns pass through ``keep_good``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import NOT_SPACE, SHINGLE_WORDS, let, shingles, words

SYMBOLS = r"[#*$%&|<>]"
LANGUAGES = ("en", "de", "fr", "es")
OTHER = "other"


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``measure`` is above a cutoff of ``grid``."""

    name: str
    measure: str
    grid: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 1.0)),
    Rule("repeated_lines", "n_dup_lines / greatest(n_words, 1)", (0.01, 0.02, 0.04, 0.08, 0.16)),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", (0.02, 0.05, 0.1, 0.15)),
    Rule("long_words", "word_chars / greatest(n_words, 1)", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0)),
)


def measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long)
    of a whole text, as a struct."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(NOT_SPACE))
    repeated_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        let(shingles(w), _repeated_words).cast("long").alias("n_repeat_words"),
    ))


def _repeated_words(hashes: Column) -> Column:
    """Words inside shingles that occur twice or more in the text."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = let(placed, lambda p: F.filter(
        p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])
    ))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-SHINGLE_WORDS).alias("last")),
        lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(SHINGLE_WORDS), i - a["last"])).alias("n"), i.alias("last")
        ),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def base_failed() -> Column:
    """Too short, or over a fifth of the words repeat."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def stratum(lang: Column, languages: Sequence[str] = LANGUAGES) -> Column:
    return F.when(lang.isin(*languages), lang).otherwise(F.lit(OTHER))


def _binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for n trials of probability p, term by term in logarithms.
    Above the mean the value isn't needed, so it is 1 there."""
    step = lambda a, i: a["log"] + F.log(F.greatest(n - i + 1, F.lit(1)) / i) + F.log(F.lit(p / (1 - p)))
    start = n * F.log1p(F.lit(-p))
    total = F.aggregate(
        F.when(k >= 1, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>")),
        F.struct(start.alias("log"), F.exp(start).alias("sum")),
        lambda a, i: F.struct(step(a, i).alias("log"), (a["sum"] + F.exp(step(a, i))).alias("sum")),
        lambda a: a["sum"],
    )
    return F.when(k > n * p, F.lit(1.0)).otherwise(total)


def fit_cutoffs(
    measured: DataFrame,
    rules: Sequence[Rule] = RULES,
    strata: int = len(LANGUAGES) + 1,
    max_false_rejects: float = 0.01,
    alpha: float = 0.05,
) -> DataFrame:
    """One row for each stratum with a cutoff for each rule, null where none
    is proven safe or none finds a further bad document.

    ``measured``: labelled documents with stratum, quality (1 good, 0 bad),
    base_failed and the measures; those that fail the base rules don't count.
    """
    steps = [(r, c) for r in rules for c in sorted(r.grid, reverse=True)]
    hits = F.array_compact(F.array(*[F.when(F.expr(r.measure) > c, F.lit(i)) for i, (r, c) in enumerate(steps)]))
    # Few patterns of steps occur, however many documents there are.
    patterns = measured.where(~F.col("base_failed")).groupBy("stratum", "quality", hits.alias("hits")).agg(
        F.count("*").alias("n")
    )
    good = F.col("quality") == 1
    strata_rows = patterns.groupBy("stratum").agg(
        F.sum(F.when(good, F.col("n"))).alias("n_good"),
        F.collect_list(F.when(good, F.struct("hits", "n"))).alias("good"),
        F.sort_array(F.collect_set(F.when(F.col("quality") == 0, F.get("hits", F.lit(0))))).alias("useful"),
    )
    taken = F.filter("useful", lambda i: i <= F.col("step"))
    wrong = F.aggregate(
        "good", F.lit(0).cast("long"),
        lambda total, g: total + F.when(F.arrays_overlap(g["hits"], F.col("taken")), g["n"]).otherwise(0),
    )
    tested = strata_rows.select("*", F.explode("useful").alias("step")).withColumn("taken", taken).select(
        "stratum", "n_good", "step", "taken", wrong.alias("wrong")
    )
    chance = _binomial_cdf(F.col("wrong"), F.col("n_good"), max_false_rejects)
    proven = tested.where(chance <= alpha / strata).groupBy("stratum").agg(F.max_by("taken", "step").alias("taken"))
    cutoff = lambda rule: F.array_min(F.array_compact(F.array(*[
        F.when(F.array_contains("taken", i), F.lit(float(c))) for i, (r, c) in enumerate(steps) if r == rule
    ])))
    return proven.select("stratum", *[cutoff(r).alias(f"cut_{r.name}") for r in rules])


def judge(
    measured: DataFrame,
    labels: DataFrame,
    languages: Sequence[str] = LANGUAGES,
    rules: Sequence[Rule] = RULES,
    max_false_rejects: float = 0.01,
    alpha: float = 0.05,
) -> DataFrame:
    """Adds base_failed, reasons (the rules that reject the row) and kept.

    ``measured`` has doc_id, lang and the measures; ``labels`` has doc_id and
    quality.
    """
    measured = measured.withColumns({
        "base_failed": base_failed(), "stratum": stratum(F.col("lang"), languages),
    })
    known = labels.select("doc_id", "quality")
    cutoffs = fit_cutoffs(
        measured.drop("quality").join(known, "doc_id"),
        rules, len(languages) + 1, max_false_rejects, alpha,
    )
    # One row for each stratum, and the strata are a fixed list.
    judged = measured.join(F.broadcast(cutoffs), "stratum", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("base_failed"), F.lit("base")),
        *[F.when(F.expr(r.measure) > F.col(f"cut_{r.name}"), F.lit(r.name)) for r in rules],
    ))
    judged = judged.withColumn("reasons", reasons).drop(*[f"cut_{r.name}" for r in rules])
    return judged.withColumn("kept", F.size("reasons") == 0)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the measures of every document."""
    return docs.select("doc_id", "lang", measures(F.col("text")).alias("m")).select("doc_id", "lang", "m.*")


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    rows = docs.select(
        F.struct("*").alias("doc"), "doc_id", "lang", measures(F.col("text")).alias("m")
    ).select("doc", "doc_id", "lang", "m.*")
    return judge(rows, labels, **options).where("kept").select("doc.*")
