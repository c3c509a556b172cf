"""Quality rules that vote, weighed by weak supervision, in DataFrame functions only.

Each rule looks at one statistic of a text and votes "good" or "bad", or
abstains.  No rule is trusted outright: expectation-maximisation estimates from
the votes alone how often each rule votes "good" on good and on bad documents,
and the posterior probability of "good" decides, not an all-must-pass filter.
What tells a rule that errs from one that finds junk is whether others agree, so
each common kind of junk needs at least two rules that see it by different statistics.

Texts are read once.  The estimation needs only how often each combination of
votes occurs: at most 3 to the number of rules, however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.llm.tables import SPACES, WORD, documents, keep_ids, materialize

SYMBOLS = "#*$%&|<>"

# name: (votes good if, votes bad if); neither: abstains.
RULES = {
    "symbols": ("n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "lines": ("n_lines > 1 and n_dup_lines = 0", "n_dup_lines > 0.5 * n_lines"),
    "phrases": ("n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.3 * n_words"),
    "capitals": ("n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    "word_length": ("word_chars between 3 * n_words and 9 * n_words",
                    "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    "sentences": ("n_stops between 0.01 * n_words and 0.34 * n_words", "n_stops > 0.5 * n_words"),
    "length": ("n_words >= 100", "n_words < 20"),
    "letters": ("n_letters >= 0.93 * word_chars", "n_letters < 0.9 * word_chars"),
    "variety": ("n_distinct * n_distinct >= 25 * n_words", "n_distinct * n_distinct < 16 * n_words"),
}
ROUNDS = 15


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts the rules look at, over each whole text (null: empty).

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (those equal to an earlier one), n_repeat_words (words in
    three-word windows that occur more than once), n_capitals, n_stops (words that
    end in a full stop, question or exclamation mark), n_letters and n_distinct
    (different words).
    """
    text = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    counted = text.select(
        "doc_id",
        F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.length(F.translate("text", SPACES, "")).alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.length(F.regexp_replace("text", r"[^\p{L}]+", "")).alias("n_letters"),
        F.regexp_count("text", F.lit(r"[.!?](?![^\x20\x09-\x0D])")).alias("n_stops"))
    # Repeated windows are neighbours once sorted by hash.  Everything stays in
    # the document's own row: no shuffle, and n log n for the longest text.
    hashed = counted.select(
        "*", F.size("words").alias("n_words"),
        F.expr("""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
                  (w, i) -> struct(xxhash64(w, words[i + 1], words[i + 2]) as h, i as i)))""").alias("windows"))
    repeated = hashed.select(
        "*", F.expr("""sort_array(transform(filter(windows,
                       (x, j) -> x.h = get(windows, j - 1).h or x.h = get(windows, j + 1).h),
                       x -> x.i))""").alias("places"))
    count = {
        "n_words": "n_words", "word_chars": "word_chars", "n_symbols": "n_symbols",
        "n_lines": "size(lines)", "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        # A window adds the words that the window before it did not cover.
        "n_repeat_words": """aggregate(places, struct(-3 as last, 0 as n),
                             (s, i) -> struct(i as last, s.n + least(3, i - s.last) as n), s -> s.n)""",
        "n_capitals": "n_capitals", "n_stops": "n_stops", "n_letters": "n_letters",
        "n_distinct": "size(array_distinct(words))"}
    return repeated.select("doc_id", *[F.expr(f"cast({v} as long)").alias(k) for k, v in count.items()])


def _posterior(prior: float, good: dict[str, float], bad: dict[str, float]):
    """Probability of "good" given the votes, as a column."""
    odds = F.lit(prior / (1 - prior))
    for rule in RULES:
        odds = odds * (F.when(F.col(rule) == 1, good[rule] / bad[rule])
                       .when(F.col(rule) == 0, (1 - good[rule]) / (1 - bad[rule])).otherwise(1.0))
    return odds / (odds + 1)


def estimate(patterns: DataFrame) -> tuple[float, dict[str, float], dict[str, float]]:
    """Share of good documents, and how often each rule votes "good" on good and on bad ones.

    ``patterns`` has a column for each rule (1, 0 or null) and the count n.  A few
    imagined votes keep every rate off 0 and 1, so a rule that never voted stays at
    its start.
    """
    prior, good, bad = 0.8, dict.fromkeys(RULES, 0.99), dict.fromkeys(RULES, 0.6)

    def votes(weight) -> dict[str, float]:
        """Weighted number of all rows, of votes of each rule, and of its votes for "good"."""
        total = lambda value: F.coalesce(F.sum(value * weight), F.lit(0.0))
        return patterns.withColumn("p", _posterior(prior, good, bad)).agg(
            total(F.lit(1)).alias("all"), *[total(F.col(r)).alias(f"{r}_good") for r in RULES],
            *[total(F.col(r).isNotNull().cast("int")).alias(r) for r in RULES]).first().asDict()

    every = votes(F.col("n"))
    for _ in range(ROUNDS):
        likely = votes(F.col("n") * F.col("p"))
        prior = (likely["all"] + 8) / (every["all"] + 10)
        good = {r: (likely[f"{r}_good"] + 9.9) / (likely[r] + 10) for r in RULES}
        bad = {r: (every[f"{r}_good"] - likely[f"{r}_good"] + 6) / (every[r] - likely[r] + 10) for r in RULES}
    return prior, good, bad


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The statistics of each document, base_failed, its probability ``quality``, and kept.

    base_failed marks texts of under 50 words, and texts with over half of their
    words in repeated windows; they are never kept.  The others are kept if quality
    reaches ``least``.  A null text counts as empty.  Repeated rows are judged alike,
    one result row for each.  An empty table gives no rows.
    """
    vote = lambda yes, no: F.when(F.expr(yes), 1).when(F.expr(no), 0)
    votes = materialize(text_statistics(docs).select("*", *[vote(*c).alias(r) for r, c in RULES.items()]),
                        "rule-votes")
    # At most 3^9 rows, so one file.
    patterns = materialize(votes.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (votes.withColumn("quality", _posterior(*estimate(patterns))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)).drop(*RULES))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps."""
    return keep_ids(docs, judge(docs, least).where("kept"))


def run_rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all documents by voting quality rules."""
    return judge(documents(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
