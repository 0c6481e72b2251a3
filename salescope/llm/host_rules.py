"""Quality rules that take a document's host into account.

Some rules are certain and reject a document by themselves.  Others are only
signs of a bad page: a clean host may well have a page with many symbols, but a
host on which they are the rule produces junk.  For each such rule the share of
failing documents is taken over each host and drawn towards the corpus by a beta
prior fitted to all hosts, so that a host with few pages is not judged by chance.
A document that fails a rule is rejected where its host fails that rule too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.staging import stage

HOST_LIMIT = 0.3
WINDOW = 5
# Signs of a bad page, as SQL conditions over the measures.
SIGNS = {
    "symbols": "n_symbols * 10 > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "repeats": "n_repeat_words * 10 > n_words",
    "lines": "n_dup_lines >= 3 and n_dup_lines * 20 > n_words",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by word windows that occur more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k)
                                                        for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        at = F.sort_array(F.transform(
            F.filter(found, lambda x, i: (F.get(found, i - 1)["hash"] == x["hash"])
                     | (F.get(found, i + 1)["hash"] == x["hash"])), lambda x: x["at"]))
        nothing = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(at, nothing, lambda sum_, i: F.struct(
            (sum_["total"] + F.least(F.lit(WINDOW), i - sum_["last"])).alias("total"),
            i.alias("last")))["total"]

    def count(hashed: Column) -> Column:
        pairs = F.sort_array(F.transform(
            hashed, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), F.lit(0)).otherwise(
            _bind(pairs, covered))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(_bind(hashes, count))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each text: n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words within five-word windows found more than once)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))

    return (docs.drop("_m", *MEASURES)
            .withColumn("_m", _bind(F.array_remove(F.split(text, r"[ \t-\r]+"), ""), measures))
            .withColumns({
                "n_words": F.col("_m.n_words"),
                "word_chars": F.col("_m.word_chars"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
                .cast("long"),
                "n_repeat_words": F.col("_m.n_repeat_words"),
            }).drop("_m"))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Each host's shrunken failure rate of every sign (``rate_<sign>``).

    The prior of a sign is the beta distribution with the mean and variance of
    the hosts' own rates, weighted by their documents.
    """
    fails = measured.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("n"),
        *[F.count_if(F.expr(rule)).alias(sign) for sign, rule in SIGNS.items()])
    fails = stage(fails, "host-failures")
    prior = fails.agg(*[x for s in SIGNS for x in (
        (F.sum(s) / F.sum("n")).alias(f"mean_{s}"),
        (F.sum(F.col(s) * F.col(s) / F.col("n")) / F.sum("n")).alias(f"square_{s}"))]).first()
    rates = []
    for sign in SIGNS:
        mean, square = prior[f"mean_{sign}"] or 0.0, prior[f"square_{sign}"] or 0.0
        spread = square - mean * mean
        weight = min(max(mean * (1 - mean) / spread - 1, 2.0), 1000.0) if spread > 0 else 1000.0
        rates.append(((F.col(sign) + mean * weight) / (F.col("n") + weight)).alias(f"rate_{sign}"))
    return stage(fails.select("_host", *rates), "host-rates")


def judge(docs: DataFrame, host: str = "source", host_limit: float = HOST_LIMIT) -> DataFrame:
    """Add the measures, base_failed and kept to every row of ``docs``.

    base_failed: fewer than 10 words, or over a fifth of the words repeat.
    kept is false for these, and for a document with a sign of a bad page whose
    host has a shrunken failure rate above ``host_limit`` for that sign; a
    document without signs is always kept.  Rows without a host are judged
    together.  A null text has no words.  Columns of ``docs`` with the names of
    the added ones are replaced; all others stay.
    """
    docs = docs.drop("base_failed", "kept", "_host", *[f"rate_{s}" for s in SIGNS])
    measured = measure(docs)
    rates = host_rates(measured, host)
    bad = F.lit(False)
    for sign, rule in SIGNS.items():
        bad = bad | (F.expr(rule) & (F.coalesce(F.col(f"rate_{sign}"), F.lit(0)) > host_limit))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (measured.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~bad)
            .drop("_host", *[f"rate_{s}" for s in SIGNS]))
