"""Data-quality operators over any DataFrame, and the checks of the feeds.

Every check is a Spark aggregation: counts are computed where the data
lies and only the one-row or few-row results are combined.  Specs and rules
come from tables (``field_specs``, ``quality_rules``) with a row for each
declared field or rule; they are read first and become conditional counts, so
each table is scanned once and for the named columns only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, functions as F
from pyspark.errors import AnalysisException

from salescope.functions import is_double_text, parse_amount, parse_time, ratio, round_pct
from salescope.operators.clean import group_rows, parse_transactions
from salescope.operators.customers import as_of_literal, attach
from salescope.session import materialize

# Declared fields or rules that are read into the session at most.
MAX_SPECS = 10_000

# ---------------------------------------------------------------- step counts


def step_counts(steps: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows in, rows out, rows lost and loss % for each (name, DataFrame)
    step, in order.  rows_in of the first step equals its rows_out."""
    parts = None
    for i, (name, df) in enumerate(steps, start=1):
        part = df.groupBy().agg(F.count(F.lit(1)).alias("rows_out")) \
                 .select(F.lit(i).alias("step_no"), F.lit(name).alias("step"), "rows_out")
        parts = part if parts is None else parts.unionByName(part)
    w = Window.orderBy("step_no")
    rows_in = F.coalesce(F.lag("rows_out").over(w), F.col("rows_out"))
    return (parts.withColumn("rows_in", rows_in)
                 .select("step_no", "step", "rows_in", "rows_out",
                         (F.col("rows_in") - F.col("rows_out")).alias("rows_lost"))
                 .withColumn("loss_pct", round_pct("rows_lost", "rows_in")))


def completeness(counts: DataFrame, good: float = 95, warning: float = 90) -> DataFrame:
    """100 * out / in per step, banded 'Good' above ``good``, 'Warning' from
    ``warning`` to ``good`` inclusive, 'Failed' below ``warning``."""
    pct = round_pct("rows_out", "rows_in")
    status = (F.when(F.col("completeness").isNull(), F.lit(None).cast("string"))
               .when(F.col("completeness") > good, "Good")
               .when(F.col("completeness") >= warning, "Warning")
               .otherwise("Failed"))
    return (counts.select("step_no", "step", "rows_in", "rows_out", pct.alias("completeness"))
                  .withColumn("status", status))


# ------------------------------------------------------------ column profiles


def null_profile(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count and rate of each column (empty text is not NULL)."""
    cols = list(cols or df.columns)
    agg = df.groupBy().agg(F.count(F.lit(1)).alias("rows"),
                           *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                             for i, c in enumerate(cols)])
    long = agg.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_c"))
    return long.select(F.lit(table_name).alias("table_name"), "_c.column_name", "rows",
                       "_c.null_count", ratio("_c.null_count", "rows").alias("null_rate"))


def duplicate_profile(df: DataFrame, table_name: str, keys: Sequence[str] | None,
                      label: str | None = None) -> DataFrame:
    """Surplus rows over the distinct values of ``keys`` (whole rows when
    None); NULL counts as one value."""
    cols = list(keys) if keys else df.columns
    total = df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
    distinct = group_rows(df.select(*cols), cols, F.count(F.lit(1))).groupBy().agg(F.count(F.lit(1)).alias("distinct_keys"))
    return attach(total, distinct).select(
        F.lit(table_name).alias("table_name"),
        F.lit(label or ",".join(cols)).alias("key_columns"), "rows", "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows")
    ).withColumn("surplus_pct", round_pct("surplus_rows", "rows"))


def _declared(specs: DataFrame) -> list[Row]:
    """Spec rows in the session: they name the columns to read, so they must be
    known before a scan is planned."""
    rows = specs.distinct().limit(MAX_SPECS + 1).collect()
    if len(rows) > MAX_SPECS:
        raise ValueError(f"more than {MAX_SPECS} declared fields")
    return rows


def _count_fields(tables: dict[str, DataFrame], declared: list[Row], specs: DataFrame,
                  checks: Callable[[Row], tuple[Column, Column]], bad_name: str) -> DataFrame:
    """``specs`` with two counts for each row: values checked, and bad ones.

    ``checks`` gives both conditions for a spec row.  Every table is scanned once,
    for its declared columns only.  A field that its table lacks counts 0.
    """
    found = specs.sparkSession.createDataFrame(
        [], f"table_name string, field string, checked bigint, {bad_name} bigint")
    for name, df in tables.items():
        fields = [r for r in declared if r.table_name == name and r.field in df.columns]
        if not fields:
            continue
        counts = []
        for i, row in enumerate(fields):
            checked, bad = checks(row)
            counts += [F.count_if(checked).alias(f"_n{i}"), F.count_if(checked & bad).alias(f"_b{i}")]
        found = found.unionByName(df.groupBy().agg(*counts).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(r.field).alias("field"),
                     F.col(f"_n{i}").alias("checked"), F.col(f"_b{i}").alias(bad_name))
            for i, r in enumerate(fields)]))))
    return (specs.join(found, ["table_name", "field"], "left")
                 .select(*specs.columns, F.coalesce("checked", F.lit(0)).alias("checked"),
                         F.coalesce(bad_name, F.lit(0)).alias(bad_name)))


def type_mismatches(tables: dict[str, DataFrame], specs: DataFrame) -> DataFrame:
    """Per spec row with a non-text declared type: non-NULL values checked
    and those that do not parse as the type ('double' or 'timestamp')."""
    typed = specs.filter(F.col("declared_type") != "string") \
                 .select("table_name", "field", "declared_type")

    def checks(row: Row) -> tuple[Column, Column]:
        value = F.col(row.field).cast("string")
        parses = {"double": is_double_text(value), "timestamp": parse_time(value).isNotNull()}
        return value.isNotNull(), ~parses.get(row.declared_type, F.lit(True))

    return _count_fields(tables, _declared(typed), typed, checks, "mismatches") \
        .withColumn("mismatch_pct", round_pct("mismatches", "checked"))


def out_of_range(tables: dict[str, DataFrame], specs: DataFrame) -> DataFrame:
    """Per spec row with a bound: values parsed as numbers, and those below
    min_value or above max_value (inclusive bounds; NaN is out of range)."""
    bounded = specs.filter(F.col("min_value").isNotNull() | F.col("max_value").isNotNull()) \
                   .select("table_name", "field", "min_value", "max_value")

    def checks(row: Row) -> tuple[Column, Column]:
        x = parse_amount(F.col(row.field).cast("string"))
        outside = F.isnan(x)
        if row.min_value is not None:
            outside = outside | (x < row.min_value)
        if row.max_value is not None:
            outside = outside | (x > row.max_value)
        return x.isNotNull(), outside

    return _count_fields(tables, _declared(bounded), bounded, checks, "out_of_range") \
        .withColumn("out_pct", round_pct("out_of_range", "checked"))


# ------------------------------------------------------------- kept-row logic


def keep_struct(df: DataFrame, extra: Sequence[Column] = ()) -> Column:
    """Struct whose least value, per transaction id, is the row that
    clean_transactions keeps (the same order: raw timestamp text, parsed
    amount, customer_id, product_id, category, raw amount text, each
    ascending with NULLs last); ``extra`` fields ride along after it."""
    parsed = parse_amount("amount")
    order = [F.col("timestamp"), parsed, F.col("customer_id"), F.col("product_id"),
             F.col("category"), F.col("amount")]
    fields = []
    for i, c in enumerate(order):
        fields += [c.isNull().alias(f"_n{i}"), c.alias(f"_v{i}")]
    return F.struct(*fields, *extra)


def quality_score(raw: DataFrame, specs: DataFrame, table_name: str = "purchase_feed",
                  excellent: float = 99, good: float = 95, fair: float = 90) -> DataFrame:
    """One score for the raw purchase feed: 100 * (1 - rows with an issue /
    rows), rounded to 2 places, with its band.

    A row has an issue when a column is NULL, when it is a surplus copy of
    its transaction id, when amount or timestamp text does not parse, or
    when the parsed amount is outside the spec bounds (NaN included).
    Per id group of g rows, the issue rows are the g - 1 surplus copies plus
    the kept row if it has an issue itself, so the count needs only one
    aggregation per id and no per-row window.
    """
    amount_spec = specs.filter((F.col("table_name") == table_name) & (F.col("field") == "amount")) \
                       .groupBy().agg(F.min("min_value").alias("_lo"), F.max("max_value").alias("_hi"))
    rows = attach(raw, amount_spec)
    x = parse_amount("amount")
    intrinsic = (F.col("transaction_id").isNull() | F.col("customer_id").isNull()
                 | F.col("product_id").isNull() | F.col("category").isNull()
                 | F.col("amount").isNull() | F.col("timestamp").isNull()
                 | (F.col("amount").isNotNull() & ~is_double_text("amount"))
                 | (F.col("timestamp").isNotNull() & parse_time("timestamp").isNull())
                 | (x.isNotNull() & (F.isnan(x) | (F.col("_lo").isNotNull() & (x < F.col("_lo")))
                                     | (F.col("_hi").isNotNull() & (x > F.col("_hi"))))))
    per_id = group_rows(
        rows, ["transaction_id"], F.count(F.lit(1)).alias("_g"),
        F.min(keep_struct(rows, [intrinsic.alias("issue")])).alias("_kept"))
    totals = per_id.groupBy().agg(
        F.sum("_g").alias("rows"),
        F.sum(F.col("_g") - 1 + F.col("_kept.issue").cast("int")).alias("rows_with_issues"))
    score = F.round((1 - ratio("rows_with_issues", "rows")) * 100, 2)
    band = (F.when(F.col("score").isNull(), F.lit(None).cast("string"))
             .when(F.col("score") > excellent, "Excellent")
             .when(F.col("score") >= good, "Good")
             .when(F.col("score") >= fair, "Fair")
             .otherwise("Poor"))
    return (totals.select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                          F.coalesce("rows_with_issues", F.lit(0)).cast("bigint")
                           .alias("rows_with_issues"))
                  .withColumn("score", score).withColumn("band", band))


# ---------------------------------------------------------------------- rules


@contextmanager
def _bad_casts_give_null(spark: SparkSession) -> Iterator[None]:
    """Expressions built inside give NULL where a cast or a division fails."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def check_rules(tables: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Pass rate of each rule's SQL predicate over its table, with an alert
    when the rate is below the rule's threshold.

    Rule predicates are SQL text, so they are compiled on the driver from
    the (small) rules table; each table is then scanned once, with one
    conditional count per rule.  A predicate that does not compile against
    its table gives NULL counts.
    """
    rule_rows = rules.select("rule_id", "table_name", "rule").collect()
    parts = None
    for name, df in tables.items():
        counts = [F.count(F.lit(1)).alias("rows")]
        ids = []
        for r in rule_rows:
            if r.table_name != name:
                continue
            try:
                df.select(F.expr(r.rule)).schema
                counts.append(F.count_if(F.coalesce(F.expr(r.rule), F.lit(False)))
                              .alias(f"_r{r.rule_id}"))
            except AnalysisException:
                counts.append(F.lit(None).cast("bigint").alias(f"_r{r.rule_id}"))
            ids.append(r.rule_id)
        if not ids:
            continue
        with _bad_casts_give_null(df.sparkSession):
            agg = df.groupBy().agg(*counts)
        part = agg.select("rows", F.explode(F.array(*[
            F.struct(F.lit(i).alias("rule_id"), F.col(f"_r{i}").alias("passed")) for i in ids
        ])).alias("_p")).select("_p.rule_id", "rows", "_p.passed")
        parts = part if parts is None else parts.unionByName(part)
    meta = rules.select("rule_id", "table_name", "field", "alert_threshold")
    out = meta.join(parts, "rule_id", "left") if parts is not None else \
        meta.withColumns({"rows": F.lit(None).cast("bigint"), "passed": F.lit(None).cast("bigint")})
    return (out.select("rule_id", "table_name", "field", "alert_threshold",
                       F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                       F.col("passed").cast("bigint").alias("passed"))
               .withColumn("pass_rate", ratio("passed", "rows"))
               .withColumn("alert", F.col("pass_rate") < F.col("alert_threshold")))


# ---------------------------------------------------------------------- joins


def _key_marker(dim: DataFrame, on: str) -> DataFrame:
    return dim.select(on).filter(F.col(on).isNotNull()).distinct().withColumn("_found", F.lit(True))


def match_rate(fact: DataFrame, dim: DataFrame, on: str = "customer_id") -> DataFrame:
    """Rows of ``fact``, those whose key occurs in ``dim`` (counted once),
    and 100 * matched / rows."""
    marked = fact.select(on).join(_key_marker(dim, on), on, "left")
    return (marked.groupBy().agg(F.count(F.lit(1)).alias("transactions"),
                                 F.count_if(F.col("_found")).alias("matched"))
                  .withColumn("match_rate", ratio("matched", "transactions") * 100))


def unmatched(fact: DataFrame, dim: DataFrame, on: str = "customer_id") -> DataFrame:
    """Rows of ``fact`` whose key is NULL or absent from ``dim``."""
    keys = dim.select(on).filter(F.col(on).isNotNull())
    return fact.join(keys, on, "left_anti").select(*fact.columns)


def freshness(clean: DataFrame, as_of=None, col: str = "transaction_date") -> DataFrame:
    """Latest time at or before ``as_of``, its age in hours, rows dated after
    ``as_of`` and rows without a date."""
    ts = as_of_literal(as_of)
    out = clean.groupBy().agg(
        F.max(F.when(F.col(col) <= ts, F.col(col))).alias("latest_transaction"),
        F.count_if(F.col(col) > ts).alias("future_rows"),
        F.count_if(F.col(col).isNull()).alias("undated_rows"))
    age = (F.unix_micros(ts) - F.unix_micros("latest_transaction")) / 3.6e9
    return out.select(ts.alias("as_of"), "latest_transaction", age.alias("age_hours"),
                      "future_rows", "undated_rows")


def reconcile(source: DataFrame, reports: dict[str, tuple[DataFrame, str]],
              measure: str = "amount") -> DataFrame:
    """Each report's total of its money column against the source total.

    balanced allows one cent of rounding per report row; a NaN total makes
    the difference NaN and balanced false.
    """
    src = source.groupBy().agg(F.round(F.sum(measure), 2).alias("source_total"))
    parts = None
    for name, (df, col) in reports.items():
        part = df.groupBy().agg(F.round(F.sum(col), 2).alias("report_total"),
                                F.count(F.lit(1)).alias("_rows")) \
                 .select(F.lit(name).alias("report"), "report_total", "_rows")
        parts = part if parts is None else parts.unionByName(part)
    out = attach(parts, src).withColumn(
        "difference", F.round(F.col("report_total") - F.col("source_total"), 2))
    balanced = F.coalesce(~F.isnan("difference") & (F.abs("difference") <= 0.01 * F.col("_rows")),
                          F.lit(False))
    return out.select("report", "report_total", "source_total", "difference",
                      balanced.alias("balanced"))


# --------------------------------------------------------------- record flow


def record_flow(en: DataFrame, groups: DataFrame, top: DataFrame,
                keys: Sequence[str] = ("category", "product_id", "country")) -> DataFrame:
    """Label each enriched row with the first leaderboard step that drops it:
    no_category, not_positive, small_group, below_top_n, or kept.

    ``groups`` holds the groups that pass the size filter and ``top`` those on the
    leaderboard.  Surviving rows join back to their group NULL-safely; a hot group is
    handled by Spark's adaptive skew join rather than by a per-group window.
    """
    marked = (groups.select(*keys, F.lit(False).alias("_top"))
              .union(top.select(*keys, F.lit(True))).groupBy(*keys).agg(F.bool_or("_top").alias("_top"))
              .select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_top"))
    valid = en["category"].isNotNull() & (en["amount"] > 0)
    same = reduce(and_, [en[k].eqNullSafe(marked[f"_g_{k}"]) for k in keys], valid)
    outcome = (F.when(F.col("category").isNull(), "no_category")
                .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "not_positive")
                .when(F.col("_top").isNull(), "small_group")
                .when(~F.col("_top"), "below_top_n")
                .otherwise("kept"))
    return en.join(marked, same, "left").select(
        "transaction_id", "customer_id", "category", "product_id", "country", outcome.alias("outcome"))


# ------------------------------------------------------------------ alerts


def quality_alerts(counts: DataFrame, nulls: DataFrame, rules: DataFrame, specs: DataFrame,
                   max_loss_pct: float = 5.0) -> DataFrame:
    """Data-loss, NULL-rate and failed-rule alerts in one table."""
    loss = counts.filter(F.col("loss_pct") > max_loss_pct).select(
        F.lit("data_loss").alias("alert_type"), F.col("step").alias("subject"),
        F.col("loss_pct").cast("double").alias("value"),
        F.lit(max_loss_pct).cast("double").alias("threshold"))
    required = specs.filter(F.col("required")).select(
        "table_name", F.col("field").alias("column_name")).distinct()
    null = (nulls.join(required, ["table_name", "column_name"])
                 .filter(F.col("null_rate") > 0)
                 .select(F.lit("null_rate").alias("alert_type"),
                         F.concat_ws(".", "table_name", "column_name").alias("subject"),
                         F.col("null_rate").cast("double").alias("value"),
                         F.lit(0.0).alias("threshold")))
    rule = rules.filter(F.col("alert")).select(
        F.lit("rule").alias("alert_type"), F.col("rule_id").cast("string").alias("subject"),
        F.col("pass_rate").cast("double").alias("value"),
        F.col("alert_threshold").cast("double").alias("threshold"))
    return loss.unionByName(null).unionByName(rule)


# ------------------------------------------------------------------ quarantine


def quarantine_reasons(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Every raw purchase row with ``reason``: NULL when valid, else the
    first failing check: missing_id, duplicate, bad_amount,
    non_positive_amount, bad_timestamp, missing_category, unknown_customer.

    Each row gets an id and is stored with it, as a second read could number
    the rows in another order; the kept row of
    each transaction id is found by one aggregation and joined back on
    (transaction_id, row id), a key with no hot values even when one
    transaction id has a huge number of copies.
    """
    rows = materialize(raw.withColumn("_row", F.monotonically_increasing_id()))
    kept = (rows.groupBy("transaction_id")
                .agg(F.min(keep_struct(rows, [F.col("_row").alias("row")])).alias("_k"))
                .select("transaction_id", F.col("_k.row").alias("_row"),
                        F.lit(True).alias("_kept")))
    marked = rows.join(kept, ["transaction_id", "_row"], "left")
    marked = marked.join(_key_marker(customers, "customer_id"), "customer_id", "left")
    x = parse_amount("amount")
    reason = (F.when(F.col("transaction_id").isNull() | (F.col("transaction_id") == ""),
                     "missing_id")
               .when(F.col("_kept").isNull(), "duplicate")
               .when(x.isNull() | F.isnan(x), "bad_amount")
               .when(x <= 0, "non_positive_amount")
               .when(parse_time("timestamp").isNull(), "bad_timestamp")
               .when(F.col("category").isNull() | (F.col("category") == ""), "missing_category")
               .when(F.col("_found").isNull(), "unknown_customer"))
    return marked.select(*raw.columns, reason.alias("reason"))


def split_valid(reasons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows parsed as clean purchases, quarantined raw rows with reason)."""
    raw_cols = [c for c in reasons.columns if c != "reason"]
    valid = parse_transactions(reasons.filter(F.col("reason").isNull()).select(*raw_cols))
    bad = reasons.filter(F.col("reason").isNotNull())
    return valid, bad


# -------------------------------------------------------------- key conflicts


def key_conflicts(df: DataFrame, key: str = "customer_id",
                  attrs: Sequence[str] = ("customer_name", "email", "country", "segment")
                  ) -> DataFrame:
    """Keys (NULL is one key) that occur in more than one row: rows, distinct
    versions, and the attributes that take more than one value (NULL
    counting as a value), in column order."""
    versions = df.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_n"))
    distinct_vals = [
        (F.count_distinct(a) + F.max(F.col(a).isNull().cast("int"))).alias(f"_d{i}")
        for i, a in enumerate(attrs)]
    per = (versions.groupBy(key)
                   .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                        *distinct_vals)
                   .filter(F.col("rows") > 1))
    names = F.array(*[F.when(F.col(f"_d{i}") > 1, F.lit(a)) for i, a in enumerate(attrs)])
    return per.select(key, F.col("rows").cast("bigint").alias("rows"),
                      F.col("versions").cast("bigint").alias("versions"),
                      F.filter(names, lambda x: x.isNotNull()).alias("conflicting_columns"))
