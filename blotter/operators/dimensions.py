"""Dimension builders.

Each dimension is derived from the cleaned fact rows with one aggregation
(partial aggregation runs map-side, so a hot code costs nothing extra), and
its text formatting runs after the aggregation, on a few hundred rows instead
of every report. Unknown members are appended as literal rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import rules
from blotter.functions import classify
from blotter.operators import joins
from blotter.operators.integrity import single_value


def extract_dimension(fact: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Distinct (key, attrs) combinations of the fact."""
    return fact.select(key, *attrs).distinct()


def labelled_codes(
    rows: DataFrame,
    key: str,
    label: str,
    out_key: str,
    out_label: str,
    formatter: Callable[[Column], Column] | None = None,
    conflict_message: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """One row per non-NULL ``key`` seen with a non-NULL ``label``. A key
    seen with two different labels fails the job (with ``strict``) or
    yields one row per label (without, so checks can count it);
    ``formatter`` (e.g. title case) runs after the aggregation."""
    msg = conflict_message or f"{out_key}: a code carries two different descriptions"
    seen = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    if strict:
        agg = seen.groupBy(F.col(key).alias(out_key)).agg(single_value(F.col(label), msg).alias(out_label))
    else:
        agg = seen.select(F.col(key).alias(out_key), F.col(label).alias(out_label)).distinct()
    if formatter is not None:
        agg = agg.withColumn(out_label, formatter(F.col(out_label)))
    return agg


def add_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Appends one member (the first item of ``values`` is its key); columns
    not given are NULL. A member already holding that key is replaced, so
    the key stays unique."""
    spark = dim.sparkSession
    key = next(iter(values))
    row = tuple(values.get(c) for c in dim.columns)
    member = spark.createDataFrame([row], dim.schema)
    return dim.where(~F.col(key).eqNullSafe(F.lit(values[key]))).unionByName(member)


def key_ranges(dim: DataFrame, key: str, by: Sequence[str], block: int = rules.DISTRICT_BLOCK) -> DataFrame:
    """Per group: first and last key, and the block they span widened to
    whole ``block``s (``floor(first/block)*block`` to
    ``floor(last/block)*block + block - 1``). NULL group values form their
    own group."""
    t = dim.schema[key].dataType
    return (
        dim.groupBy(*by)
        .agg(F.min(key).alias("first_" + key), F.max(key).alias("last_" + key))
        .withColumn("range_start", (F.floor(F.col("first_" + key) / block) * block).cast(t))
        .withColumn("range_end", (F.floor(F.col("last_" + key) / block) * block + (block - 1)).cast(t))
    )


def range_overlaps(ranges: DataFrame, by: Sequence[str], lo: str = "range_start", hi: str = "range_end") -> DataFrame:
    """Unordered pairs of different groups whose inclusive ranges intersect,
    with the shared interval. Pairs are ordered so that the first group sorts
    before the second (NULLs first). Ranges are few (one per group), so the
    self-join runs on a small table; it is still written as a bucketed
    equi-join through :func:`blotter.operators.joins.range_lookup`."""
    a = ranges.select(*[F.col(c).alias(c + "_a") for c in by], F.col(lo).alias("lo_a"), F.col(hi).alias("hi_a"))
    b = ranges.select(*[F.col(c).alias(c + "_b") for c in by], F.col(lo).alias("lo_b"), F.col(hi).alias("hi_b"))
    block = rules.DISTRICT_BLOCK
    a_b = a.select("*", F.explode(F.sequence(F.floor(F.col("lo_a") / block), F.floor(F.col("hi_a") / block))).alias("_bk"))
    b_b = b.select("*", F.explode(F.sequence(F.floor(F.col("lo_b") / block), F.floor(F.col("hi_b") / block))).alias("_bk"))
    key_a = F.struct(*[F.col(c + "_a") for c in by])
    key_b = F.struct(*[F.col(c + "_b") for c in by])
    pairs = (
        a_b.join(b_b, "_bk")
        .where((F.col("lo_a") <= F.col("hi_b")) & (F.col("lo_b") <= F.col("hi_a")))
        .where(key_a < key_b if len(by) else F.lit(False))
        .select(
            *[F.col(c + "_a") for c in by],
            *[F.col(c + "_b") for c in by],
            F.greatest("lo_a", "lo_b").alias("overlap_start"),
            F.least("hi_a", "hi_b").alias("overlap_end"),
        )
        .distinct()
    )
    return pairs


def complete_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    ranges: DataFrame,
    attrs: Sequence[str],
    block: int = rules.DISTRICT_BLOCK,
    strict: bool = True,
) -> DataFrame:
    """Members for the fact keys that ``dim`` lacks, with ``attrs`` taken
    from the range containing each key (NULL when no range does). Other
    dimension columns stay NULL. A key inside two ranges fails the job
    (with ``strict``; without, it yields one row per range)."""
    missing = joins.missing_members(fact, dim, key)
    found = joins.range_lookup(missing, ranges, key, "range_start", "range_end", attrs, block)
    if not strict:
        return found
    guarded = found.groupBy(key).agg(
        *[single_value(F.col(a), f"{key}: a missing member falls in two ranges").alias(a) for a in attrs],
        F.count(F.lit(1)).alias("_matches"),
    )
    guarded = guarded.withColumn(
        attrs[0],
        F.when(F.col("_matches") > 1, F.raise_error(F.lit(f"{key}: a missing member falls in two ranges"))).otherwise(F.col(attrs[0])),
    ).drop("_matches")
    return guarded


def decode_dimension(
    codes: DataFrame,
    key: str,
    labels: Mapping[str, str],
    out_label: str,
    exclude: Sequence[str] = (),
    unknown_key: str | None = None,
    unknown_label: str = rules.UNKNOWN_LABEL,
) -> DataFrame:
    """Observed codes other than ``exclude`` and NULL, each with its label or
    ``unknown_label``; plus the unknown member ``unknown_key`` once."""
    seen = codes.select(key).where(F.col(key).isNotNull() & ~F.col(key).isin(list(exclude))).distinct()
    if unknown_key is not None:
        extra = codes.sparkSession.range(1).select(F.lit(unknown_key).alias(key))
        seen = seen.unionByName(extra).distinct()
    return seen.select(key, classify.recode(key, labels, unknown_label).alias(out_label))


def collapse_dimension(
    codes: DataFrame,
    key: str,
    labels: Mapping[str, str],
    out_label: str,
    other_key: str,
    other_label: str = rules.UNKNOWN_LABEL,
) -> DataFrame:
    """Members for the labelled codes that occur, plus one member
    ``other_key`` that stands for every other value."""
    seen = codes.select(key).where(F.col(key).isin(list(labels))).distinct()
    extra = codes.sparkSession.range(1).select(F.lit(other_key).alias(key))
    keys = seen.unionByName(extra).distinct()
    return keys.select(key, classify.recode(key, labels, other_label).alias(out_label))


def dimension_with_unknown(
    rows: DataFrame,
    key: str,
    label: str,
    out_key: str,
    out_label: str,
    unknown_key: object,
    unknown_label: str = rules.UNKNOWN_LABEL,
    formatter: Callable[[Column], Column] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Codes seen with a non-missing label, formatted after the aggregation,
    plus (``unknown_key``, ``unknown_label``) always. Two labels for one
    code fail the job (with ``strict``)."""
    named = labelled_codes(rows, key, label, out_key, out_label, formatter, strict=strict)
    named = named.where(F.col(out_key) != F.lit(unknown_key))
    unknown = rows.sparkSession.range(1).select(
        F.lit(unknown_key).cast(named.schema[out_key].dataType).alias(out_key),
        F.lit(unknown_label).alias(out_label),
    )
    return named.unionByName(unknown)


def recode_dimension(
    keys: DataFrame,
    key: str,
    rule_rows: Sequence[tuple],
    schema: StructType,
    always: Sequence[object] = (),
) -> DataFrame:
    """Members for the recoded keys present in ``keys`` plus the ``always``
    keys, with attributes from the literal ``rule_rows`` (first field is the
    key). The rule table is a handful of literal rows, so it is broadcast."""
    spark = keys.sparkSession
    table = spark.createDataFrame(list(rule_rows), schema)
    k = schema.fields[0].name
    present = keys.select(F.col(key).alias(k)).distinct()
    if always:
        present = present.unionByName(spark.createDataFrame([(a,) for a in always], StructType([schema.fields[0]]))).distinct()
    return F.broadcast(table).join(present, k, "inner").select(*schema.fieldNames())


def calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Every day from January 1 of the earliest year of ``date_col`` to
    December 31 of the latest, with year, quarter and month. One small
    aggregate finds the span; the days are generated with ``sequence`` on
    the executors."""
    span = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
                F.expr("interval 1 day"),
            )
        ).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
    )
