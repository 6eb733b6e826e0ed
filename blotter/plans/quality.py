"""Data-quality jobs over the raw extracts and the finished star.

Every job is a single aggregation pass (or a few small ones) that returns a
small table of counts; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import parse, text
from blotter.operators import integrity
from blotter.plans import star as S

# Typed columns of the extracts and the parser of their final type.
TYPED_COLUMNS: dict[str, object] = {
    "dr_no": lambda c: parse.whole_number(c, "bigint"),
    "date_rptd": parse.report_date,
    "rpt_dist_no": lambda c: parse.whole_number(c, "smallint"),
    "crm_cd": lambda c: parse.whole_number(c, "smallint"),
    "premis_cd": lambda c: parse.whole_number(c, "smallint"),
    "weapon_used_cd": lambda c: parse.whole_number(c, "smallint"),
    "vict_age": lambda c: parse.whole_number(c, "smallint"),
    "lat": parse.decimal_number,
    "lon": parse.decimal_number,
}

# Raw columns the fact needs, checked for missing values.
REQUIRED_RAW_COLUMNS: tuple[str, ...] = (
    "dr_no",
    "date_rptd",
    "rpt_dist_no",
    "crm_cd",
    "vict_sex",
    "vict_descent",
    "premis_cd",
    "premis_desc",
    "weapon_used_cd",
    "weapon_desc",
    "status",
)


def _unpivot(wide_row: DataFrame, names: list[str], key: str, value_cols: Mapping[str, str]) -> DataFrame:
    """Turns one aggregated row with columns ``<name><suffix>`` into one row
    per name."""
    structs = [
        F.struct(F.lit(n).alias(key), *[F.col(n + suffix).alias(out) for out, suffix in value_cols.items()])
        for n in names
    ]
    return wide_row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def extract_union(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Both extracts stacked, every row and value as received, with the
    extract name first."""
    return S.stack_extracts(archive, current).select("extract", *rules.RAW_COLUMNS)


def cast_failures(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Per extract and typed column: all rows, missing values and present
    values that do not parse. One aggregation per extract (a global
    aggregate always yields its row, so every pair appears)."""
    parts = []
    for name, df in ((rules.ARCHIVE, archive), (rules.CURRENT, current)):
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c, parser in TYPED_COLUMNS.items():
            aggs.append(F.count_if(text.is_missing(c)).alias(c + "_m"))
            aggs.append(F.count_if(parse.fails(parser(c), c)).alias(c + "_f"))
        row = df.agg(*aggs)
        row = row.select("*", *[F.col("_rows").alias(c + "_r") for c in TYPED_COLUMNS])
        long = _unpivot(row, list(TYPED_COLUMNS), "column", {"rows": "_r", "missing": "_m", "failures": "_f"})
        parts.append(long.select(F.lit(name).alias("extract"), "column",
                                 *[F.col(c).cast("long") for c in ("rows", "missing", "failures")]))
    return parts[0].unionByName(parts[1])


def report_key_duplicates(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Report numbers (trimmed) with more than one row across both extracts:
    copies, distinct row versions and whether both extracts hold it. Two
    aggregations, both with map-side partial aggregation."""
    stacked = S.stack_extracts(archive, current).where(~text.is_missing("dr_no"))
    versions = stacked.groupBy(F.trim("dr_no").alias("key"), *rules.RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("extract") == rules.ARCHIVE).cast("int")).alias("a"),
        F.max((F.col("extract") == rules.CURRENT).cast("int")).alias("c"),
    )
    per_key = versions.groupBy("key").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        ((F.max("a") == 1) & (F.max("c") == 1)).alias("in_both"),
    )
    return per_key.where(F.col("copies") > 1).select(F.col("key").alias("dr_no"), "copies", "versions", "in_both")


def required_nulls(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Missing values (NULL, empty or only spaces) per required raw column,
    over every row of both extracts."""
    stacked = S.stack_extracts(archive, current)
    row = stacked.agg(*[F.count_if(text.is_missing(c)).cast("long").alias(c) for c in REQUIRED_RAW_COLUMNS])
    return _unpivot(row, list(REQUIRED_RAW_COLUMNS), "column", {"nulls": ""})


def victim_age_outliers(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Per extract and report year (of rows with a valid report date): raw
    victim ages that the build repairs or drops: negative, zero, above 99,
    missing and unparseable, next to all rows. One aggregation."""
    stacked = S.stack_extracts(archive, current)
    age = parse.whole_number("vict_age", "smallint")
    rows = stacked.select(
        "extract",
        F.year(parse.report_date("date_rptd")).alias("year"),
        age.alias("age"),
        text.is_missing("vict_age").alias("missing"),
        parse.fails(age, "vict_age").alias("unparseable"),
    ).where(F.col("year").isNotNull())
    return rows.groupBy("extract", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("age") < 0).alias("negative"),
        F.count_if(F.col("age") == 0).alias("zero"),
        F.count_if(F.col("age") > 99).alias("over_99"),
        F.count_if("missing").alias("missing"),
        F.count_if("unparseable").alias("unparseable"),
    )


def crime_label_conflicts(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Crime codes carrying two or more descriptions, before any fixed
    label, with rows and extracts per description."""
    out = integrity.label_conflicts({rules.ARCHIVE: archive, rules.CURRENT: current}, "crm_cd", "crm_cd_desc")
    return out.select("crm_cd", "crm_cd_desc", F.col("rows").cast("long"), "extracts")


def crime_label_pairs(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct trimmed (code, description) pairs of both extracts; missing
    sides are NULL."""
    pairs = [df.select(text.trimmed("crm_cd").alias("crm_cd"), text.trimmed("crm_cd_desc").alias("crm_cd_desc"))
             for df in (archive, current)]
    return pairs[0].unionByName(pairs[1]).distinct()


def star_orphans(star: S.Star) -> DataFrame:
    """Fact rows whose key has no dimension member, per relationship."""
    rels = {fk: (star.dim(dim), key, fk) for fk, (dim, key) in S.RELATIONSHIPS.items()}
    return integrity.check_foreign_keys(star.fact, rels)


def star_validation(star: S.Star, labels: bool = True) -> DataFrame:
    """Every integrity check of the build with its violation count:
    primary keys of all eight tables, required fact columns, the seven
    foreign keys, and (with ``labels``) crime codes with two descriptions
    across the raw extracts. ``star`` should be built without ``strict`` so
    duplicates are counted, not raised."""
    parts = [integrity.check_primary_key(star.fact, "crime_key").select(F.lit("pk:fact").alias("check"), "violations")]
    for dim, key in S.DIMENSION_KEYS.items():
        parts.append(integrity.check_primary_key(star.dim(dim), key).select(F.lit(f"pk:{dim}").alias("check"), "violations"))
    nn = integrity.check_not_null(star.fact, list(S.REQUIRED_COLUMNS))
    parts.append(nn.select(F.concat(F.lit("notnull:"), F.col("column")).alias("check"), "violations"))
    fk = star_orphans(star)
    parts.append(fk.select(F.concat(F.lit("fk:"), F.col("relationship")).alias("check"), F.col("orphans").alias("violations")))
    if labels:
        pairs = S.crime_labels(star.stacked, strict=False)
        label_count = pairs.groupBy("crime").count().agg(F.count_if(F.col("count") > 1).cast("long").alias("violations"))
        parts.append(label_count.select(F.lit("label:crime").alias("check"), "violations"))
    return integrity.union_checks(parts)


def unknown_member_rates(star: S.Star) -> DataFrame:
    """Share of fact rows on each dimension's unknown member, one pass."""
    unknown = {
        "district": rules.UNKNOWN_DISTRICT,
        "victim_sex": rules.UNKNOWN_SEX,
        "victim_ethnicity": rules.UNKNOWN_ETHNICITY,
        "location_type": rules.UNKNOWN_LOCATION_TYPE,
        "weapon": rules.UNKNOWN_WEAPON,
        "status": rules.UNKNOWN_STATUS,
    }
    row = star.fact.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col(c) == F.lit(v)).alias(c) for c, v in unknown.items()],
    )
    structs = [F.struct(F.lit(c).alias("dimension"), F.col(c).cast("long").alias("unknown_rows")) for c in unknown]
    long = row.select("_all", F.explode(F.array(*structs)).alias("_s")).select("_all", "_s.*")
    return long.select(
        "dimension",
        "unknown_rows",
        F.try_divide(F.col("unknown_rows").cast("double"), F.nullif(F.col("_all"), F.lit(0)).cast("double")).alias("share"),
    )


def dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, missing values and distinct values of every column, counted in
    one pass for each table."""
    parts = []
    for name, table in tables.items():
        quoted = [F.col(f"`{c}`") for c in table.columns]
        counts = table.agg(
            F.count("*").alias("rows"),
            *[F.count(c).alias(f"n{i}") for i, c in enumerate(quoted)],
            *[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(quoted)],
        )
        rows = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
                (F.col("rows") - F.col(f"n{i}")).alias("nulls"), F.col(f"d{i}").alias("distinct_values"),
            )
            for i, c in enumerate(table.columns)
        ]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return integrity.union_checks(parts)
