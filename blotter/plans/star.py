"""The warehouse build: two all-text extracts and the district file become one
fact table and seven dimensions.

Plan shape (per output table, all lazy):

1. Both extracts are stacked (UNION ALL) and every row is keyed by its parsed
   report number.
2. Report numbers are counted. A row whose number occurs once is its report
   and isn't shuffled. For repeated numbers one aggregation keeps the
   smallest and the largest whole raw row (as structs). Equal means every
   copy of the report is identical and that row is the report; different
   means a conflicting re-entry and the report is quarantined. Duplicated
   rows collapse map-side, so even a report number carrying a large share of
   all rows is no burden; no window, no self-join and no collect per key.
3. The surviving rows are parsed and validated in one narrow projection.
4. Dimensions aggregate the cleaned rows (a few hundred members each) and
   format text after the aggregation; the fact replaces codes by member keys
   with expressions only, so it needs no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StringType, StructField, StructType

from blotter import rules
from blotter.functions import classify, parse, text
from blotter.operators import dimensions, integrity, joins
from blotter.operators.integrity import single_value
from blotter.sources import store
from blotter.sources.extracts import with_source

FACT_COLUMNS: tuple[str, ...] = (
    "crime_key",
    "report_date",
    "district",
    "main_crime",
    "victim_age",
    "victim_sex",
    "victim_ethnicity",
    "location_type",
    "weapon",
    "status",
    "rounded_street",
    "cross_street",
    "latitude",
    "longitude",
)

# Fact columns that must be filled.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "crime_key",
    "report_date",
    "district",
    "main_crime",
    "victim_sex",
    "victim_ethnicity",
    "location_type",
    "weapon",
    "status",
)

# Fact foreign key -> (dimension name, dimension key).
RELATIONSHIPS: dict[str, tuple[str, str]] = {
    "district": ("district_dim", "district"),
    "main_crime": ("crime_dim", "crime"),
    "victim_sex": ("sex_dim", "victim_sex"),
    "victim_ethnicity": ("ethnicity_dim", "victim_ethnicity"),
    "location_type": ("location_type_dim", "location_type"),
    "weapon": ("weapon_dim", "weapon"),
    "status": ("status_dim", "status"),
}

DIMENSION_KEYS: dict[str, str] = {dim: key for dim, key in RELATIONSHIPS.values()}

# Rejection reasons, in the order they are tested.
REASONS = ("missing_key", "bad_key", "missing_date", "bad_date", "missing_crime", "bad_code", "conflict")

_CODE_COLUMNS = ("crm_cd", "premis_cd", "weapon_used_cd", "rpt_dist_no")


def staging_columns() -> list[Column]:
    return [
        F.col("crime_key"),
        parse.report_date("date_rptd").alias("report_date"),
        parse.whole_number("area", "int").alias("area_code"),
        text.trimmed("area_name").alias("area_name"),
        parse.whole_number("rpt_dist_no", "smallint").alias("district"),
        parse.whole_number("crm_cd", "smallint").alias("main_crime"),
        text.trimmed("crm_cd_desc").alias("crime_name"),
        parse.whole_number("vict_age", "smallint").alias("age_raw"),
        text.trimmed("vict_sex").alias("sex_code"),
        text.trimmed("vict_descent").alias("descent_code"),
        parse.whole_number("premis_cd", "smallint").alias("premis_cd"),
        text.trimmed("premis_desc").alias("premis_desc"),
        parse.whole_number("weapon_used_cd", "smallint").alias("weapon_cd"),
        text.trimmed("weapon_desc").alias("weapon_desc"),
        text.trimmed("status").alias("status_code"),
        text.blank_to_null("location").alias("location"),
        text.blank_to_null("cross_street").alias("cross_street_raw"),
        parse.decimal_number("lat").alias("lat"),
        parse.decimal_number("lon").alias("lon"),
    ]


def stack_extracts(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Both extracts as one text table with an ``extract`` column, every row
    kept as it is."""
    cols = list(rules.RAW_COLUMNS)
    return with_source(archive.select(cols), rules.ARCHIVE).unionByName(
        with_source(current.select(cols), rules.CURRENT)
    )


def report_number(c: Column | str = "dr_no") -> Column:
    return parse.whole_number(c, "bigint")


def rejection_reason(row_prefix: str = "") -> Column:
    """First validation failure of a raw row, NULL when the row is valid.
    Conflicts are decided per report number elsewhere."""
    def c(name: str) -> Column:
        return F.col(row_prefix + name)

    code_bad = F.lit(False)
    for name in _CODE_COLUMNS:
        code_bad = code_bad | parse.fails(parse.whole_number(c(name), "smallint"), c(name))
    return (
        F.when(text.is_missing(c("dr_no")), F.lit("missing_key"))
        .when(report_number(c("dr_no")).isNull(), F.lit("bad_key"))
        .when(text.is_missing(c("date_rptd")), F.lit("missing_date"))
        .when(parse.report_date(c("date_rptd")).isNull(), F.lit("bad_date"))
        .when(text.is_missing(c("crm_cd")), F.lit("missing_crime"))
        .when(code_bad, F.lit("bad_code"))
    )


def split_repeated(stacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw rows with a parseable report number (``crime_key``) in two
    parts: rows whose number occurs once, and the rows of repeated numbers.

    Counting the numbers moves nothing but keys, and only the second part has
    to be compared by report. If more numbers repeat than a broadcast should
    hold, all rows are in the second part."""
    keyed = stacked.select(report_number("dr_no").alias("crime_key"), *rules.RAW_COLUMNS).where(F.col("crime_key").isNotNull())
    copies = keyed.groupBy("crime_key").agg(F.count(F.lit(1)).alias("copies"))
    store.checkpoint_dir(stacked.sparkSession)
    repeated = copies.where(F.col("copies") > 1).select(F.col("crime_key").alias("_repeated")).checkpoint()
    if repeated.count() > joins.MOST_BROADCAST_KEYS:
        return keyed.limit(0), keyed
    known = F.broadcast(repeated)
    is_repeated = F.col("crime_key") == F.col("_repeated")
    return keyed.join(known, is_repeated, "left_anti"), keyed.join(known, is_repeated, "left_semi")


def agreed_rows(repeated: DataFrame) -> DataFrame:
    """One raw row for every report number whose rows are all identical."""
    row = F.struct(*rules.RAW_COLUMNS)
    by_number = repeated.groupBy("crime_key").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return by_number.where(F.col("lo").eqNullSafe(F.col("hi"))).select("crime_key", "lo.*")


def clean_reports(single: DataFrame, repeated: DataFrame) -> DataFrame:
    """Reports whose copies all agree and whose row passes validation,
    parsed into typed columns (codes trimmed, blanks NULL)."""
    return parse_reports(single).unionByName(parse_reports(agreed_rows(repeated)))


def parse_reports(rows: DataFrame) -> DataFrame:
    """Raw rows (``crime_key`` plus the 20 text columns) that pass
    validation, parsed into the typed staging columns."""
    valid = rows.where(rejection_reason().isNull())
    return valid.select(*staging_columns())


def _status_key(c: Column | str) -> Column:
    mapping = {code: key for code, (key, _, _) in rules.STATUS_RULES.items()}
    return classify.recode(c, mapping, rules.STATUS_UNKNOWN[0]).cast("smallint")


def fact_from_reports(reports: DataFrame, *also: str) -> DataFrame:
    """The fact rows: member keys by expression (unknown members included),
    cleaned streets and coordinates; ``also`` names columns to carry along."""
    sex = F.col("sex_code")
    descent = F.col("descent_code")
    return reports.select(
        "crime_key",
        "report_date",
        F.coalesce("district", F.lit(rules.UNKNOWN_DISTRICT).cast("smallint")).alias("district"),
        "main_crime",
        F.when(F.col("age_raw") != 0, F.abs(F.col("age_raw").cast("int"))).try_cast("smallint").alias("victim_age"),
        F.when(sex.isin(list(rules.SEX_LABELS)), sex).otherwise(F.lit(rules.UNKNOWN_SEX)).alias("victim_sex"),
        F.when(descent.isNull() | descent.isin(list(rules.ETHNICITY_NOT_RECORDED)), F.lit(rules.UNKNOWN_ETHNICITY))
        .otherwise(descent)
        .alias("victim_ethnicity"),
        F.when(F.col("premis_cd").isNull() | F.col("premis_desc").isNull(), F.lit(rules.UNKNOWN_LOCATION_TYPE))
        .otherwise(F.col("premis_cd"))
        .cast("smallint")
        .alias("location_type"),
        F.when(F.col("weapon_cd").isNull() | F.col("weapon_desc").isNull(), F.lit(rules.UNKNOWN_WEAPON))
        .otherwise(F.col("weapon_cd"))
        .cast("smallint")
        .alias("weapon"),
        _status_key("status_code").alias("status"),
        text.clean_street("location").alias("rounded_street"),
        text.clean_street("cross_street_raw").alias("cross_street"),
        F.when(F.col("lat") != 0, F.col("lat")).alias("latitude"),
        F.when(F.col("lon") != 0, F.col("lon")).alias("longitude"),
        *also,
    )


# ---------------------------------------------------------------- dimensions


def crime_labels(stacked: DataFrame, strict: bool = True) -> DataFrame:
    """(crime, raw description) over every raw row of both extracts, one
    description per code after the fixed labels; a second description fails
    the job."""
    rows = stacked.select(
        parse.whole_number("crm_cd", "smallint").alias("crime"),
        text.trimmed("crm_cd_desc").alias("desc"),
    )
    fixes = None
    for code, label in rules.CRIME_LABEL_FIXES.items():
        cond = F.col("crime") == F.lit(code)
        fixes = F.when(cond, F.lit(label)) if fixes is None else fixes.when(cond, F.lit(label))
    if fixes is not None:
        rows = rows.withColumn("desc", F.when(F.col("desc").isNotNull(), fixes.otherwise(F.col("desc"))))
    return dimensions.labelled_codes(
        rows, "crime", "desc", "crime", "crime_name_raw",
        conflict_message="crime_dim: a crime code carries two different descriptions",
        strict=strict,
    )


def crime_dim(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """One member per crime code of the fact, title-cased name."""
    codes = fact.select(F.col("main_crime").alias("crime")).distinct()
    fixed = F.lit(None).cast("string")
    for code, label in rules.CRIME_LABEL_FIXES.items():
        fixed = F.when(F.col("crime") == F.lit(code), F.lit(label)).otherwise(fixed)
    return codes.join(labels, "crime", "left").select(
        F.col("crime").cast("smallint").alias("crime"),
        text.title_case(F.coalesce(fixed, F.col("crime_name_raw"))).alias("crime_name"),
    )


def ethnicity_dim(reports: DataFrame) -> DataFrame:
    return dimensions.decode_dimension(
        reports.select(F.col("descent_code").alias("victim_ethnicity")),
        "victim_ethnicity",
        rules.ETHNICITY_LABELS,
        "ethnicity_description",
        exclude=rules.ETHNICITY_NOT_RECORDED,
        unknown_key=rules.UNKNOWN_ETHNICITY,
    )


def sex_dim(reports: DataFrame) -> DataFrame:
    return dimensions.collapse_dimension(
        reports.select(F.col("sex_code").alias("victim_sex")),
        "victim_sex",
        rules.SEX_LABELS,
        "sex_description",
        other_key=rules.UNKNOWN_SEX,
    )


def location_type_dim(reports: DataFrame, strict: bool = True) -> DataFrame:
    return dimensions.dimension_with_unknown(
        reports, "premis_cd", "premis_desc", "location_type", "loc_type_description",
        rules.UNKNOWN_LOCATION_TYPE, formatter=text.title_case, strict=strict,
    )


def weapon_dim(reports: DataFrame, strict: bool = True) -> DataFrame:
    return dimensions.dimension_with_unknown(
        reports, "weapon_cd", "weapon_desc", "weapon", "weapon_description",
        rules.UNKNOWN_WEAPON, formatter=text.title_case, strict=strict,
    )


STATUS_SCHEMA = StructType(
    [
        StructField("status", ShortType(), False),
        StructField("status_name", StringType(), False),
        StructField("person_type", StringType(), True),
    ]
)


def status_rule_rows() -> list[tuple]:
    rows = [(key, name, person) for key, name, person in rules.STATUS_RULES.values()]
    rows.append(rules.STATUS_UNKNOWN)
    return rows


def status_dim(fact: DataFrame) -> DataFrame:
    return dimensions.recode_dimension(
        fact, "status", status_rule_rows(), STATUS_SCHEMA, always=(rules.STATUS_UNKNOWN[0],)
    )


# ----------------------------------------------------------- district dimension


def district_file(districts: DataFrame) -> DataFrame:
    """The district file typed: identical rows (apart from the export's row
    id) once."""
    return districts.select(
        parse.whole_number("repdist", "smallint").alias("district"),
        parse.whole_number("prec", "int").alias("prec"),
        text.trimmed("bureau").alias("bureau"),
        parse.decimal_number("shape_area").alias("shape_area"),
        parse.decimal_number("shape_length").alias("shape_length"),
    ).distinct()


def area_names(reports: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct (area code, area name) pairs of the cleaned reports."""
    return dimensions.labelled_codes(
        reports, "area_code", "area_name", "area_code", "area",
        conflict_message="district_dim: an area code carries two names", strict=strict,
    )


def district_area_names(reports: DataFrame, districts: DataFrame, strict: bool = True) -> DataFrame:
    """File districts with the area name of their area code (NULL when no
    report has that code); bureau as in the file."""
    file_rows = district_file(districts)
    names = area_names(reports, strict)
    joined = file_rows.join(names, file_rows["prec"] == names["area_code"], "left")
    return joined.select(
        "district",
        "area",
        "bureau",
        F.col("shape_area").cast("double"),
        F.col("shape_length").cast("double"),
    )


def district_ranges(named_districts: DataFrame) -> DataFrame:
    """Per (area, bureau): first and last district and the block of whole
    hundreds they span."""
    r = dimensions.key_ranges(named_districts, "district", ["area", "bureau"], rules.DISTRICT_BLOCK)
    return r.select(
        "area",
        "bureau",
        F.col("first_district"),
        F.col("last_district"),
        "range_start",
        "range_end",
    )


def missing_districts(reports: DataFrame, districts: DataFrame) -> DataFrame:
    """Districts of the cleaned reports (before the unknown default) that
    the file lacks, with their report counts."""
    file_keys = district_file(districts).select("district").where(F.col("district").isNotNull()).distinct()
    used = reports.where(F.col("district").isNotNull()).groupBy("district").agg(F.count(F.lit(1)).alias("reports"))
    return used.join(file_keys, "district", "left_anti")


def inferred_districts(reports: DataFrame, districts: DataFrame, strict: bool = True) -> DataFrame:
    """Missing districts with the area and bureau of the range holding them
    (NULL when none); bureau as in the file."""
    named = district_area_names(reports, districts, strict)
    ranges = district_ranges(named)
    return dimensions.complete_dimension(
        reports.select("district"),
        named.where(F.col("district").isNotNull()),
        "district",
        ranges,
        ["area", "bureau"],
        strict=strict,
    )


def district_dim(reports: DataFrame, districts: DataFrame, strict: bool = True) -> DataFrame:
    """File districts, inferred missing districts and the unknown district,
    bureau title-cased; one member per district, or the job fails (with
    ``strict``)."""
    named = district_area_names(reports, districts, strict)
    inferred = inferred_districts(reports, districts, strict).select(
        "district", "area", "bureau",
        F.lit(None).cast("double").alias("shape_area"),
        F.lit(None).cast("double").alias("shape_length"),
    )
    both = named.unionByName(inferred).where(F.col("district") != F.lit(rules.UNKNOWN_DISTRICT))
    unknown = reports.sparkSession.range(1).select(
        F.lit(rules.UNKNOWN_DISTRICT).cast("smallint").alias("district"),
        F.lit(None).cast("string").alias("area"),
        F.lit(None).cast("string").alias("bureau"),
        F.lit(None).cast("double").alias("shape_area"),
        F.lit(None).cast("double").alias("shape_length"),
    )
    dim = both.where(F.col("district").isNotNull()).unionByName(unknown)
    dim = dim.withColumn("bureau", text.title_case(F.col("bureau")))
    if not strict:
        return dim
    return integrity.guard_unique(dim, "district", "district_dim: a district has two different members")


# ---------------------------------------------------------------- the build


@dataclass
class Star:
    """The lazy tables of one build."""

    stacked: DataFrame
    repeated: DataFrame
    reports: DataFrame
    fact: DataFrame
    dims: dict[str, DataFrame] = field(default_factory=dict)
    version: str | None = None

    def dim(self, name: str) -> DataFrame:
        return self.dims[name]


def star_dimensions(reports: DataFrame, fact: DataFrame, label_rows: DataFrame, districts: DataFrame,
                    strict: bool = True) -> dict[str, DataFrame]:
    """The seven dimensions over cleaned reports, their fact rows, the raw
    rows that carry crime labels, and the district file."""
    return {
        "district_dim": district_dim(reports, districts, strict),
        "crime_dim": crime_dim(fact, crime_labels(label_rows, strict)),
        "ethnicity_dim": ethnicity_dim(reports),
        "sex_dim": sex_dim(reports),
        "location_type_dim": location_type_dim(reports, strict),
        "weapon_dim": weapon_dim(reports, strict),
        "status_dim": status_dim(fact),
    }


def build_star(archive: DataFrame, current: DataFrame, districts: DataFrame, strict: bool = True) -> Star:
    """All tables of the star as lazy DataFrames over the three inputs; only
    the repeated report numbers are looked up at once.
    With ``strict`` a duplicate dimension key fails the job at run time;
    without it duplicates are kept so checks can count them."""
    stacked = stack_extracts(archive, current)
    single, repeated = split_repeated(stacked)
    reports = clean_reports(single, repeated)
    fact = fact_from_reports(reports)
    dims = star_dimensions(reports, fact, stacked, districts, strict)
    return Star(stacked=stacked, repeated=repeated, reports=reports, fact=fact, dims=dims)


def quarantine(star: Star) -> DataFrame:
    """Distinct raw rows kept out of the fact, with the first reason that
    applies (``conflict`` when the report number has differing rows).

    Invalid rows need no comparison; the rows of repeated report numbers are
    made distinct and counted by number."""
    reason = rejection_reason()
    columns = ("dr_no", "date_rptd", "crm_cd")
    invalid = star.stacked.select(*rules.RAW_COLUMNS).where(reason.isNotNull()).distinct().select(*columns, reason.alias("reason"))
    versions = star.repeated.select("crime_key", *rules.RAW_COLUMNS).distinct()
    differing = versions.groupBy("crime_key").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)
    conflicts = versions.where(reason.isNull()).join(differing, "crime_key", "left_semi")
    return invalid.unionByName(conflicts.select(*columns, F.lit("conflict").alias("reason")))
