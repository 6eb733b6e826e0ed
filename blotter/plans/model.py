"""The reporting model shaped from a star build.

The model fact keeps the reports dated on or after a cut-off (a filter that
reaches the Parquet scan and prunes year partitions when the star is read
from storage), adds the age band, and drops the coordinates. Each lookup is a
dimension with display columns computed from rules; lookups are a few hundred
rows and are joined to the fact only when a report names them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import classify, text
from blotter.operators import cleaning, dimensions, joins
from blotter.plans.star import Star

MODEL_COLUMNS: tuple[str, ...] = (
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
    "victim_age_group",
)

WIDE_COLUMNS: tuple[str, ...] = (
    "crime_key",
    "report_date",
    "district",
    "area",
    "bureau_lower",
    "main_crime",
    "crime_description",
    "crime_cluster",
    "violent",
    "victim_age",
    "victim_age_group",
    "victim_sex",
    "sex_description",
    "victim_ethnicity",
    "ethnicity_group",
    "location_type",
    "loc_type_description",
    "weapon",
    "weapon_type",
    "status",
    "status_name",
    "person_type",
    "arrest",
    "rounded_street",
    "cross_street",
)

# The written model: each table's display name and its columns' display names.
DISPLAY_NAMES: dict[str, tuple[str, dict[str, str]]] = {
    "model_fact": ("Crimes", {
        "crime_key": "Crime Key",
        "report_date": "Report Date",
        "district": "District",
        "main_crime": "Main Crime",
        "victim_age": "Victim Age",
        "victim_sex": "Victim Sex",
        "victim_ethnicity": "Victim Ethnicity",
        "location_type": "Location Type",
        "weapon": "Weapon",
        "status": "Status",
        "rounded_street": "Rounded Street",
        "cross_street": "Cross Street",
        "victim_age_group": "Victim Age Group",
    }),
    "crime_lookup": ("Crime Lookup", {
        "crime": "Crime", "crime_description": "Crime Description", "crime_cluster": "Crime Cluster", "violent": "Violent",
    }),
    "district_lookup": ("District Lookup", {
        "district": "District", "area": "Area", "bureau_lower": "Bureau (Lowercase)", "bureau_upper": "Bureau (Uppercase)",
    }),
    "ethnicity_lookup": ("Victim Ethnicity Lookup", {
        "victim_ethnicity": "Victim Ethnicity", "ethnicity_description": "Ethnicity Description",
        "ethnicity_group": "EthnicityGroup",
    }),
    "sex_lookup": ("Victim Sex Lookup", {
        "victim_sex": "Victim Sex", "description_proper": "Sex Description (Proper)",
        "description_upper": "Sex Description (Uppercase)",
    }),
    "location_type_lookup": ("LocationType Lookup", {
        "location_type": "Location Type", "loc_type_description": "Loc. Type Description",
    }),
    "weapon_lookup": ("Weapon Lookup", {
        "weapon": "Weapon", "weapon_description": "Weapon Description", "weapon_type": "Weapon Type",
    }),
    "status_lookup": ("Status Lookup", {
        "status": "Status", "status_name": "Status Name", "person_type": "Person Type", "arrest": "Arrest",
    }),
    "calendar": ("Calendar Table", {"date": "Date", "year": "Year", "quarter": "Quarter", "month": "Month"}),
}


def model_fact(fact: DataFrame, start: dt.date = rules.MODEL_START) -> DataFrame:
    """Reports on or after ``start`` with their age band, without
    coordinates."""
    since = cleaning.filter_since(fact, "report_date", start)
    return since.select(
        *[c for c in MODEL_COLUMNS if c != "victim_age_group"],
        classify.band("victim_age").alias("victim_age_group"),
    )


def crime_lookup(crime_dim: DataFrame) -> DataFrame:
    """Shortened description, keyword cluster and violent flag per crime."""
    desc = text.replace_text("crime_name", rules.CRIME_NAME_REPLACEMENTS)
    shaped = crime_dim.select("crime", desc.alias("crime_description"))
    clustered = shaped.withColumn("crime_cluster", classify.classify_keywords("crime_description"))
    return clustered.withColumn("violent", classify.flag_members("crime_cluster"))


def district_lookup(district_dim: DataFrame) -> DataFrame:
    """Area and the bureau's first word, as is and upper-cased."""
    first = text.before_delimiter("bureau", " ")
    return district_dim.select("district", "area", first.alias("bureau_lower"), F.upper(first).alias("bureau_upper"))


def weapon_lookup(weapon_dim: DataFrame) -> DataFrame:
    """Weapon code widened to long, with its firearm class."""
    w = F.col("weapon").cast("long")
    return weapon_dim.select(w.alias("weapon"), "weapon_description", classify.classify_codes(w).alias("weapon_type"))


def status_lookup(status_dim: DataFrame) -> DataFrame:
    """Upper-case person type and the arrest flag."""
    return status_dim.select(
        "status",
        "status_name",
        F.upper("person_type").alias("person_type"),
        classify.flag_threshold("status").alias("arrest"),
    )


def sex_lookup(sex_dim: DataFrame) -> DataFrame:
    return sex_dim.select(
        "victim_sex",
        F.col("sex_description").alias("description_proper"),
        F.upper("sex_description").alias("description_upper"),
    )


def ethnicity_lookup(ethnicity_dim: DataFrame) -> DataFrame:
    return ethnicity_dim.select(
        "victim_ethnicity", "ethnicity_description", classify.group_codes("victim_ethnicity").alias("ethnicity_group")
    )


def location_type_lookup(location_type_dim: DataFrame) -> DataFrame:
    return location_type_dim.select("location_type", "loc_type_description")


@dataclass
class Model:
    """The lazy tables of the reporting model."""

    fact: DataFrame
    lookups: dict[str, DataFrame] = field(default_factory=dict)
    calendar: DataFrame | None = None

    def lookup(self, name: str) -> DataFrame:
        return self.lookups[name]


def build_model(star: Star, start: dt.date = rules.MODEL_START) -> Model:
    """Model fact, eight lookups (the crime lookup carries the violent flag)
    and the calendar over the model dates."""
    fact = model_fact(star.fact, start)
    lookups = {
        "crime_lookup": crime_lookup(star.dim("crime_dim")),
        "district_lookup": district_lookup(star.dim("district_dim")),
        "weapon_lookup": weapon_lookup(star.dim("weapon_dim")),
        "status_lookup": status_lookup(star.dim("status_dim")),
        "sex_lookup": sex_lookup(star.dim("sex_dim")),
        "ethnicity_lookup": ethnicity_lookup(star.dim("ethnicity_dim")),
        "location_type_lookup": location_type_lookup(star.dim("location_type_dim")),
    }
    return Model(fact=fact, lookups=lookups, calendar=dimensions.calendar(fact, "report_date"))


# Which lookup columns each wide attribute comes from: lookup -> (key, columns).
_WIDE_SOURCES: dict[str, tuple[str, tuple[str, ...]]] = {
    "district_lookup": ("district", ("area", "bureau_lower")),
    "crime_lookup": ("main_crime", ("crime_description", "crime_cluster", "violent")),
    "sex_lookup": ("victim_sex", ("sex_description",)),
    "ethnicity_lookup": ("victim_ethnicity", ("ethnicity_group",)),
    "location_type_lookup": ("location_type", ("loc_type_description",)),
    "weapon_lookup": ("weapon", ("weapon_type",)),
    "status_lookup": ("status", ("status_name", "person_type", "arrest")),
}

_LOOKUP_KEYS = {
    "district_lookup": "district",
    "crime_lookup": "crime",
    "sex_lookup": "victim_sex",
    "ethnicity_lookup": "victim_ethnicity",
    "location_type_lookup": "location_type",
    "weapon_lookup": "weapon",
    "status_lookup": "status",
}


def wide(model: Model, columns: tuple[str, ...] | list[str] = WIDE_COLUMNS) -> DataFrame:
    """The model fact joined to the lookups that ``columns`` need, one row
    per model row. Every fact key has a member, so inner joins are lossless;
    lookups not needed are not joined at all."""
    out = model.fact
    wanted = set(columns)
    for name, (fact_key, attrs) in _WIDE_SOURCES.items():
        if not wanted.intersection(attrs):
            continue
        lk = model.lookup(name)
        lkey = _LOOKUP_KEYS[name]
        if name == "sex_lookup":
            lk = lk.select("victim_sex", F.col("description_proper").alias("sex_description"))
        side = joins.member_side(lk.select(F.col(lkey).alias("_lk"), *attrs))
        key_col = F.col(fact_key).cast("long") if name == "weapon_lookup" else F.col(fact_key)
        out = out.join(side, key_col == side["_lk"], "inner").drop("_lk")
    return out.select(*columns)
