"""Domain rules of the incident warehouse, kept as plain data.

Every operator takes its rules as arguments; these are the defaults the
incident pipeline passes. Values that must match the published data model
(labels, keyword rules, code lists) are written out in their natural order.
"""

from __future__ import annotations

import datetime as _dt

# The 20 text columns of both raw extracts, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "dr_no",
    "date_rptd",
    "area",
    "area_name",
    "rpt_dist_no",
    "crm_cd",
    "crm_cd_desc",
    "vict_age",
    "vict_sex",
    "vict_descent",
    "premis_cd",
    "premis_desc",
    "weapon_used_cd",
    "weapon_desc",
    "status",
    "status_desc",
    "location",
    "cross_street",
    "lat",
    "lon",
)

# The columns of the raw reporting-district file.
DISTRICT_COLUMNS: tuple[str, ...] = (
    "objectid",
    "repdist",
    "prec",
    "bureau",
    "shape_area",
    "shape_length",
)

# Extract names, as stamped on staged rows.
ARCHIVE = "archive"
CURRENT = "current"

# Report dates arrive as text in this layout (time is always midnight).
REPORT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# The reporting model keeps reports dated on or after this day.
MODEL_START = _dt.date(2016, 1, 1)

# Crime code 522 carries a different description in each extract; the star
# always uses this one (before title-casing).
CRIME_LABEL_FIXES: dict[int, str] = {
    522: "VEHICLE, STOLEN - OTHER (MOTORIZED SCOOTERS, BIKES, ETC)",
}

# Characters after which the title-case function starts a capital.
# An apostrophe does not start one ("Owner's").
TITLE_CASE_SEPARATORS = " ;:!?,._-/&("

# Victim descent labels by code. Any other code reads UNKNOWN_LABEL.
ETHNICITY_LABELS: dict[str, str] = {
    "A": "Asian (Other)",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latino/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "N": "Non-Hispanic/Non-Latino",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "Z": "Asian Indian",
}

UNKNOWN_LABEL = "Unknown"

# Victim sex labels; every other value collapses into the unknown member.
SEX_LABELS: dict[str, str] = {"M": "Male", "F": "Female"}

# Unknown members of the dimensions, by fact column.
UNKNOWN_DISTRICT = 0
UNKNOWN_SEX = "X"
UNKNOWN_ETHNICITY = "X"
UNKNOWN_LOCATION_TYPE = 0
UNKNOWN_WEAPON = 0
UNKNOWN_STATUS = 6

# Descent values that mean "not recorded" besides a missing value.
ETHNICITY_NOT_RECORDED = ("-",)

# Investigation status: raw code -> (key, status name, person type).
# Anything else, a missing value included, is key 6.
STATUS_RULES: dict[str, tuple[int, str, str | None]] = {
    "AA": (1, "Arrest", "Adult"),
    "JA": (2, "Arrest", "Juvenile"),
    "AO": (3, "No Arrest", "Adult"),
    "JO": (4, "No Arrest", "Juvenile"),
    "IC": (5, "Investigation", None),
}
STATUS_UNKNOWN: tuple[int, str, str | None] = (6, "Unknown", None)

# Statuses up to this key are arrests.
ARREST_MAX_STATUS = 2
JUVENILE = "Juvenile"

# Literal substring replacements on crime names, applied in order.
CRIME_NAME_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    ("Criminal Threats - No Weapon Displayed", "Criminal Threats"),
    ("Letters, Lewd  -  Telephone Calls, Lewd", "Lewd Letters or Calls"),
    ("Other Miscellaneous Crime", "Other Mixed Crimes"),
)

# Crime cluster rules: (substring, cluster), first case-sensitive match wins;
# a description that matches none is its own cluster.
CRIME_CLUSTER_RULES: tuple[tuple[str, str], ...] = (
    ("Homicide", "Homicide"),
    ("Theft Of Identity", "Identity Theft"),
    ("Theft ", "Theft"),
    ("Theft,", "Theft"),
    ("Shoplifting", "Theft"),
    ("Theft-", "Theft"),
    ("Robbery", "Robbery"),
    ("Stolen", "Stolen"),
    ("Burglary", "Burglary"),
    ("Rape", "Rape"),
    ("Vandalism", "Vandalism"),
    ("Bunco", "Bunco"),
    ("Lynching", "Lynching"),
    ("Assault", "Assault"),
    ("Credit Cards, Fraud", "Fraud"),
    ("Till Tap", "Shoplifting"),
    ("Battery", "Battery"),
    ("Kidnapping", "Kidnapping"),
    ("Abortion", "Abortion"),
    ("Violation Of", "Violation Of Court Order"),
    ("Document Worthless", "Document Worthless"),
    ("Dishonest Employee", "Employee Theft"),
    ("Shots Fired", "Shots Fired"),
)

# Clusters flagged Violent (compared without case); all others are Non Violent.
VIOLENT_CLUSTERS: tuple[str, ...] = (
    "Homicide",
    "Rape",
    "Assault",
    "Shots Fired",
    "Purse Snatching",
    "Lynching",
    "Resisting Arrest",
    "Battery",
    "Bomb Scare",
    "Lascivious act with child",
    "Crm Agnst Chld (13 Or Under) (14-15 & Susp 10 Yrs Older)",
    "Human Trafficking - Commercial Sex Acts",
    "Human Trafficking - Involuntary Servitude",
    "Beastiality, Crime Against Nature Sexual Asslt With Anim",
    "Kidnapping",
    "Child Stealing",
    "Manslaughter, Negligent",
)
VIOLENT = "Violent"
NON_VIOLENT = "Non Violent"

# Weapon codes that are firearms: inclusive ranges and single codes.
FIREARM_RANGES: tuple[tuple[int, int], ...] = ((101, 125),)
FIREARM_CODES: tuple[int, ...] = (500, 505)
FIREARM = "Firearm"
NO_FIREARM = "No Firearm"

# Ethnicity groups by descent code, first match wins; the rest is OTHER_GROUP.
ETHNICITY_GROUPS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Asian", ("A", "C", "D", "F", "J", "K", "V", "Z")),
    ("Latino", ("H",)),
    ("White", ("W",)),
    ("Black", ("B",)),
)
OTHER_GROUP = "Other"

# Victim age bands: right-closed upper edges with their labels; above the
# last edge the label is AGE_OVER_LABEL. Ages of 0 or less have no band.
AGE_BANDS: tuple[tuple[int, str], ...] = (
    (10, "1-10"),
    (20, "11-20"),
    (30, "21-30"),
    (40, "31-40"),
    (50, "41-50"),
    (60, "51-60"),
    (70, "61-70"),
)
AGE_OVER_LABEL = "70+"

# Two intimate-partner descriptions read as one on the Most Common Crime card.
MOST_COMMON_ALIASES: dict[str, str] = {
    "INTIMATE PARTNER - SIMPLE ASSAULT": "Intimate Partner - Assault",
    "INTIMATE PARTNER - AGGRAVATED ASSAULT": "Intimate Partner - Assault",
}

# Districts are numbered in blocks of one hundred per area.
DISTRICT_BLOCK = 100
