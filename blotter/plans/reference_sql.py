"""Reference SQL for the warehouse queries, written for DuckDB over the input
tables registered as views under their names (``reports_archive``,
``reports_current``, ``reporting_districts``, ``report_refresh``).

It restates each query's result in plain set-based SQL, independently of the
Spark plans, and the test suite compares the two. Shared steps are common
table expressions assembled from the constants below.
"""

from __future__ import annotations


def _missing(x: str) -> str:
    return f"(coalesce(trim({x}), '') = '')"


def _trimmed(x: str) -> str:
    return f"(CASE WHEN NOT {_missing(x)} THEN trim({x}) END)"


def _whole(x: str, typ: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS {typ}) END)"


def _date(x: str) -> str:
    shape = "'(?i)[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)'"
    return (f"(CASE WHEN regexp_full_match(trim({x}), {shape}) "
            f"THEN CAST(try_strptime(trim({x}), '%m/%d/%Y %I:%M:%S %p') AS DATE) END)")


def _title(x: str) -> str:
    low = f"lower({x})"
    return (f"array_to_string([CASE WHEN i = 1 OR contains(' ;:!?,._-/&(', substr({low}, i - 1, 1)) "
            f"THEN upper(substr({low}, i, 1)) ELSE substr({low}, i, 1) END "
            f"for i in range(1, length({low}) + 1)], '')")


def _street(x: str) -> str:
    return f"(CASE WHEN NOT {_missing(x)} THEN trim(regexp_replace({_title(x)}, ' {{2,}}', ' ', 'g')) END)"


_RAW = ("dr_no, date_rptd, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, vict_age, vict_sex, vict_descent, "
        "premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, location, cross_street, lat, lon")

_CODE_BAD = " OR ".join(
    f"(NOT {_missing(c)} AND {_whole(c, 'SMALLINT')} IS NULL)" for c in ("crm_cd", "premis_cd", "weapon_used_cd", "rpt_dist_no")
)

REASON_SQL = f"""CASE
  WHEN {_missing('dr_no')} THEN 'missing_key'
  WHEN {_whole('dr_no', 'BIGINT')} IS NULL THEN 'bad_key'
  WHEN {_missing('date_rptd')} THEN 'missing_date'
  WHEN {_date('date_rptd')} IS NULL THEN 'bad_date'
  WHEN {_missing('crm_cd')} THEN 'missing_crime'
  WHEN {_CODE_BAD} THEN 'bad_code'
END"""

_CLEAN_COLUMNS = f"""{_whole('dr_no', 'BIGINT')} AS crime_key,
  {_date('date_rptd')} AS report_date,
  {_whole('area', 'INTEGER')} AS area_code,
  {_trimmed('area_name')} AS area_name,
  {_whole('rpt_dist_no', 'SMALLINT')} AS district,
  {_whole('crm_cd', 'SMALLINT')} AS main_crime,
  {_trimmed('crm_cd_desc')} AS crime_name,
  {_whole('vict_age', 'SMALLINT')} AS age_raw,
  {_trimmed('vict_sex')} AS sex_code,
  {_trimmed('vict_descent')} AS descent_code,
  {_whole('premis_cd', 'SMALLINT')} AS premis_cd,
  {_trimmed('premis_desc')} AS premis_desc,
  {_whole('weapon_used_cd', 'SMALLINT')} AS weapon_cd,
  {_trimmed('weapon_desc')} AS weapon_desc,
  {_trimmed('status')} AS status_code,
  location, cross_street AS cross_street_raw,
  TRY_CAST(trim(lat) AS DOUBLE) AS lat,
  TRY_CAST(trim(lon) AS DOUBLE) AS lon"""

_FACT_COLUMNS = f"""crime_key, report_date,
  CAST(coalesce(district, 0) AS SMALLINT) AS district,
  main_crime,
  CAST(CASE WHEN age_raw <> 0 THEN abs(CAST(age_raw AS INTEGER)) END AS SMALLINT) AS victim_age,
  CASE WHEN sex_code IN ('M', 'F') THEN sex_code ELSE 'X' END AS victim_sex,
  CASE WHEN descent_code IS NULL OR descent_code = '-' THEN 'X' ELSE descent_code END AS victim_ethnicity,
  CAST(CASE WHEN premis_cd IS NULL OR premis_desc IS NULL THEN 0 ELSE premis_cd END AS SMALLINT) AS location_type,
  CAST(CASE WHEN weapon_cd IS NULL OR weapon_desc IS NULL THEN 0 ELSE weapon_cd END AS SMALLINT) AS weapon,
  CAST(CASE status_code WHEN 'AA' THEN 1 WHEN 'JA' THEN 2 WHEN 'AO' THEN 3 WHEN 'JO' THEN 4 WHEN 'IC' THEN 5 ELSE 6 END AS SMALLINT) AS status,
  {_street('location')} AS rounded_street,
  {_street('cross_street_raw')} AS cross_street,
  CASE WHEN lat <> 0 THEN lat END AS latitude,
  CASE WHEN lon <> 0 THEN lon END AS longitude"""

_ETHNICITY_CASE = """CASE victim_ethnicity
    WHEN 'A' THEN 'Asian (Other)' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian'
    WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latino/Mexican'
    WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean'
    WHEN 'L' THEN 'Laotian' WHEN 'N' THEN 'Non-Hispanic/Non-Latino' WHEN 'O' THEN 'Other'
    WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese'
    WHEN 'W' THEN 'White' WHEN 'Z' THEN 'Asian Indian' ELSE 'Unknown' END"""

_CLUSTER_RULES = (
    ("Homicide", "Homicide"), ("Theft Of Identity", "Identity Theft"), ("Theft ", "Theft"), ("Theft,", "Theft"),
    ("Shoplifting", "Theft"), ("Theft-", "Theft"), ("Robbery", "Robbery"), ("Stolen", "Stolen"),
    ("Burglary", "Burglary"), ("Rape", "Rape"), ("Vandalism", "Vandalism"), ("Bunco", "Bunco"),
    ("Lynching", "Lynching"), ("Assault", "Assault"), ("Credit Cards, Fraud", "Fraud"), ("Till Tap", "Shoplifting"),
    ("Battery", "Battery"), ("Kidnapping", "Kidnapping"), ("Abortion", "Abortion"),
    ("Violation Of", "Violation Of Court Order"), ("Document Worthless", "Document Worthless"),
    ("Dishonest Employee", "Employee Theft"), ("Shots Fired", "Shots Fired"),
)
_CLUSTER_CASE = ("CASE " + " ".join(f"WHEN contains(crime_description, '{k}') THEN '{v}'" for k, v in _CLUSTER_RULES)
                 + " ELSE crime_description END")

_VIOLENT = ("homicide", "rape", "assault", "shots fired", "purse snatching", "lynching", "resisting arrest", "battery",
            "bomb scare", "lascivious act with child", "crm agnst chld (13 or under) (14-15 & susp 10 yrs older)",
            "human trafficking - commercial sex acts", "human trafficking - involuntary servitude",
            "beastiality, crime against nature sexual asslt with anim", "kidnapping", "child stealing",
            "manslaughter, negligent")
_VIOLENT_LIST = ", ".join(f"'{v}'" for v in _VIOLENT)

# The star: staging, fact and dimensions, as common table expressions.
STAR_CTES = f"""stacked AS (
  SELECT 'archive' AS extract, {_RAW} FROM reports_archive
  UNION ALL SELECT 'current' AS extract, {_RAW} FROM reports_current
),
distinct_rows AS (SELECT DISTINCT {_RAW} FROM stacked),
versions AS (
  SELECT {_whole('dr_no', 'BIGINT')} AS k, count(*) AS n FROM distinct_rows
  WHERE {_whole('dr_no', 'BIGINT')} IS NOT NULL GROUP BY 1
),
reasoned AS (
  SELECT d.*, coalesce({REASON_SQL}, CASE WHEN v.n > 1 THEN 'conflict' END) AS reason
  FROM distinct_rows d LEFT JOIN versions v ON {_whole('d.dr_no', 'BIGINT')} = v.k
),
clean AS (SELECT {_CLEAN_COLUMNS} FROM reasoned WHERE reason IS NULL),
fact AS (SELECT {_FACT_COLUMNS} FROM clean),
crime_labels AS (
  SELECT crime, min(descr) AS descr FROM (
    SELECT {_whole('crm_cd', 'SMALLINT')} AS crime,
           CASE WHEN {_whole('crm_cd', 'SMALLINT')} = 522 AND NOT {_missing('crm_cd_desc')}
                THEN 'VEHICLE, STOLEN - OTHER (MOTORIZED SCOOTERS, BIKES, ETC)' ELSE {_trimmed('crm_cd_desc')} END AS descr
    FROM stacked) t
  WHERE crime IS NOT NULL AND descr IS NOT NULL GROUP BY crime
),
crime_dim AS (
  SELECT f.crime, {_title("CASE WHEN f.crime = 522 THEN 'VEHICLE, STOLEN - OTHER (MOTORIZED SCOOTERS, BIKES, ETC)' ELSE l.descr END")} AS crime_name
  FROM (SELECT DISTINCT main_crime AS crime FROM fact) f LEFT JOIN crime_labels l ON f.crime = l.crime
),
ethnicity_dim AS (
  SELECT victim_ethnicity, {_ETHNICITY_CASE} AS ethnicity_description FROM (
    SELECT descent_code AS victim_ethnicity FROM clean WHERE descent_code IS NOT NULL AND descent_code <> '-'
    UNION SELECT 'X') t
),
sex_dim AS (
  SELECT victim_sex, CASE victim_sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS sex_description
  FROM (SELECT sex_code AS victim_sex FROM clean WHERE sex_code IN ('M', 'F') UNION SELECT 'X') t
),
location_type_dim AS (
  SELECT premis_cd AS location_type, {_title('premis_desc')} AS loc_type_description
  FROM (SELECT DISTINCT premis_cd, premis_desc FROM clean WHERE premis_cd IS NOT NULL AND premis_desc IS NOT NULL AND premis_cd <> 0) t
  UNION ALL SELECT CAST(0 AS SMALLINT), 'Unknown'
),
weapon_dim AS (
  SELECT weapon_cd AS weapon, {_title('weapon_desc')} AS weapon_description
  FROM (SELECT DISTINCT weapon_cd, weapon_desc FROM clean WHERE weapon_cd IS NOT NULL AND weapon_desc IS NOT NULL AND weapon_cd <> 0) t
  UNION ALL SELECT CAST(0 AS SMALLINT), 'Unknown'
),
status_rules(status, status_name, person_type) AS (VALUES
  (1, 'Arrest', 'Adult'), (2, 'Arrest', 'Juvenile'), (3, 'No Arrest', 'Adult'), (4, 'No Arrest', 'Juvenile'),
  (5, 'Investigation', NULL), (6, 'Unknown', NULL)),
status_dim AS (
  SELECT CAST(r.status AS SMALLINT) AS status, r.status_name, r.person_type FROM status_rules r
  WHERE r.status IN (SELECT status FROM fact) OR r.status = 6
),
district_file AS (
  SELECT DISTINCT {_whole('repdist', 'SMALLINT')} AS district, {_whole('prec', 'INTEGER')} AS prec,
         {_trimmed('bureau')} AS bureau, TRY_CAST(trim(shape_area) AS DOUBLE) AS shape_area,
         TRY_CAST(trim(shape_length) AS DOUBLE) AS shape_length
  FROM reporting_districts
),
area_names AS (
  SELECT DISTINCT area_code, area_name FROM clean WHERE area_code IS NOT NULL AND area_name IS NOT NULL
),
district_area_names AS (
  SELECT f.district, a.area_name AS area, f.bureau, f.shape_area, f.shape_length
  FROM district_file f LEFT JOIN area_names a ON f.prec = a.area_code
),
district_ranges AS (
  SELECT area, bureau, min(district) AS first_district, max(district) AS last_district,
         CAST(floor(min(district) / 100) * 100 AS SMALLINT) AS range_start,
         CAST(floor(max(district) / 100) * 100 + 99 AS SMALLINT) AS range_end
  FROM district_area_names GROUP BY area, bureau
),
missing_districts AS (
  SELECT district, count(*) AS reports FROM clean
  WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM district_file WHERE district IS NOT NULL)
  GROUP BY district
),
inferred_districts AS (
  SELECT m.district, r.area, r.bureau FROM missing_districts m
  LEFT JOIN district_ranges r ON m.district BETWEEN r.range_start AND r.range_end
),
district_dim AS (
  SELECT district, area, {_title('bureau')} AS bureau, shape_area, shape_length FROM (
    SELECT district, area, bureau, shape_area, shape_length FROM district_area_names WHERE district IS NOT NULL AND district <> 0
    UNION ALL SELECT district, area, bureau, NULL, NULL FROM inferred_districts WHERE district <> 0
    UNION ALL SELECT 0, NULL, NULL, NULL, NULL) t
)"""

# The reporting model over the star: model fact, lookups and the wide rows.
MODEL_CTES = f"""model AS (
  SELECT crime_key, report_date, district, main_crime, victim_age, victim_sex, victim_ethnicity, location_type, weapon,
         status, rounded_street, cross_street,
         CASE WHEN victim_age > 0 AND victim_age <= 10 THEN '1-10' WHEN victim_age > 10 AND victim_age <= 20 THEN '11-20'
              WHEN victim_age > 20 AND victim_age <= 30 THEN '21-30' WHEN victim_age > 30 AND victim_age <= 40 THEN '31-40'
              WHEN victim_age > 40 AND victim_age <= 50 THEN '41-50' WHEN victim_age > 50 AND victim_age <= 60 THEN '51-60'
              WHEN victim_age > 60 AND victim_age <= 70 THEN '61-70' WHEN victim_age > 70 THEN '70+' END AS victim_age_group
  FROM fact WHERE report_date >= DATE '2016-01-01'
),
crime_shaped AS (
  SELECT crime, replace(replace(replace(crime_name, 'Criminal Threats - No Weapon Displayed', 'Criminal Threats'),
                 'Letters, Lewd  -  Telephone Calls, Lewd', 'Lewd Letters or Calls'),
                 'Other Miscellaneous Crime', 'Other Mixed Crimes') AS crime_description
  FROM crime_dim
),
crime_lookup AS (SELECT crime, crime_description, {_CLUSTER_CASE} AS crime_cluster FROM crime_shaped),
crime_violent AS (
  SELECT crime, crime_cluster, CASE WHEN lower(crime_cluster) IN ({_VIOLENT_LIST}) THEN 'Violent' ELSE 'Non Violent' END AS violent
  FROM crime_lookup
),
district_lookup AS (
  SELECT district, area, split_part(bureau, ' ', 1) AS bureau_lower, upper(split_part(bureau, ' ', 1)) AS bureau_upper
  FROM district_dim
),
weapon_lookup AS (
  SELECT CAST(weapon AS BIGINT) AS weapon, weapon_description,
         CASE WHEN weapon BETWEEN 101 AND 125 OR weapon IN (500, 505) THEN 'Firearm' ELSE 'No Firearm' END AS weapon_type
  FROM weapon_dim
),
status_lookup AS (
  SELECT status, status_name, upper(person_type) AS person_type, CASE WHEN status <= 2 THEN 'Arrest' ELSE 'No Arrest' END AS arrest
  FROM status_dim
),
sex_lookup AS (SELECT victim_sex, sex_description AS description_proper, upper(sex_description) AS description_upper FROM sex_dim),
ethnicity_lookup AS (
  SELECT victim_ethnicity, ethnicity_description,
         CASE WHEN victim_ethnicity IN ('A','C','D','F','J','K','V','Z') THEN 'Asian' WHEN victim_ethnicity = 'H' THEN 'Latino'
              WHEN victim_ethnicity = 'W' THEN 'White' WHEN victim_ethnicity = 'B' THEN 'Black' ELSE 'Other' END AS ethnicity_group
  FROM ethnicity_dim
),
wide AS (
  SELECT m.crime_key, m.report_date, m.district, d.area, d.bureau_lower, m.main_crime, c.crime_description, c.crime_cluster,
         v.violent, m.victim_age, m.victim_age_group, m.victim_sex, s.sex_description, m.victim_ethnicity, e.ethnicity_group,
         m.location_type, l.loc_type_description, m.weapon, w.weapon_type, m.status, st.status_name, st.person_type, st.arrest,
         m.rounded_street, m.cross_street, year(m.report_date) AS year
  FROM model m
  JOIN district_lookup d ON m.district = d.district
  JOIN crime_lookup c ON m.main_crime = c.crime
  JOIN crime_violent v ON m.main_crime = v.crime
  JOIN sex_dim s ON m.victim_sex = s.victim_sex
  JOIN ethnicity_lookup e ON m.victim_ethnicity = e.victim_ethnicity
  JOIN location_type_dim l ON m.location_type = l.location_type
  JOIN weapon_lookup w ON m.weapon = w.weapon
  JOIN status_lookup st ON m.status = st.status
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_STAR = _with(STAR_CTES)
_MODEL = _with(STAR_CTES, MODEL_CTES)

STAR_FACT_SQL = _STAR + "SELECT * FROM fact"

REJECTED_REPORTS_SQL = _STAR + "SELECT dr_no, date_rptd, crm_cd, reason FROM reasoned WHERE reason IS NOT NULL"

_TYPED_PARSERS = {
    "dr_no": lambda x: _whole(x, "BIGINT"),
    "date_rptd": _date,
    "rpt_dist_no": lambda x: _whole(x, "SMALLINT"),
    "crm_cd": lambda x: _whole(x, "SMALLINT"),
    "premis_cd": lambda x: _whole(x, "SMALLINT"),
    "weapon_used_cd": lambda x: _whole(x, "SMALLINT"),
    "vict_age": lambda x: _whole(x, "SMALLINT"),
    "lat": lambda x: f"TRY_CAST(trim({x}) AS DOUBLE)",
    "lon": lambda x: f"TRY_CAST(trim({x}) AS DOUBLE)",
}

CAST_FAILURES_SQL = """WITH both_extracts AS (
  SELECT 'archive' AS extract, * FROM reports_archive UNION ALL SELECT 'current' AS extract, * FROM reports_current
)
""" + "\nUNION ALL\n".join(
    f"""SELECT e.extract, '{c}' AS "column", count(b.extract) AS rows,
  count(b.extract) FILTER (WHERE {_missing('b.' + c)}) AS missing,
  count(b.extract) FILTER (WHERE NOT {_missing('b.' + c)} AND {parser('b.' + c)} IS NULL) AS failures
FROM (VALUES ('archive'), ('current')) e(extract) LEFT JOIN both_extracts b ON b.extract = e.extract GROUP BY e.extract"""
    for c, parser in _TYPED_PARSERS.items()
)

REPORT_KEY_DUPLICATES_SQL = f"""WITH stacked AS (
  SELECT 'archive' AS extract, {_RAW} FROM reports_archive
  UNION ALL SELECT 'current' AS extract, {_RAW} FROM reports_current
), present AS (SELECT *, trim(dr_no) AS k FROM stacked WHERE NOT {_missing('dr_no')}),
v AS (SELECT k, count(*) AS versions FROM (SELECT DISTINCT k, {_RAW} FROM present) t GROUP BY k)
SELECT p.k AS dr_no, count(*) AS copies, any_value(v.versions) AS versions, count(DISTINCT p.extract) = 2 AS in_both
FROM present p JOIN v ON p.k = v.k GROUP BY p.k HAVING count(*) > 1"""

REQUIRED_NULLS_SQL = "WITH stacked AS (SELECT * FROM reports_archive UNION ALL SELECT * FROM reports_current)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {_missing(c)}) AS nulls FROM stacked"""
    for c in ("dr_no", "date_rptd", "rpt_dist_no", "crm_cd", "vict_sex", "vict_descent", "premis_cd", "premis_desc",
              "weapon_used_cd", "weapon_desc", "status")
)

CRIME_LABEL_CONFLICTS_SQL = f"""WITH pairs AS (
  SELECT {_trimmed('crm_cd')} AS crm_cd, {_trimmed('crm_cd_desc')} AS crm_cd_desc, 'archive' AS extract FROM reports_archive
  UNION ALL SELECT {_trimmed('crm_cd')}, {_trimmed('crm_cd_desc')}, 'current' FROM reports_current
), present AS (SELECT * FROM pairs WHERE crm_cd IS NOT NULL AND crm_cd_desc IS NOT NULL)
SELECT crm_cd, crm_cd_desc, count(*) AS rows, string_agg(DISTINCT extract, ',' ORDER BY extract) AS extracts
FROM present WHERE crm_cd IN (SELECT crm_cd FROM present GROUP BY crm_cd HAVING count(DISTINCT crm_cd_desc) > 1)
GROUP BY crm_cd, crm_cd_desc"""

CRIME_LABEL_PAIRS_SQL = f"""SELECT {_trimmed('crm_cd')} AS crm_cd, {_trimmed('crm_cd_desc')} AS crm_cd_desc FROM reports_archive
UNION SELECT {_trimmed('crm_cd')}, {_trimmed('crm_cd_desc')} FROM reports_current"""

EXTRACT_UNION_SQL = f"""SELECT 'archive' AS extract, {_RAW} FROM reports_archive
UNION ALL SELECT 'current' AS extract, {_RAW} FROM reports_current"""

MISSING_DISTRICTS_SQL = _STAR + "SELECT district, reports FROM missing_districts"
DISTRICT_AREA_NAMES_SQL = _STAR + "SELECT * FROM district_area_names"
DISTRICT_RANGES_SQL = _STAR + "SELECT * FROM district_ranges"
INFERRED_DISTRICTS_SQL = _STAR + "SELECT * FROM inferred_districts"
DISTRICT_RANGE_OVERLAPS_SQL = _STAR + """SELECT a.area AS area_a, a.bureau AS bureau_a, b.area AS area_b, b.bureau AS bureau_b,
  greatest(a.range_start, b.range_start) AS overlap_start, least(a.range_end, b.range_end) AS overlap_end
FROM district_ranges a JOIN district_ranges b
  ON a.range_start <= b.range_end AND b.range_start <= a.range_end
 AND (a.area IS NULL AND b.area IS NOT NULL OR a.area < b.area
      OR a.area IS NOT DISTINCT FROM b.area AND (a.bureau IS NULL AND b.bureau IS NOT NULL OR a.bureau < b.bureau))"""
DISTRICT_DIM_SQL = _STAR + "SELECT * FROM district_dim"
CRIME_DIM_SQL = _STAR + "SELECT * FROM crime_dim"
ETHNICITY_DIM_SQL = _STAR + "SELECT * FROM ethnicity_dim"
SEX_DIM_SQL = _STAR + "SELECT * FROM sex_dim"
LOCATION_TYPE_DIM_SQL = _STAR + "SELECT * FROM location_type_dim"
WEAPON_DIM_SQL = _STAR + "SELECT * FROM weapon_dim"
STATUS_DIM_SQL = _STAR + "SELECT * FROM status_dim"

STAR_ORPHANS_SQL = _STAR + """SELECT * FROM (VALUES
  ('district', (SELECT count(*) FROM fact WHERE district NOT IN (SELECT district FROM district_dim))),
  ('main_crime', (SELECT count(*) FROM fact WHERE main_crime NOT IN (SELECT crime FROM crime_dim))),
  ('victim_sex', (SELECT count(*) FROM fact WHERE victim_sex NOT IN (SELECT victim_sex FROM sex_dim))),
  ('victim_ethnicity', (SELECT count(*) FROM fact WHERE victim_ethnicity NOT IN (SELECT victim_ethnicity FROM ethnicity_dim))),
  ('location_type', (SELECT count(*) FROM fact WHERE location_type NOT IN (SELECT location_type FROM location_type_dim))),
  ('weapon', (SELECT count(*) FROM fact WHERE weapon NOT IN (SELECT weapon FROM weapon_dim))),
  ('status', (SELECT count(*) FROM fact WHERE status NOT IN (SELECT status FROM status_dim)))
) t(relationship, orphans)"""

UNKNOWN_MEMBER_RATES_SQL = _STAR + """SELECT dimension, unknown_rows, unknown_rows / (SELECT count(*) FROM fact) AS share FROM (VALUES
  ('district', (SELECT count(*) FROM fact WHERE district = 0)),
  ('victim_sex', (SELECT count(*) FROM fact WHERE victim_sex = 'X')),
  ('victim_ethnicity', (SELECT count(*) FROM fact WHERE victim_ethnicity = 'X')),
  ('location_type', (SELECT count(*) FROM fact WHERE location_type = 0)),
  ('weapon', (SELECT count(*) FROM fact WHERE weapon = 0)),
  ('status', (SELECT count(*) FROM fact WHERE status = 6))
) t(dimension, unknown_rows)"""

CALENDAR_TABLE_SQL = _MODEL + """SELECT CAST(d AS DATE) AS date, year(d) AS year, quarter(d) AS quarter, month(d) AS month
FROM (SELECT unnest(generate_series(make_date(year(min(report_date)), 1, 1), make_date(year(max(report_date)), 12, 31),
                                     INTERVAL 1 DAY)) AS d FROM model) t"""

CRIME_LOOKUP_SQL = _MODEL + "SELECT * FROM crime_lookup"
CRIME_VIOLENT_FLAG_SQL = _MODEL + "SELECT * FROM crime_violent"
DISTRICT_LOOKUP_SQL = _MODEL + "SELECT * FROM district_lookup"
WEAPON_LOOKUP_SQL = _MODEL + "SELECT * FROM weapon_lookup"
STATUS_LOOKUP_SQL = _MODEL + "SELECT * FROM status_lookup"
SEX_LOOKUP_SQL = _MODEL + "SELECT * FROM sex_lookup"
ETHNICITY_LOOKUP_SQL = _MODEL + "SELECT * FROM ethnicity_lookup"
LOCATION_TYPE_LOOKUP_SQL = _MODEL + "SELECT * FROM location_type_dim"
MODEL_FACT_SQL = _MODEL + "SELECT * FROM model"
WIDE_CRIMES_SQL = _MODEL + "SELECT * EXCLUDE (year) FROM wide"

_JUV = "(status <= 2 AND lower(person_type) = 'juvenile')"

TOTAL_CRIMES_SQL = _MODEL + "SELECT area, year, count(*) AS crimes FROM wide GROUP BY area, year"
ARREST_COUNTS_SQL = _MODEL + """SELECT bureau_lower, year, count(*) AS crimes, count(*) FILTER (WHERE status <= 2) AS arrests,
  count(*) FILTER (WHERE status > 2) AS no_arrests FROM wide GROUP BY bureau_lower, year"""
JUVENILE_ARRESTS_SQL = _MODEL + f"SELECT area, year, count(*) FILTER (WHERE {_JUV}) AS juvenile_arrests FROM wide GROUP BY area, year"
SLICED_MEASURES_SQL = _MODEL + f"""SELECT area, count(*) FILTER (WHERE upper(person_type) = 'ADULT') AS crimes,
  count(*) FILTER (WHERE status <= 2 AND upper(person_type) = 'ADULT') AS arrests,
  count(*) FILTER (WHERE {_JUV}) AS juvenile_arrests
FROM wide WHERE victim_sex = 'F' AND year = 2022 GROUP BY area"""
CLUSTER_COUNTS_WITH_TOTAL_SQL = _MODEL + """SELECT crime_cluster, false AS is_total, count(*) AS crimes FROM wide GROUP BY crime_cluster
UNION ALL SELECT NULL, true, count(*) FROM wide"""
CRIME_SHARE_BY_AREA_SQL = _MODEL + "SELECT area, count(*) AS crimes, count(*) / sum(count(*)) OVER () AS share FROM wide GROUP BY area"
ARREST_SHARE_BY_AREA_SQL = _MODEL + """SELECT area, count(*) FILTER (WHERE status <= 2) AS arrests,
  count(*) FILTER (WHERE status <= 2) / nullif(sum(count(*) FILTER (WHERE status <= 2)) OVER (), 0) AS share FROM wide GROUP BY area"""
JUVENILE_SHARE_BY_AREA_SQL = _MODEL + f"""SELECT area, count(*) FILTER (WHERE {_JUV}) AS juvenile_arrests,
  count(*) FILTER (WHERE {_JUV}) / nullif(sum(count(*) FILTER (WHERE {_JUV})) OVER (), 0) AS share FROM wide GROUP BY area"""

CRIMES_PREV_YEAR_SQL = _MODEL + """, months AS (
  SELECT unnest(generate_series(min(date_trunc('month', report_date)), max(date_trunc('month', report_date)), INTERVAL 1 MONTH)) AS m
  FROM wide
), first_month AS (SELECT min(m) AS f FROM months),
areas AS (SELECT DISTINCT area FROM wide),
counts AS (SELECT area, date_trunc('month', report_date) AS m, count(*) AS n FROM wide GROUP BY ALL)
SELECT a.area, year(mo.m) AS year, month(mo.m) AS month, coalesce(c.n, 0) AS crimes,
  CASE WHEN mo.m - INTERVAL 12 MONTH < (SELECT f FROM first_month) THEN NULL ELSE coalesce(p.n, 0) END AS crimes_prev
FROM areas a CROSS JOIN months mo
LEFT JOIN counts c ON c.area IS NOT DISTINCT FROM a.area AND c.m = mo.m
LEFT JOIN counts p ON p.area IS NOT DISTINCT FROM a.area AND p.m = mo.m - INTERVAL 12 MONTH"""


def _yearly(group: str, measure: str, prev: str, change: bool = True) -> str:
    body = _MODEL + f""", years AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM wide),
groups AS (SELECT DISTINCT {group} AS g FROM wide),
counts AS (SELECT {group} AS g, year, {measure} AS n FROM wide GROUP BY ALL),
grid AS (
  SELECT gr.g, y.year, coalesce(c.n, 0) AS n,
         CASE WHEN y.year = (SELECT min(year) FROM years) THEN NULL ELSE coalesce(p.n, 0) END AS p
  FROM groups gr CROSS JOIN years y
  LEFT JOIN counts c ON c.g IS NOT DISTINCT FROM gr.g AND c.year = y.year
  LEFT JOIN counts p ON p.g IS NOT DISTINCT FROM gr.g AND p.year = y.year - 1)
SELECT g AS {group}, year, n AS {prev[0]}, p AS {prev[1]}"""
    if change:
        body += ", CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE n / p - 1 END AS change"
    return body + " FROM grid"


JUVENILE_PREV_YEAR_SQL = _yearly("area", f"count(*) FILTER (WHERE {_JUV})", ("juvenile_arrests", "juvenile_prev"), change=False)
CRIMES_YOY_SQL = _yearly("crime_cluster", "count(*)", ("crimes", "crimes_prev"))
ARRESTS_YOY_SQL = _yearly("area", "count(*) FILTER (WHERE status <= 2)", ("arrests", "arrests_prev"))
JUVENILE_YOY_SQL = _yearly("bureau_lower", f"count(*) FILTER (WHERE {_JUV})", ("juvenile_arrests", "juvenile_prev"))

AREA_YEAR_DASHBOARD_SQL = _MODEL + f""", years AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM wide),
areas AS (SELECT DISTINCT area FROM wide),
counts AS (SELECT area, year, count(*) AS c, count(*) FILTER (WHERE status <= 2) AS a, count(*) FILTER (WHERE {_JUV}) AS j
           FROM wide GROUP BY ALL),
grid AS (
  SELECT ar.area, y.year, coalesce(c.c, 0) AS crimes, coalesce(c.a, 0) AS arrests, coalesce(c.j, 0) AS juvenile_arrests,
         CASE WHEN y.year = (SELECT min(year) FROM years) THEN NULL ELSE coalesce(p.c, 0) END AS crimes_prev,
         CASE WHEN y.year = (SELECT min(year) FROM years) THEN NULL ELSE coalesce(p.a, 0) END AS arrests_prev,
         CASE WHEN y.year = (SELECT min(year) FROM years) THEN NULL ELSE coalesce(p.j, 0) END AS juvenile_prev
  FROM areas ar CROSS JOIN years y
  LEFT JOIN counts c ON c.area IS NOT DISTINCT FROM ar.area AND c.year = y.year
  LEFT JOIN counts p ON p.area IS NOT DISTINCT FROM ar.area AND p.year = y.year - 1)
SELECT *, CASE WHEN crimes_prev = 0 THEN NULL ELSE crimes / crimes_prev - 1 END AS crimes_change,
  CASE WHEN arrests_prev = 0 THEN NULL ELSE arrests / arrests_prev - 1 END AS arrests_change,
  CASE WHEN juvenile_prev = 0 THEN NULL ELSE juvenile_arrests / juvenile_prev - 1 END AS juvenile_change
FROM grid"""

TOP_AREAS_SQL = _MODEL + """SELECT * FROM (
  SELECT area, count(*) AS crimes, CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS area_rank
  FROM wide WHERE report_date >= DATE '2016-01-01' GROUP BY area) t WHERE area_rank <= 5"""

MOST_COMMON_CRIME_SQL = _MODEL + """SELECT year,
  CASE WHEN upper(crime_description) IN ('INTIMATE PARTNER - SIMPLE ASSAULT', 'INTIMATE PARTNER - AGGRAVATED ASSAULT')
       THEN 'Intimate Partner - Assault' ELSE upper(crime_description) END AS top_crime, crimes
FROM (SELECT year, crime_description, count(*) AS crimes,
             row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, upper(crime_description)) AS r
      FROM wide GROUP BY year, crime_description) t WHERE r = 1"""


def _top_clusters(value: str) -> str:
    return _MODEL + f""", c AS (SELECT crime_cluster, count(*) AS crimes, {value} AS v FROM wide GROUP BY crime_cluster),
d AS (SELECT sum(v) AS total FROM c),
r AS (SELECT *, CAST(rank() OVER (ORDER BY crimes DESC) AS INTEGER) AS cluster_rank FROM c)
SELECT crime_cluster, false AS is_total, cluster_rank, v / nullif((SELECT total FROM d), 0) AS share FROM r WHERE cluster_rank <= 5
UNION ALL SELECT NULL, true, NULL, sum(v) / nullif((SELECT total FROM d), 0) FROM r WHERE cluster_rank <= 5"""


TOP_CLUSTERS_FREQUENCY_SQL = _top_clusters("count(*)")
TOP_CLUSTERS_ARREST_SHARE_SQL = _top_clusters("count(*) FILTER (WHERE status <= 2)")

AGE_GROUP_PROFILE_SQL = _MODEL + "SELECT year, victim_age_group, sex_description, count(*) AS crimes FROM wide GROUP BY ALL"
VIOLENT_SHARE_BY_AREA_YEAR_SQL = _MODEL + """SELECT area, year, count(*) AS crimes, count(*) FILTER (WHERE violent = 'Violent') AS violent,
  count(*) FILTER (WHERE violent = 'Violent') / count(*) AS share FROM wide GROUP BY area, year"""
FIREARM_CRIMES_BY_BUREAU_SQL = _MODEL + """SELECT bureau_lower, year, count(*) FILTER (WHERE weapon_type = 'Firearm') AS firearm,
  count(*) FILTER (WHERE weapon_type <> 'Firearm') AS no_firearm, count(*) AS crimes FROM wide GROUP BY bureau_lower, year"""
ETHNICITY_GROUP_COUNTS_SQL = _MODEL + """SELECT ethnicity_group, year, count(*) AS crimes,
  count(*) FILTER (WHERE status <= 2) AS arrests FROM wide GROUP BY ALL"""
VICTIM_SEX_BY_CLUSTER_SQL = _MODEL + "SELECT crime_cluster, victim_sex, count(*) AS crimes FROM wide GROUP BY ALL"
MONTHLY_TREND_SQL = _MODEL + """, months AS (
  SELECT unnest(generate_series(min(date_trunc('month', report_date)), max(date_trunc('month', report_date)), INTERVAL 1 MONTH)) AS m
  FROM wide),
clusters AS (SELECT DISTINCT crime_cluster FROM wide),
counts AS (SELECT crime_cluster, date_trunc('month', report_date) AS m, count(*) AS n FROM wide GROUP BY ALL)
SELECT year(mo.m) AS year, month(mo.m) AS month, cl.crime_cluster, coalesce(c.n, 0) AS crimes
FROM clusters cl CROSS JOIN months mo
LEFT JOIN counts c ON c.crime_cluster IS NOT DISTINCT FROM cl.crime_cluster AND c.m = mo.m"""
QUARTERLY_ARRESTS_SQL = _MODEL + f""", quarters AS (
  SELECT unnest(generate_series(min(date_trunc('quarter', report_date)), max(date_trunc('quarter', report_date)), INTERVAL 3 MONTH)) AS q
  FROM wide),
counts AS (SELECT date_trunc('quarter', report_date) AS q, count(*) AS c, count(*) FILTER (WHERE status <= 2) AS a,
                  count(*) FILTER (WHERE {_JUV}) AS j FROM wide GROUP BY ALL)
SELECT year(qu.q) AS year, quarter(qu.q) AS quarter, coalesce(c.c, 0) AS crimes, coalesce(c.a, 0) AS arrests,
       coalesce(c.j, 0) AS juvenile_arrests
FROM quarters qu LEFT JOIN counts c ON c.q = qu.q"""
TOP_LOCATION_TYPES_BY_AREA_SQL = _MODEL + """SELECT area, CAST(r AS INTEGER) AS type_rank, location_type, loc_type_description, crimes FROM (
  SELECT area, location_type, loc_type_description, count(*) AS crimes,
         row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, location_type) AS r
  FROM wide GROUP BY area, location_type, loc_type_description) t WHERE r <= 5"""
STREET_HOTSPOTS_SQL = _MODEL + """SELECT area, CAST(r AS INTEGER) AS street_rank, rounded_street, crimes FROM (
  SELECT area, rounded_street, count(*) AS crimes,
         row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, rounded_street) AS r
  FROM wide WHERE rounded_street IS NOT NULL GROUP BY area, rounded_street) t WHERE r <= 10"""
INTERSECTION_HOTSPOTS_SQL = _MODEL + """SELECT CAST(r AS INTEGER) AS pair_rank, rounded_street, cross_street, crimes FROM (
  SELECT rounded_street, cross_street, count(*) AS crimes,
         row_number() OVER (ORDER BY count(*) DESC, rounded_street, cross_street) AS r
  FROM wide WHERE rounded_street IS NOT NULL AND cross_street IS NOT NULL GROUP BY rounded_street, cross_street) t WHERE r <= 20"""
GEO_GRID_COUNTS_SQL = _STAR + """SELECT year(report_date) AS year, floor(latitude * 100) / 100 AS cell_lat,
  floor(longitude * 100) / 100 AS cell_lon, count(*) AS crimes
FROM fact WHERE report_date >= DATE '2016-01-01' AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""
DISTRICT_CRIME_DENSITY_SQL = _MODEL + """SELECT w.district, count(*) AS crimes, d.shape_area,
  CASE WHEN d.shape_area IS NULL OR d.shape_area = 0 THEN NULL ELSE count(*) / d.shape_area END AS density
FROM wide w JOIN district_dim d ON w.district = d.district GROUP BY w.district, d.shape_area"""


def _compact(n: str, millions: bool = True) -> str:
    d = f"CAST({n} AS DECIMAL(38, 6))"
    tiers = []
    if millions:
        tiers.append(f"WHEN {n} >= 1000000 THEN CAST(CAST(round({d} / 1000000, 1) AS DECIMAL(38, 1)) AS VARCHAR) || 'M'")
    tiers += [
        f"WHEN {n} >= 100000 THEN CAST(CAST(round({d} / 1000, 0) AS DECIMAL(38, 0)) AS VARCHAR) || 'K'",
        f"WHEN {n} >= 10000 THEN CAST(CAST(round({d} / 1000, 1) AS DECIMAL(38, 1)) AS VARCHAR) || 'K'",
        f"WHEN {n} >= 1000 THEN CAST(CAST(round({d} / 1000, 2) AS DECIMAL(38, 2)) AS VARCHAR) || 'K'",
    ]
    return "CASE " + " ".join(tiers) + f" ELSE CAST({n} AS VARCHAR) END"


TOTAL_CRIMES_CARD_SQL = _MODEL + f"""SELECT year, crimes, {_compact('crimes')} AS label FROM (
  SELECT year, count(*) AS crimes FROM wide GROUP BY year UNION ALL SELECT NULL, count(*) FROM wide) t"""
TOTAL_ARRESTS_CARD_SQL = _MODEL + f"""SELECT year, arrests, {_compact('arrests', False)} AS label FROM (
  SELECT year, count(*) FILTER (WHERE status <= 2) AS arrests FROM wide GROUP BY year
  UNION ALL SELECT NULL, count(*) FILTER (WHERE status <= 2) FROM wide) t"""
LATEST_YEAR_TITLES_SQL = _MODEL + """SELECT CAST(year(max(report_date)) AS VARCHAR) || ' Total Crimes' AS crimes_title,
  CAST(year(max(report_date)) AS VARCHAR) || ' Juvenile Arrests' AS juvenile_title FROM model"""
YEAR_RANGE_TITLE_SQL = _MODEL + """SELECT 'CRIME TREND [' || CAST(year(min(report_date)) AS VARCHAR) || '-'
  || CAST(year(max(report_date)) AS VARCHAR) || ']' AS title FROM model"""

ARREST_RATE_BY_AREA_YEAR_SQL = _MODEL + """SELECT area, year, count(*) AS crimes, count(*) FILTER (WHERE status <= 2) AS arrests,
  count(*) FILTER (WHERE status <= 2) / count(*) AS arrest_rate FROM wide GROUP BY area, year"""

VICTIM_AGE_OUTLIERS_SQL = f"""WITH stacked AS (
  SELECT 'archive' AS extract, * FROM reports_archive UNION ALL SELECT 'current' AS extract, * FROM reports_current
), aged AS (
  SELECT extract, year({_date('date_rptd')}) AS year, {_whole('vict_age', 'SMALLINT')} AS age,
         {_missing('vict_age')} AS missing FROM stacked
)
SELECT extract, year, count(*) AS rows, count(*) FILTER (WHERE age < 0) AS negative, count(*) FILTER (WHERE age = 0) AS zero,
  count(*) FILTER (WHERE age > 99) AS over_99, count(*) FILTER (WHERE missing) AS missing,
  count(*) FILTER (WHERE NOT missing AND age IS NULL) AS unparseable
FROM aged WHERE year IS NOT NULL GROUP BY extract, year"""

REFRESH_QUARANTINE_SQL = f"""WITH valid AS (
  SELECT {_whole('dr_no', 'BIGINT')} AS crime_key, pulled_at, {_RAW} FROM report_refresh
  WHERE ({REASON_SQL}) IS NULL AND pulled_at IS NOT NULL
), latest AS (
  SELECT v.* FROM valid v JOIN (SELECT crime_key, max(pulled_at) AS t FROM valid GROUP BY crime_key) m
    ON v.crime_key = m.crime_key AND v.pulled_at = m.t
), versions AS (
  SELECT crime_key, pulled_at, {_RAW}, count(*) AS copies FROM latest GROUP BY ALL
)
SELECT crime_key, pulled_at, status, status_desc, copies FROM versions
WHERE crime_key IN (SELECT crime_key FROM versions GROUP BY crime_key HAVING count(*) > 1)"""

DISTRICT_COVERAGE_SQL = _MODEL + """, years AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM wide),
members AS (SELECT district, area, bureau FROM district_dim WHERE district <> 0),
seen AS (SELECT DISTINCT district, year FROM wide)
SELECT y.year, m.district, m.area, m.bureau FROM members m CROSS JOIN years y
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.district = m.district AND s.year = y.year)"""

# Query name -> reference SQL.
ORACLE: dict[str, str] = {
    "star_build": STAR_FACT_SQL,
    "rejected_reports": REJECTED_REPORTS_SQL,
    "cast_failures": CAST_FAILURES_SQL,
    "report_key_duplicates": REPORT_KEY_DUPLICATES_SQL,
    "required_nulls": REQUIRED_NULLS_SQL,
    "crime_label_conflicts": CRIME_LABEL_CONFLICTS_SQL,
    "crime_label_pairs": CRIME_LABEL_PAIRS_SQL,
    "extract_union": EXTRACT_UNION_SQL,
    "missing_districts": MISSING_DISTRICTS_SQL,
    "district_area_names": DISTRICT_AREA_NAMES_SQL,
    "district_ranges": DISTRICT_RANGES_SQL,
    "inferred_districts": INFERRED_DISTRICTS_SQL,
    "district_range_overlaps": DISTRICT_RANGE_OVERLAPS_SQL,
    "district_dim": DISTRICT_DIM_SQL,
    "crime_dim": CRIME_DIM_SQL,
    "ethnicity_dim": ETHNICITY_DIM_SQL,
    "sex_dim": SEX_DIM_SQL,
    "location_type_dim": LOCATION_TYPE_DIM_SQL,
    "weapon_dim": WEAPON_DIM_SQL,
    "status_dim": STATUS_DIM_SQL,
    "star_orphans": STAR_ORPHANS_SQL,
    "unknown_member_rates": UNKNOWN_MEMBER_RATES_SQL,
    "calendar_table": CALENDAR_TABLE_SQL,
    "crime_lookup": CRIME_LOOKUP_SQL,
    "crime_violent_flag": CRIME_VIOLENT_FLAG_SQL,
    "district_lookup": DISTRICT_LOOKUP_SQL,
    "weapon_lookup": WEAPON_LOOKUP_SQL,
    "status_lookup": STATUS_LOOKUP_SQL,
    "sex_lookup": SEX_LOOKUP_SQL,
    "ethnicity_lookup": ETHNICITY_LOOKUP_SQL,
    "location_type_lookup": LOCATION_TYPE_LOOKUP_SQL,
    "model_refresh": MODEL_FACT_SQL,
    "wide_crimes": WIDE_CRIMES_SQL,
    "total_crimes": TOTAL_CRIMES_SQL,
    "arrest_counts": ARREST_COUNTS_SQL,
    "juvenile_arrests": JUVENILE_ARRESTS_SQL,
    "sliced_measures": SLICED_MEASURES_SQL,
    "cluster_counts_with_total": CLUSTER_COUNTS_WITH_TOTAL_SQL,
    "crime_share_by_area": CRIME_SHARE_BY_AREA_SQL,
    "arrest_share_by_area": ARREST_SHARE_BY_AREA_SQL,
    "juvenile_share_by_area": JUVENILE_SHARE_BY_AREA_SQL,
    "crimes_prev_year": CRIMES_PREV_YEAR_SQL,
    "juvenile_prev_year": JUVENILE_PREV_YEAR_SQL,
    "crimes_yoy": CRIMES_YOY_SQL,
    "arrests_yoy": ARRESTS_YOY_SQL,
    "juvenile_yoy": JUVENILE_YOY_SQL,
    "area_year_dashboard": AREA_YEAR_DASHBOARD_SQL,
    "top_areas": TOP_AREAS_SQL,
    "most_common_crime": MOST_COMMON_CRIME_SQL,
    "top_clusters_frequency": TOP_CLUSTERS_FREQUENCY_SQL,
    "top_clusters_arrest_share": TOP_CLUSTERS_ARREST_SHARE_SQL,
    "age_group_profile": AGE_GROUP_PROFILE_SQL,
    "violent_share_by_area_year": VIOLENT_SHARE_BY_AREA_YEAR_SQL,
    "firearm_crimes_by_bureau": FIREARM_CRIMES_BY_BUREAU_SQL,
    "ethnicity_group_counts": ETHNICITY_GROUP_COUNTS_SQL,
    "victim_sex_by_cluster": VICTIM_SEX_BY_CLUSTER_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "quarterly_arrests": QUARTERLY_ARRESTS_SQL,
    "top_location_types_by_area": TOP_LOCATION_TYPES_BY_AREA_SQL,
    "street_hotspots": STREET_HOTSPOTS_SQL,
    "intersection_hotspots": INTERSECTION_HOTSPOTS_SQL,
    "geo_grid_counts": GEO_GRID_COUNTS_SQL,
    "district_crime_density": DISTRICT_CRIME_DENSITY_SQL,
    "total_crimes_card": TOTAL_CRIMES_CARD_SQL,
    "total_arrests_card": TOTAL_ARRESTS_CARD_SQL,
    "latest_year_titles": LATEST_YEAR_TITLES_SQL,
    "arrest_rate_by_area_year": ARREST_RATE_BY_AREA_YEAR_SQL,
    "victim_age_outliers": VICTIM_AGE_OUTLIERS_SQL,
    "refresh_quarantine": REFRESH_QUARANTINE_SQL,
    "district_coverage": DISTRICT_COVERAGE_SQL,
    "year_range_title": YEAR_RANGE_TITLE_SQL,
}
