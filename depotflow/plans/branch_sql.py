"""Reference SQL (DuckDB dialect) for the branch queries.

The source tables are views named after the tables. The Spark plans in
``branch_queries`` are compared with these statements by the test suite.
"""

from __future__ import annotations

from depotflow.params import DEFAULT_DIVISIONS

_DIVISIONS = ", ".join(str(d) for d in DEFAULT_DIVISIONS)


def _guid(col: str, mixed: bool) -> str:
    h = f"lower(hex({col}))"
    if mixed:
        body = (f"substr({h}, 7, 2) || substr({h}, 5, 2) || substr({h}, 3, 2) || substr({h}, 1, 2) || '-' || "
                f"substr({h}, 11, 2) || substr({h}, 9, 2) || '-' || substr({h}, 15, 2) || substr({h}, 13, 2) || '-' || "
                f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")
    else:
        body = (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
                f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")
    return f"CASE WHEN octet_length({col}) = 16 THEN {body} END"


def _date(col: str) -> str:
    return f"CAST(strptime(substr(CAST({col} AS VARCHAR), 1, 8), '%Y%m%d') AS DATE)"


# Territory rows of the configured divisions.
DIVISION_TERRITORIES_SQL = f"SELECT * FROM territories WHERE id2 IN ({_DIVISIONS})"

# Keys of every branch joined to territory, city and region, all divisions.
BRANCH_HIERARCHY_KEYS_SQL = """
SELECT b.id AS id_branch, t.id2 AS fk_division, t.id3 AS fk_rrs_lvl_1, t.id4 AS fk_rrs_lvl_2,
       c.id AS fk_city, r.id AS fk_region
FROM territories t, branches b, cities c, branch_regions r
WHERE t.id4 = b.territory_id AND c.id = b.city_id AND c.region_id = r.id
"""

# Branch keys that are null or repeated over the all-division hierarchy join.
BRANCH_KEY_VIOLATIONS_SQL = f"""
SELECT id_branch, count(*) AS n FROM ({BRANCH_HIERARCHY_KEYS_SQL}) k
GROUP BY id_branch HAVING id_branch IS NULL OR count(*) > 1
"""

# Branch columns in the dimension's naming.
BRANCH_NAMED_COLUMNS_SQL = """
SELECT id AS id_branch, name AS branch_name, type AS branch_type, code AS code_branch, format FROM branches
"""

# Open and close dates from the first eight digits of the date keys.
BRANCH_DATES_SQL = f"SELECT id, {_date('date_open_id')} AS date_open, {_date('date_close_id')} AS date_close FROM branches"

# Active / closed flag from the presence of a close key.
BRANCH_OPEN_FLAGS_SQL = """
SELECT id, CASE WHEN date_close_id IS NULL THEN 'Действующий' ELSE 'Закрытый' END AS is_open FROM branches
"""

# Binary branch ids as GUID text, straight and mixed-endian.
BRANCH_SOURCE_GUIDS_SQL = f"""
SELECT id, {_guid('source_id', False)} AS source_id_straight, {_guid('source_id', True)} AS source_id_mixed
FROM branches
"""

_LIMITS = [
    ("branch_name", 50), ("division_name", 25), ("rrs_lvl_1_name", 35), ("rrs_lvl_2_name", 50),
    ("branch_type", 35), ("city_name", 50), ("region_name", 50), ("is_open", 12), ("code_division", 7),
    ("rrs_lvl_1_code", 7), ("rrs_lvl_2_code", 7), ("format", 50),
]
_GUID_RE = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

