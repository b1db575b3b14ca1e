"""DuckDB SQL fragments shared by the reference statements of the jobs.

The statements state each job's result independently of the Spark plan; the
test suite runs them over the same Parquet tables registered as views.
"""

# Latin-1 bytes to text: every byte is the code point of the same value.
LATIN1 = "array_to_string(list_transform(range(octet_length({b})), lambda i: chr(('0x' || substr(hex({b}), 2*i+1, 2))::INT)), '')"

# White space trimmed at both ends of a line (ASCII white space, separators, NEL, no-break space).
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def latin1(col: str) -> str:
    return LATIN1.format(b=col)


VALID_RATINGS = """valid AS (
  SELECT user_id, movie_id, rating, "timestamp" FROM ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND "timestamp" > 0
)"""

CATALOGUE = f"""cat_lines AS (
  SELECT line_no, {strip(latin1('line'))} AS text FROM movie_lines
), cat_fields AS (
  SELECT line_no, string_split(text, '::') AS p FROM cat_lines WHERE text <> ''
), cat_good AS (
  SELECT line_no, TRY_CAST(p[1] AS BIGINT) AS movie_id, p[2] AS full_title, p[3] AS g
  FROM cat_fields WHERE len(p) = 3 AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
), cat_latest AS (
  SELECT movie_id, arg_max(full_title, line_no) AS full_title, arg_max(g, line_no) AS g
  FROM cat_good GROUP BY movie_id
), catalogue AS (
  SELECT movie_id,
    CASE WHEN regexp_matches(full_title, '\\(([0-9]{{4}})\\)$')
         THEN {strip("regexp_replace(full_title, '\\([0-9]{4}\\)$', '')")}
         ELSE {strip('full_title')} END AS title,
    CASE WHEN regexp_matches(full_title, '\\(([0-9]{{4}})\\)$')
         THEN CAST(regexp_extract(full_title, '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) END AS year,
    CASE WHEN g = '' THEN []::VARCHAR[] ELSE string_split(g, '|') END AS genres,
    full_title
  FROM cat_latest
)"""

AGE_GROUP = """CASE WHEN age < 18 THEN 'Under 18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
  WHEN age < 45 THEN '35-44' WHEN age < 50 THEN '45-49' WHEN age < 56 THEN '50-55' ELSE '56+' END"""

OCCUPATION_LIST = (
    "['other', 'academic/educator', 'artist', 'clerical/admin', 'college/grad student', 'customer service', "
    "'doctor/health care', 'executive/managerial', 'farmer', 'homemaker', 'K-12 student', 'lawyer', 'programmer', "
    "'retired', 'sales/marketing', 'scientist', 'self-employed', 'technician/engineer', 'tradesman/craftsman', "
    "'unemployed', 'writer']"
)

USERS = f"""usr_lines AS (
  SELECT file, line_no, {strip(latin1('line'))} AS text FROM user_lines
), usr_fields AS (
  SELECT file, line_no, string_split(text, '::') AS p FROM usr_lines WHERE text <> ''
), usr_good AS (
  SELECT file, line_no, TRY_CAST(p[1] AS BIGINT) AS user_id, p[2] AS gender, TRY_CAST(p[3] AS INTEGER) AS age,
         TRY_CAST(p[4] AS INTEGER) AS occupation, p[5] AS zipcode
  FROM usr_fields
  WHERE len(p) = 5 AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL
), usr_latest AS (
  SELECT user_id, arg_max(gender, (file, line_no)) AS gender, arg_max(age, (file, line_no)) AS age,
         arg_max(occupation, (file, line_no)) AS occupation, arg_max(zipcode, (file, line_no)) AS zipcode
  FROM usr_good GROUP BY user_id
), users AS (
  SELECT user_id, gender, age, {AGE_GROUP} AS age_group, occupation,
    CASE WHEN occupation BETWEEN 0 AND 20 THEN {OCCUPATION_LIST}[occupation + 1] ELSE 'unknown' END AS occupation_name,
    zipcode
  FROM usr_latest
)"""

# Strict JSON typing of bus payloads: a distinct message view with parsed values.
MESSAGES = """msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS arrival,
    regexp_extract(topic, '[^.]*$') AS event_type, decode(value) AS payload
  FROM topic_messages
), jtext AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM msgs
), docs AS (
  SELECT * EXCLUDE (j), coalesce(json_type(j) = 'OBJECT', false) AS is_json,
    CASE WHEN json_type(j) = 'OBJECT' THEN j::JSON END AS doc
  FROM jtext
)"""


def jtype(doc: str, f: str) -> str:
    return f"json_type({doc}, '$.{f}')"


def jnum(doc: str, f: str) -> str:
    return f"(CASE WHEN {jtype(doc, f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({doc}, '$.{f}') AS DOUBLE) END)"


def jint(doc: str, f: str) -> str:
    n = jnum(doc, f)
    return f"(CASE WHEN {n} = floor({n}) AND abs({n}) < 9.2e18 THEN CAST({n} AS BIGINT) END)"


def jstr(doc: str, f: str) -> str:
    return f"(CASE WHEN {jtype(doc, f)} = 'VARCHAR' THEN json_extract_string({doc}, '$.{f}') END)"


def jbool(doc: str, f: str) -> str:
    return f"(CASE WHEN {jtype(doc, f)} = 'BOOLEAN' THEN CAST(json_extract({doc}, '$.{f}') AS BOOLEAN) END)"


def jintarray(doc: str, f: str) -> str:
    """array<bigint> when every element is an integral number, else null."""
    return (
        f"(CASE WHEN {jtype(doc, f)} = 'ARRAY' AND "
        f"coalesce(list_bool_and(list_transform(json_extract({doc}, '$.{f}[*]'), lambda x: json_type(x) IN ('BIGINT','UBIGINT','DOUBLE') "
        f"AND CAST(x AS DOUBLE) = floor(CAST(x AS DOUBLE)))), true) "
        f"THEN list_transform(json_extract({doc}, '$.{f}[*]'), lambda x: CAST(CAST(x AS DOUBLE) AS BIGINT)) END)"
    )


def jints(doc: str, f: str) -> str:
    """The integral numbers of an array, without its other elements; null for other values."""
    number = "json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(x AS DOUBLE) = floor(CAST(x AS DOUBLE))"
    return (
        f"(CASE WHEN {jtype(doc, f)} = 'ARRAY' THEN list_transform(list_filter(json_extract({doc}, '$.{f}[*]'), lambda x: {number}), "
        f"lambda x: CAST(CAST(x AS DOUBLE) AS BIGINT)) END)"
    )


def _jtest(doc: str, f: str, ftype: str) -> str:
    t = jtype(doc, f)
    if ftype == "integer":
        return f"({jint(doc, f)} IS NOT NULL)"
    if ftype == "number":
        return f"({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"
    if ftype == "string":
        return f"({t} = 'VARCHAR')"
    if ftype == "boolean":
        return f"({t} = 'BOOLEAN')"
    return f"({jintarray(doc, f)} IS NOT NULL)"


def violations_sql(doc: str = "doc") -> str:
    """DuckDB expression of the reasons list for the four schema types (same words as the Spark check)."""
    from reelkit.sources.bus import EVENT_SCHEMAS, NOT_OBJECT, TYPE_WORDS, range_words

    branches = []
    for name, fields in EVENT_SCHEMAS.items():
        items = []
        for f, ftype, low, high in fields:
            items.append(f"CASE WHEN {jtype(doc, f)} IS NULL THEN '{f}: missing' END")
            items.append(f"CASE WHEN {jtype(doc, f)} IS NOT NULL AND NOT {_jtest(doc, f, ftype)} THEN '{f}: not {TYPE_WORDS[ftype]}' END")
            if low is not None or high is not None:
                n = jnum(doc, f)
                conds = []
                if low is not None:
                    conds.append(f"{n} < {float(low)}")
                if high is not None:
                    conds.append(f"{n} > {float(high)}")
                items.append(f"CASE WHEN {n} IS NOT NULL AND ({' OR '.join(conds)}) THEN '{f}: {range_words(low, high)}' END")
        lst = "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"
        branches.append(f"WHEN event_type = '{name}' THEN CASE WHEN is_json THEN {lst} ELSE ['{NOT_OBJECT}'] END")
    return "CASE " + " ".join(branches) + " END"
