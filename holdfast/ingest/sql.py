"""DuckDB reference SQL that the tests compare with the load and export queries."""

from holdfast.sources.schemas import FEEDS, USERS, Feed

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_TIME = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_TYPES = {
    "string": ("VARCHAR", "(?s).*"),
    "int": ("INT", r"-?\d+"),
    "bigint": ("BIGINT", r"-?\d+"),
    "double": ("DOUBLE", r"-?\d+(\.\d+)?"),
    "timestamp_ntz": ("TIMESTAMP", _TIME),
}


def build_delivered_records_sql(feed: Feed) -> str:
    """Build SQL that parses a feed's records into typed columns with an ``accepted`` flag."""
    projections, validity_checks = [], []
    for field in feed.record:
        sql_type, pattern = _TYPES[field.dataType.simpleString()]
        text = f"nullif(fields[list_position(header, '{field.name}')], '')"
        value = f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {sql_type}), NULL)"
        projections.append(f"{value} AS {field.name}")
        validity_checks.append(
            f"'{field.name}' IN header AND ({text} IS NULL OR {value} IS NOT NULL)"
        )
    return rf"""
    WITH lines AS (
        SELECT file_id, delivered_at, unnest(texts) AS text, generate_subscripts(texts, 1) AS line
        FROM (SELECT *, string_split_regex(csv_text, '\r?\n') AS texts FROM landing_files)
        WHERE target_table = '{feed.name}'
    ), split AS (
        SELECT *, if(regexp_full_match(text, '{_FIELD}(,{_FIELD})*'), [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '{_FIELD},', 1)], NULL) AS fields
        FROM lines
    ), headers AS (
        SELECT file_id, [lower(field) FOR field IN fields] AS header FROM split WHERE line = 1
    )
    SELECT file_id, delivered_at, line, {", ".join(projections)},
        (len(fields) = len(header) AND {" AND ".join(validity_checks)}) IS TRUE AS accepted
    FROM split JOIN headers USING (file_id) WHERE line > 1 AND text != ''
    """


def _build_load_report_sql(feed: Feed) -> str:
    time = f"{feed.time_column or 'NULL'}::TIMESTAMP"
    null_count = " + ".join(
        f"count(*) FILTER (accepted AND {name} IS NULL)" for name in feed.columns
    )
    return f"""
    SELECT '{feed.name}' AS target_table,
        (SELECT count(*) FROM landing_files f WHERE f.target_table = '{feed.name}') AS files,
        count(*) FILTER (accepted) AS loaded, count(*) FILTER (NOT accepted) AS rejected,
        count(DISTINCT user_id) FILTER (accepted) AS users, {null_count} AS null_fields,
        min({time}) FILTER (accepted) AS first_time, max({time}) FILTER (accepted) AS last_time,
        sum({feed.value_column or "NULL"}::DOUBLE) FILTER (accepted) AS value_sum
    FROM ({build_delivered_records_sql(feed)})
    """


def _build_column_report_sql(feed: Feed, name: str) -> str:
    value = (
        f"nullif({name}, '')"
        if feed.record[name].dataType.typeName() == "string"
        else name
    )
    return f"""
    SELECT '{feed.table_name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({value}) AS null_count, count(DISTINCT {value}) AS distinct_count
    FROM {feed.table_name}
    """


LOAD_RAW_TABLES = f"SELECT * FROM ({'UNION ALL'.join(map(_build_load_report_sql, FEEDS))}) WHERE files > 0"

EXPORT_RAW_CSV = "UNION ALL".join(
    _build_column_report_sql(feed, name) for feed in FEEDS for name in feed.columns
)

MERGE_DELIVERED_USERS = f"""
WITH winners AS (
    SELECT {", ".join(USERS.columns)} FROM ({build_delivered_records_sql(USERS)})
    WHERE accepted AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY delivered_at DESC, file_id DESC, line DESC) = 1
), changed AS (SELECT * FROM winners EXCEPT SELECT {", ".join(USERS.columns)} FROM raw_users)
SELECT *, if(user_id IN (SELECT user_id FROM raw_users), 'updated', 'inserted') AS change
FROM changed
UNION ALL BY NAME SELECT *, 'unchanged' AS change FROM raw_users ANTI JOIN changed USING (user_id)
"""
