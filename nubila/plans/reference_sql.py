"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant runs over the raw tables registered as views under their own
names and gives the same rows as the job of the same name.  The tests
compare the Spark jobs against them; they are a second, independent
statement of the rules, not part of any job.
"""

# Valid reading messages: a JSON object with a JSON-string City and an exact
# yyyy-MM-dd HH:mm:ss Schedule naming a real time; integer measures, else
# null; Condition only when it is a JSON string.  Copies under one seq count
# once.
VALID_READINGS_CTE = """
msg AS (
    SELECT DISTINCT ON (seq) seq, kafka_ts, value FROM station_messages
),
parsed AS (
    SELECT seq, kafka_ts, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
    FROM msg
),
typed AS (
    SELECT seq, kafka_ts,
           CASE WHEN json_type(j, '$.City') = 'VARCHAR' THEN json_extract_string(j, '$.City') END AS City,
           CASE WHEN json_type(j, '$.Schedule') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.Schedule'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(json_extract_string(j, '$.Schedule'), '%Y-%m-%d %H:%M:%S') END AS Schedule,
           CASE WHEN json_type(j, '$.Temperature') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.Temperature') AS VARCHAR) AS INTEGER) END AS Temperature,
           CASE WHEN json_type(j, '$.Humidity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.Humidity') AS VARCHAR) AS INTEGER) END AS Humidity,
           CASE WHEN json_type(j, '$.Wind') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.Wind') AS VARCHAR) AS INTEGER) END AS Wind,
           CASE WHEN json_type(j, '$.Visibility') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.Visibility') AS VARCHAR) AS INTEGER) END AS Visibility,
           CASE WHEN json_type(j, '$.Pressure') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j, '$.Pressure') AS VARCHAR) AS INTEGER) END AS Pressure,
           CASE WHEN json_type(j, '$.Condition') = 'VARCHAR' THEN json_extract_string(j, '$.Condition') END AS Condition
    FROM parsed
    WHERE j IS NOT NULL
),
valid AS (
    SELECT * FROM typed WHERE City IS NOT NULL AND Schedule IS NOT NULL
),
stored AS (
    SELECT *, CAST(Schedule AS DATE) AS Day FROM valid
    QUALIFY row_number() OVER (PARTITION BY City, Schedule ORDER BY seq DESC) = 1
)
"""

_SUMMARY_SELECT = """
SELECT City, Day,
       CAST(round_even(avg(NULLIF(Temperature, -999)), 0) AS INTEGER) AS TempAvg,
       min(NULLIF(Temperature, -999)) AS TempMin,
       max(NULLIF(Temperature, -999)) AS TempMax,
       CAST(round_even(avg(NULLIF(Humidity, -999)), 0) AS INTEGER) AS Humidity,
       CAST(round_even(avg(NULLIF(Visibility, -999)), 0) AS INTEGER) AS Visibility,
       CAST(round_even(avg(NULLIF(Wind, -999)), 0) AS INTEGER) AS WindAvg,
       max(NULLIF(Wind, -999)) AS WindMax,
       CAST(round_even(avg(NULLIF(Pressure, -999)), 0) AS INTEGER) AS Pressure
FROM stored
"""

DAILY_SUMMARY_SQL = "WITH " + VALID_READINGS_CTE + _SUMMARY_SELECT + "GROUP BY City, Day"

DECODE_OBSERVATIONS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + "SELECT City, Schedule, seq, Temperature, Humidity, Wind, Visibility, Pressure, Condition FROM valid"
)

TOUCHED_DAYS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, CAST(Schedule AS DATE) AS Day, count(DISTINCT seq) AS messages, max(seq) AS max_seq
FROM valid GROUP BY City, CAST(Schedule AS DATE)
"""
)

DAILY_SUMMARY_TEXT_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """,
raw AS (
    SELECT City, Day,
           avg(coalesce(Temperature, -999)) AS TempAvg, min(coalesce(Temperature, -999)) AS TempMin,
           max(coalesce(Temperature, -999)) AS TempMax, avg(coalesce(Humidity, -999)) AS Humidity,
           avg(coalesce(Visibility, -999)) AS Visibility, avg(coalesce(Wind, -999)) AS WindAvg,
           max(coalesce(Wind, -999)) AS WindMax, avg(coalesce(Pressure, -999)) AS Pressure
    FROM stored GROUP BY City, Day
)
SELECT City, Day,
"""
    + ",\n".join(
        f"CASE WHEN {m} < 0 THEN '(' || CAST(CAST(round_even(abs({m}), 0) AS BIGINT) AS VARCHAR) || ')' "
        f"ELSE CAST(CAST(round_even({m}, 0) AS BIGINT) AS VARCHAR) END AS {m}"
        for m in ("TempAvg", "TempMin", "TempMax", "Humidity", "Visibility", "WindAvg", "WindMax", "Pressure")
    )
    + "\nFROM raw"
)

HISTORY_SERIES_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + _SUMMARY_SELECT
    + "WHERE Day BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY City, Day ORDER BY City, Day"
)

FILTER_DAY_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, Schedule, seq, Temperature, Humidity, Wind, Visibility, Pressure, Condition
FROM stored WHERE Day = DATE '2025-10-26'
"""
)

INTRADAY_SERIES_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, Schedule, seq, Temperature, Humidity, Wind, Visibility, Pressure, Condition,
       CAST(row_number() OVER (PARTITION BY City ORDER BY Schedule) AS INTEGER) AS position
FROM stored WHERE Day = DATE '2025-11-15' ORDER BY City, Schedule
"""
)

LATEST_OBSERVATIONS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, Schedule, seq, Temperature, Humidity, Wind, Visibility, Pressure, Condition
FROM stored QUALIFY row_number() OVER (PARTITION BY City ORDER BY Schedule DESC) = 1
"""
)

# The stand-in scoring model: 12 + sum c (x - m) / s over the five measures
# (sentinel and null as missing) and the condition code.
_STAND_IN_PREDICTION = """
12 + (NULLIF(Temperature, -999) - 15) / 8.0 * 1
   + (NULLIF(Humidity, -999) - 60) / 20.0 * -0.5
   + (NULLIF(Wind, -999) - 8) / 5.0 * 0.3
   + (NULLIF(Visibility, -999) - 8) / 4.0 * 0.2
   + (NULLIF(Pressure, -999) - 1010) / 10.0 * -0.1
   + (CASE WHEN Condition IN ('SERENO', 'SERENO O NUBI NON SIGNIFICATIVE') THEN 0
           WHEN Condition IN ('POCO NUVOLOSO', 'NUVOLOSO') THEN 1 ELSE 2 END - 1) / 1.0 * 0.7
"""

SCORE_REGRESSION_SQL = (
    "WITH " + VALID_READINGS_CTE + "SELECT City, Schedule, " + _STAND_IN_PREDICTION + " AS Prediction FROM stored"
)

LATEST_PREDICTIONS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + "SELECT City, Schedule, "
    + _STAND_IN_PREDICTION
    + """ AS Prediction,
       CAST(row_number() OVER (PARTITION BY City ORDER BY Schedule DESC) AS INTEGER) AS rank
FROM stored QUALIFY rank <= 10
"""
)

PREDICTION_RECORDS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT seq, City, Schedule,
       CAST(NULLIF(Temperature, -999) AS FLOAT) AS Temperature, CAST(NULLIF(Humidity, -999) AS FLOAT) AS Humidity,
       CAST(NULLIF(Wind, -999) AS FLOAT) AS Wind, CAST(NULLIF(Visibility, -999) AS FLOAT) AS Visibility,
       CAST(NULLIF(Pressure, -999) AS FLOAT) AS Pressure, """
    + _STAND_IN_PREDICTION
    + " AS Prediction FROM valid"
)

ENCODE_CONDITION_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT seq, Condition,
       CAST(CASE WHEN Condition IN ('SERENO', 'SERENO O NUBI NON SIGNIFICATIVE') THEN 0
                 WHEN Condition IN ('POCO NUVOLOSO', 'NUVOLOSO') THEN 1 ELSE 2 END AS INTEGER) AS code
FROM valid
"""
)

PROJECT_FEATURES_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, Schedule,
       CAST(NULLIF(Temperature, -999) AS FLOAT) AS Temperature, CAST(NULLIF(Humidity, -999) AS FLOAT) AS Humidity,
       CAST(NULLIF(Wind, -999) AS FLOAT) AS Wind, CAST(NULLIF(Visibility, -999) AS FLOAT) AS Visibility,
       CAST(NULLIF(Pressure, -999) AS FLOAT) AS Pressure,
       CAST(CASE WHEN Condition IN ('SERENO', 'SERENO O NUBI NON SIGNIFICATIVE') THEN 0
                 WHEN Condition IN ('POCO NUVOLOSO', 'NUVOLOSO') THEN 1 ELSE 2 END AS FLOAT) AS Condition
FROM stored
"""
)

READING_QUALITY_BY_DAY_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, CAST(Schedule AS DATE) AS Day, count(*) AS messages, count(DISTINCT Schedule) AS times,
       CAST(sum(coalesce((Temperature = -999)::INT, 0) + coalesce((Humidity = -999)::INT, 0)
                + coalesce((Wind = -999)::INT, 0) + coalesce((Visibility = -999)::INT, 0)
                + coalesce((Pressure = -999)::INT, 0)) AS BIGINT) AS sentinels,
       CAST(sum((Temperature IS NULL)::INT + (Humidity IS NULL)::INT + (Wind IS NULL)::INT
                + (Visibility IS NULL)::INT + (Pressure IS NULL)::INT) AS BIGINT) AS nulls,
       count(*) FILTER (WHERE Condition IS NULL) AS null_conditions,
       count(*) FILTER (WHERE Temperature = -999 AND Humidity = -999 AND Wind = -999
                          AND Visibility = -999 AND Pressure = -999) AS failed
FROM valid GROUP BY City, CAST(Schedule AS DATE)
"""
)

LATE_READING_DAYS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """,
arrivals AS (
    SELECT *, timezone('Europe/Rome', kafka_ts) AS arrival FROM valid
)
SELECT City, CAST(Schedule AS DATE) AS Day, count(*) AS messages,
       count(*) FILTER (WHERE CAST(arrival AS DATE) > CAST(Schedule AS DATE)) AS late,
       max(date_diff('microsecond', Schedule, arrival) / 3.6e9)
           FILTER (WHERE CAST(arrival AS DATE) > CAST(Schedule AS DATE)) AS max_delay_hours
FROM arrivals GROUP BY City, CAST(Schedule AS DATE)
HAVING count(*) FILTER (WHERE CAST(arrival AS DATE) > CAST(Schedule AS DATE)) > 0
"""
)

READING_GAPS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """,
pairs AS (
    SELECT City, lag(Schedule) OVER (PARTITION BY City ORDER BY Schedule) AS gap_start, Schedule AS gap_end
    FROM stored
)
SELECT City, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gap_end) > 600
"""
)

# Run length of the cloudy streak at every distinct frame label, per camera
# in seq order.
RUN_LENGTH_CTE = """
labels AS (
    SELECT DISTINCT ON (seq) * FROM frame_labels
),
grouped AS (
    SELECT *, sum(CASE WHEN Evaluate = 'nuvoloso' THEN 0 ELSE 1 END)
                  OVER (PARTITION BY Camera ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp
    FROM labels
),
runs AS (
    SELECT *, CAST(CASE WHEN Evaluate = 'nuvoloso'
                        THEN row_number() OVER (PARTITION BY Camera, grp ORDER BY seq)
                             - CASE WHEN grp > 0 THEN 1 ELSE 0 END
                        ELSE 0 END AS BIGINT) AS run_length
    FROM grouped
)
"""

CLOUDY_RUN_LENGTH_SQL = "WITH " + RUN_LENGTH_CTE + "SELECT seq, Camera, Evaluate, run_length FROM runs"

CLOUDY_ALERTS_SQL = "WITH " + RUN_LENGTH_CTE + "SELECT Camera, seq, Schedule FROM runs WHERE run_length = 2"

CAMERA_DAILY_LABEL_COUNTS_SQL = (
    "WITH "
    + RUN_LENGTH_CTE
    + """
SELECT Camera, CAST(Schedule AS DATE) AS Day, count(*) AS frames,
       count(*) FILTER (WHERE Evaluate = 'nd') AS nd,
       count(*) FILTER (WHERE Evaluate = 'nuvoloso') AS cloudy,
       count(*) FILTER (WHERE Evaluate IS NULL OR Evaluate NOT IN ('nd', 'nuvoloso')) AS other,
       count(*) FILTER (WHERE run_length = 2) AS alerts
FROM runs GROUP BY Camera, CAST(Schedule AS DATE)
"""
)

FLAG_RESTART_SQL = """
SELECT DISTINCT ON (seq) seq, Camera,
       CASE WHEN Evaluate = 'nd' THEN 'True' ELSE 'False' END AS restart_request
FROM frame_labels
"""

LATEST_FRAME_LABELS_SQL = """
WITH labels AS (SELECT DISTINCT ON (seq) * FROM frame_labels)
SELECT Camera, seq, Schedule, Evaluate,
       CAST(row_number() OVER (PARTITION BY Camera ORDER BY Schedule DESC, seq DESC) AS INTEGER) AS rank
FROM labels QUALIFY rank <= 10
"""

# Document lines of the bulk archives: JSON objects without a top-level
# index field, with their position (file, then line number).
ARCHIVE_DOCS_CTE = """
docs AS (
    SELECT archive, line_id, file, line_no, CAST(line AS JSON) AS j
    FROM archive_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_extract(line, '$.index') IS NULL
),
"""


def _archived_measure(m: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{m}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{m}'), '[0-9]+') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{m}') AS INTEGER) "
        f"WHEN json_type(j, '$.{m}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{m}'), '\\([0-9]+\\)') "
        f"THEN TRY_CAST(-TRY_CAST(regexp_extract(json_extract_string(j, '$.{m}'), '[0-9]+') AS BIGINT) AS INTEGER) "
        f"WHEN json_type(j, '$.{m}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(CAST(json_extract(j, '$.{m}') AS VARCHAR) AS INTEGER) END AS {m}"
    )


def _reading_measure(m: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{m}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(CAST(json_extract(j, '$.{m}') AS VARCHAR) AS INTEGER) END AS {m}"
    )


_SUMMARY_NAMES = ("TempAvg", "TempMin", "TempMax", "Humidity", "Visibility", "WindAvg", "WindMax", "Pressure")
_MEASURE_NAMES = ("Temperature", "Humidity", "Wind", "Visibility", "Pressure")

SUMMARY_DOCS_CTE = (
    ARCHIVE_DOCS_CTE
    + """
hist_typed AS (
    SELECT CASE WHEN json_type(j, '$.City') = 'VARCHAR' THEN json_extract_string(j, '$.City') END AS City,
           CASE WHEN json_type(j, '$.Day') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.Day'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(json_extract_string(j, '$.Day') AS DATE) END AS Day,
           line_id, file, line_no,
"""
    + ",\n".join(_archived_measure(m) for m in _SUMMARY_NAMES)
    + """
    FROM docs WHERE archive = 'historical'
),
hist AS (
    SELECT * FROM hist_typed WHERE City IS NOT NULL AND Day IS NOT NULL
),
hist_latest AS (
    SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY City, Day ORDER BY file DESC, line_no DESC) = 1
),
"""
)

_READING_DOCS_BODY = (
    """
rows_typed AS (
    SELECT CASE WHEN json_type(j, '$.City') = 'VARCHAR' THEN json_extract_string(j, '$.City') END AS City,
           CASE WHEN json_type(j, '$.Schedule') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.Schedule'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(json_extract_string(j, '$.Schedule'), '%Y-%m-%d %H:%M:%S') END AS Schedule,
           line_id, file, line_no,
"""
    + ",\n".join(_reading_measure(m) for m in _MEASURE_NAMES)
    + """,
           CASE WHEN json_type(j, '$.Condition') = 'VARCHAR' THEN json_extract_string(j, '$.Condition') END AS Condition
    FROM docs WHERE archive = 'daily_rows'
),
arch AS (
    SELECT * FROM rows_typed WHERE City IS NOT NULL AND Schedule IS NOT NULL
),
"""
)

READING_DOCS_CTE = ARCHIVE_DOCS_CTE + _READING_DOCS_BODY

BULK_ARCHIVE_LOAD_SQL = (
    "WITH "
    + SUMMARY_DOCS_CTE.rstrip().rstrip(",")
    + "\nSELECT City, Day, "
    + ", ".join(_SUMMARY_NAMES)
    + " FROM hist_latest"
)

READING_ARCHIVE_LOAD_SQL = (
    "WITH "
    + READING_DOCS_CTE.rstrip().rstrip(",")
    + """
SELECT City, Schedule, line_id, Temperature, Humidity, Wind, Visibility, Pressure, Condition
FROM arch QUALIFY row_number() OVER (PARTITION BY City, Schedule ORDER BY file DESC, line_no DESC) = 1
"""
)

MERGE_HISTORY_AND_LIVE_SQL = (
    "WITH "
    + READING_DOCS_CTE
    + VALID_READINGS_CTE
    + """,
both_sides AS (
    SELECT City, Schedule, 'live' AS source, Temperature, Humidity, Wind, Visibility, Pressure, Condition,
           1 AS r, seq, '' AS file, 0 AS line_no FROM valid
    UNION ALL
    SELECT City, Schedule, 'archive', Temperature, Humidity, Wind, Visibility, Pressure, Condition,
           0, 0, file, line_no FROM arch
)
SELECT City, Schedule, source, Temperature, Humidity, Wind, Visibility, Pressure, Condition
FROM both_sides
QUALIFY row_number() OVER (PARTITION BY City, Schedule ORDER BY r DESC, seq DESC, file DESC, line_no DESC) = 1
"""
)

SPLIT_NEW_AND_EXISTING_DAYS_SQL = (
    "WITH "
    + SUMMARY_DOCS_CTE
    + VALID_READINGS_CTE
    + """
SELECT DISTINCT v.City, CAST(v.Schedule AS DATE) AS Day,
       CASE WHEN EXISTS (SELECT 1 FROM hist h WHERE h.City = v.City AND h.Day = CAST(v.Schedule AS DATE))
            THEN 'update' ELSE 'insert' END AS status
FROM valid v
"""
)

ARCHIVE_SUMMARY_DRIFT_SQL = (
    "WITH "
    + SUMMARY_DOCS_CTE
    + VALID_READINGS_CTE
    + ", recomputed AS ("
    + _SUMMARY_SELECT
    + "GROUP BY City, Day)\n"
    + "\nUNION ALL\n".join(
        f"SELECT a.City, a.Day, '{m}' AS measure, a.{m} AS archived, r.{m} AS recomputed "
        f"FROM hist_latest a JOIN recomputed r ON a.City = r.City AND a.Day = r.Day "
        f"WHERE a.{m} IS DISTINCT FROM r.{m}"
        for m in _SUMMARY_NAMES
    )
)

REPLACE_DAILY_SUMMARY_SQL = (
    "WITH "
    + SUMMARY_DOCS_CTE
    + _READING_DOCS_BODY
    + VALID_READINGS_CTE
    + """,
merged AS (
    SELECT * FROM (
        SELECT City, Schedule, Temperature, Humidity, Wind, Visibility, Pressure, 1 AS r, seq, '' AS file, 0 AS line_no
        FROM valid
        UNION ALL
        SELECT City, Schedule, Temperature, Humidity, Wind, Visibility, Pressure, 0, 0, file, line_no FROM arch
    ) QUALIFY row_number() OVER (PARTITION BY City, Schedule ORDER BY r DESC, seq DESC, file DESC, line_no DESC) = 1
),
touched AS (
    SELECT DISTINCT City, CAST(Schedule AS DATE) AS Day FROM valid
),
fresh AS (
    SELECT m.City, CAST(m.Schedule AS DATE) AS Day,
           CAST(round_even(avg(NULLIF(Temperature, -999)), 0) AS INTEGER) AS TempAvg,
           min(NULLIF(Temperature, -999)) AS TempMin,
           max(NULLIF(Temperature, -999)) AS TempMax,
           CAST(round_even(avg(NULLIF(Humidity, -999)), 0) AS INTEGER) AS Humidity,
           CAST(round_even(avg(NULLIF(Visibility, -999)), 0) AS INTEGER) AS Visibility,
           CAST(round_even(avg(NULLIF(Wind, -999)), 0) AS INTEGER) AS WindAvg,
           max(NULLIF(Wind, -999)) AS WindMax,
           CAST(round_even(avg(NULLIF(Pressure, -999)), 0) AS INTEGER) AS Pressure
    FROM merged m JOIN touched t ON m.City = t.City AND CAST(m.Schedule AS DATE) = t.Day
    GROUP BY m.City, CAST(m.Schedule AS DATE)
)
SELECT City, Day, TempAvg, TempMin, TempMax, Humidity, Visibility, WindAvg, WindMax, Pressure FROM hist_latest h
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.City = h.City AND t.Day = h.Day)
UNION ALL
SELECT * FROM fresh
"""
)

UPSERT_OBSERVATIONS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + "SELECT City, Schedule, seq, Temperature, Humidity, Wind, Visibility, Pressure, Condition, Day FROM stored"
)

UPSERT_PREDICTIONS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, Schedule,
       CAST(NULLIF(Temperature, -999) AS FLOAT) AS Temperature, CAST(NULLIF(Humidity, -999) AS FLOAT) AS Humidity,
       CAST(NULLIF(Wind, -999) AS FLOAT) AS Wind, CAST(NULLIF(Visibility, -999) AS FLOAT) AS Visibility,
       CAST(NULLIF(Pressure, -999) AS FLOAT) AS Pressure, """
    + _STAND_IN_PREDICTION
    + " AS Prediction FROM stored"
)

ARCHIVE_BOOTSTRAP_SQL = (
    "WITH "
    + SUMMARY_DOCS_CTE
    + _READING_DOCS_BODY.rstrip().rstrip(",")
    + """
SELECT 'observations' AS "table", count(DISTINCT (City, Schedule)) AS rows FROM arch
UNION ALL
SELECT 'daily_summary', count(DISTINCT (City, Day)) FROM hist
"""
)

_SCHEDULE_OK = """coalesce(json_type(v, '$.Schedule') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(v, '$.Schedule'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(json_extract_string(v, '$.Schedule'), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"""

OBSERVATION_REJECTS_SQL = (
    """
WITH msg AS (SELECT DISTINCT ON (seq) seq, value FROM station_messages),
checked AS (
    SELECT seq, value, CASE WHEN coalesce(json_valid(value), false) THEN value END AS v FROM msg
),
reasons AS (
    SELECT seq, value,
           CASE WHEN v IS NULL THEN 'not_json'
                WHEN json_type(v) <> 'OBJECT' THEN 'not_object'
                WHEN coalesce(json_type(v, '$.City'), '') <> 'VARCHAR' THEN 'no_city'
                WHEN NOT """
    + _SCHEDULE_OK
    + """ THEN 'bad_schedule' END AS reason
    FROM checked
)
SELECT seq, reason, value FROM reasons WHERE reason IS NOT NULL
"""
)


def _lenient(m: str) -> str:
    return (
        f"TRY_CAST(trunc(CASE WHEN json_type(v, '$.{m}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(CAST(json_extract(v, '$.{m}') AS VARCHAR) AS DOUBLE) "
        f"WHEN json_type(v, '$.{m}') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v, '$.{m}')), "
        f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim(json_extract_string(v, '$.{m}')) AS DOUBLE) END) AS INTEGER) AS {m}"
    )


CONFORM_TO_SCHEMA_SQL = (
    """
WITH msg AS (SELECT DISTINCT ON (seq) seq, value FROM station_messages),
checked AS (
    SELECT seq, CASE WHEN coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT' THEN value END AS v
    FROM msg
)
SELECT json_extract_string(v, '$.City') AS City,
       try_strptime(json_extract_string(v, '$.Schedule'), '%Y-%m-%d %H:%M:%S') AS Schedule, seq,
"""
    + ",\n".join(_lenient(m) for m in _MEASURE_NAMES)
    + """,
       CASE WHEN json_type(v, '$.Condition') = 'VARCHAR' THEN json_extract_string(v, '$.Condition') END AS Condition
FROM checked
WHERE v IS NOT NULL AND json_type(v, '$.City') = 'VARCHAR' AND """
    + _SCHEDULE_OK
)

ASSEMBLE_FEATURES_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, Schedule,
       CASE WHEN NULLIF(Temperature, -999) IS NOT NULL AND NULLIF(Humidity, -999) IS NOT NULL
             AND NULLIF(Wind, -999) IS NOT NULL AND NULLIF(Visibility, -999) IS NOT NULL
             AND NULLIF(Pressure, -999) IS NOT NULL
            THEN [CAST(Temperature AS DOUBLE), CAST(Humidity AS DOUBLE), CAST(Wind AS DOUBLE),
                  CAST(Visibility AS DOUBLE), CAST(Pressure AS DOUBLE),
                  CAST(CASE WHEN Condition IN ('SERENO', 'SERENO O NUBI NON SIGNIFICATIVE') THEN 0
                            WHEN Condition IN ('POCO NUVOLOSO', 'NUVOLOSO') THEN 1 ELSE 2 END AS DOUBLE)] END AS features
FROM stored
"""
)

DECODE_FRAMES_SQL = (
    """
WITH msg AS (SELECT DISTINCT ON (seq) seq, key, value FROM frame_messages),
checked AS (
    SELECT seq, key, CASE WHEN coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT' THEN value END AS v
    FROM msg
)
SELECT seq,
       CASE WHEN json_type(v, '$.Camera') = 'VARCHAR' THEN json_extract_string(v, '$.Camera') ELSE key END AS Camera,
       try_strptime(json_extract_string(v, '$.Schedule'), '%Y-%m-%d %H:%M:%S') AS Schedule,
       json_extract_string(v, '$.Image') AS Image
FROM checked
WHERE v IS NOT NULL AND json_type(v, '$.Image') = 'VARCHAR' AND """
    + _SCHEDULE_OK
)

_CONTROL_CTE = """
WITH checked AS (
    SELECT *, CASE WHEN coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT' THEN value END AS v
    FROM control_messages
),
requests AS (
    SELECT seq, kafka_partition, kafka_ts, key AS Camera,
           CASE WHEN json_type(v, '$.restart_request') = 'VARCHAR'
                THEN json_extract_string(v, '$.restart_request') END AS restart_request
    FROM checked
)
"""

CONTROL_SCAN_SQL = _CONTROL_CTE + "SELECT seq, kafka_partition, Camera, restart_request FROM requests"

FILTER_RESTARTS_SQL = _CONTROL_CTE + "SELECT seq, Camera, kafka_ts FROM requests WHERE restart_request = 'True'"

STREAM_CAMERA_RESTARTS_SQL = (
    _CONTROL_CTE
    + """
SELECT Camera, count(*) AS restarts, max(kafka_ts) AS last_request
FROM requests WHERE restart_request = 'True' GROUP BY Camera
"""
)

ROUTE_BY_TAG_SQL = """
SELECT event_id, CASE tag WHEN 'feed.data' THEN 'web_data' ELSE 'web_image' END AS topic, record AS value
FROM ingest_events WHERE tag IN ('feed.data', 'feed.image')
"""

OBSERVATION_SCAN_SQL = "SELECT DISTINCT ON (seq) seq, kafka_ts, key, value FROM station_messages"

FRAME_SCAN_SQL = "SELECT DISTINCT ON (seq) seq, kafka_ts, key, value FROM frame_messages"

APPEND_FRAME_LABELS_SQL = """
SELECT DISTINCT ON (seq) seq, Camera, Schedule, strftime(Schedule, '%Y-%m-%d %H:%M:%S') AS ScheduleText, Evaluate
FROM frame_labels
"""

PUBLISH_RESTART_REQUESTS_SQL = """
SELECT DISTINCT ON (seq) seq, Camera AS key,
       '{"restart_request":"' || CASE WHEN Evaluate = 'nd' THEN 'True' ELSE 'False' END || '"}' AS value
FROM frame_labels
"""

ALERT_OUTBOX_SQL = (
    "WITH "
    + RUN_LENGTH_CTE
    + """,
cams AS (SELECT DISTINCT ON (Camera) Camera, City FROM stations WHERE Camera IS NOT NULL)
SELECT r.Camera, r.seq, r.Schedule, c.City,
       'Bad weather alert for ' || coalesce(c.City, '') || ': the webcam has seen cloudy sky in two consecutive frames'
           AS message
FROM runs r LEFT JOIN cams c ON r.Camera = c.Camera
WHERE r.run_length = 2
"""
)

STATION_DAILY_COVERAGE_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """
SELECT City, Day, count(*) AS readings, min(Schedule) AS first, max(Schedule) AS last,
       count(DISTINCT (hour(Schedule) * 3600 + minute(Schedule) * 60 + second(Schedule)) // 30) * 30.0 / 86400.0 AS coverage
FROM stored GROUP BY City, Day
"""
)

RESTART_RECOVERY_SQL = """
WITH labels AS (SELECT DISTINCT ON (seq) * FROM frame_labels),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY Camera ORDER BY seq) AS p,
           coalesce(Evaluate = 'nd', false) AS restart
    FROM labels
),
nexts AS (
    SELECT *, min(CASE WHEN NOT restart THEN p END)
                  OVER (PARTITION BY Camera ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_p
    FROM ordered
)
SELECT a.Camera, a.seq, a.Schedule, b.seq AS recovered_seq, b.Schedule AS recovered_at,
       CAST(a.next_p - a.p AS BIGINT) AS frames_to_recovery,
       CAST(date_diff('second', a.Schedule, b.Schedule) AS BIGINT) AS seconds_to_recovery
FROM nexts a LEFT JOIN ordered b ON a.Camera = b.Camera AND b.p = a.next_p
WHERE a.restart
"""

FRAME_LABEL_DRIFT_SQL = """
WITH labels AS (SELECT DISTINCT ON (seq) * FROM frame_labels),
weekly AS (
    SELECT Camera, CAST(date_trunc('week', Schedule) AS DATE) AS Week, count(*) AS frames,
           count(*) FILTER (WHERE Evaluate = 'nd') / count(*) AS nd_share,
           count(*) FILTER (WHERE Evaluate = 'nuvoloso') / count(*) AS cloudy_share
    FROM labels GROUP BY ALL
)
SELECT w.Camera, w.Week, w.frames, w.nd_share, w.cloudy_share,
       w.nd_share - p.nd_share AS nd_change, w.cloudy_share - p.cloudy_share AS cloudy_change
FROM weekly w LEFT JOIN weekly p ON p.Camera = w.Camera AND p.Week = w.Week - INTERVAL 7 DAY
"""

STATION_PRESSURE_TREND_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """,
pressures AS (
    SELECT City, Schedule, Pressure FROM stored WHERE Pressure IS NOT NULL AND Pressure <> -999
),
probes AS (
    SELECT *, Schedule - INTERVAL 3 HOUR AS t FROM pressures
),
matched AS (
    SELECT p.City, p.Schedule, p.Pressure, r.Schedule AS ref_schedule, r.Pressure AS ref_pressure, p.t
    FROM probes p ASOF LEFT JOIN pressures r ON p.City = r.City AND p.t >= r.Schedule
)
SELECT City, Schedule, Pressure,
       CASE WHEN t - ref_schedule <= INTERVAL 1 HOUR THEN ref_schedule END AS ref_schedule,
       CASE WHEN t - ref_schedule <= INTERVAL 1 HOUR THEN ref_pressure END AS ref_pressure,
       CASE WHEN t - ref_schedule <= INTERVAL 1 HOUR THEN Pressure - ref_pressure END AS change_3h
FROM matched
"""
)

STATION_DAILY_EXTREMES_RANK_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + ", summaries AS ("
    + _SUMMARY_SELECT
    + """GROUP BY City, Day)
SELECT Day, City, TempMin, TempMax, TempMax - TempMin AS TempRange,
       CAST(rank() OVER (PARTITION BY Day ORDER BY TempMax - TempMin DESC) AS INTEGER) AS rank
FROM summaries WHERE TempMin IS NOT NULL AND TempMax IS NOT NULL
"""
)

STATION_CONDITION_HOURS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """,
nexts AS (
    SELECT City, Day, Condition, Schedule,
           lead(Schedule) OVER (PARTITION BY City ORDER BY Schedule) AS successor
    FROM stored
)
SELECT City, Day, Condition, sum(least(date_diff('second', Schedule, successor), 3600)) / 3600.0 AS hours
FROM nexts WHERE successor IS NOT NULL
GROUP BY City, Day, Condition
"""
)

CAMERA_STATION_WEATHER_AGREEMENT_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """,
labels AS (SELECT DISTINCT ON (seq) * FROM frame_labels),
cams AS (SELECT DISTINCT ON (Camera) Camera, City FROM stations WHERE Camera IS NOT NULL),
probes AS (SELECT l.seq, l.Camera, l.Schedule, l.Evaluate, c.City FROM labels l JOIN cams c ON l.Camera = c.Camera
           WHERE lower(trim(l.Evaluate)) NOT IN ('', 'nd')),
matched AS (
    SELECT p.Camera, p.Schedule, p.Evaluate, r.Schedule AS ref_schedule, r.Condition AS ref_condition
    FROM probes p ASOF LEFT JOIN stored r ON p.City = r.City AND p.Schedule >= r.Schedule
)
SELECT Camera, CAST(Schedule AS DATE) AS Day, count(*) AS frames,
       count(*) FILTER (WHERE coalesce(Evaluate = 'nuvoloso', false)
                            = coalesce(ref_condition IN ('POCO NUVOLOSO', 'NUVOLOSO') OR contains(ref_condition, 'PIOGGIA'), false)) AS agree,
       count(*) FILTER (WHERE coalesce(Evaluate = 'nuvoloso', false)
                            = coalesce(ref_condition IN ('POCO NUVOLOSO', 'NUVOLOSO') OR contains(ref_condition, 'PIOGGIA'), false)) / count(*) AS agreement
FROM matched
WHERE ref_schedule IS NOT NULL AND Schedule - ref_schedule <= INTERVAL 30 MINUTE
GROUP BY Camera, CAST(Schedule AS DATE)
"""
)

STATION_RAIN_SPELLS_SQL = (
    "WITH "
    + VALID_READINGS_CTE
    + """,
flags AS (
    SELECT City, Schedule, coalesce(contains(Condition, 'PIOGGIA'), false) AS rain FROM stored
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY City ORDER BY Schedule)
              - row_number() OVER (PARTITION BY City, rain ORDER BY Schedule) AS grp
    FROM flags
)
SELECT City, min(Schedule) AS spell_start, max(Schedule) AS spell_end,
       CAST(date_diff('second', min(Schedule), max(Schedule)) AS BIGINT) AS duration_seconds
FROM islands WHERE rain GROUP BY City, grp
"""
)
