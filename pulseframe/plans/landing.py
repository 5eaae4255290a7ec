"""Jobs that describe the landing area and the raw rows: archives, inventories, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseframe.functions import vocab
from pulseframe.operators import inventory as inv
from pulseframe.plans import sqlparts as S
from pulseframe.session import run_folder
from pulseframe.sinks import versions
from pulseframe.sources import tables


def _exports(spark, d):
    return tables.read_table(spark, d, "exports")


# ----------------------------------------------------------------- archives

def export_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest archive of every subject, whether or not it holds the document."""
    return tables.newest_archives(_exports(spark, tables_dir))


EXPORT_DISCOVERY_SQL = "WITH " + S.NEWEST + """,
counts AS (SELECT subject_id, count(*) AS archives FROM exports GROUP BY subject_id)
SELECT n.subject_id, export_id, path, modification_time, has_document, archives
FROM newest n JOIN counts c ON n.subject_id = c.subject_id
"""


def write_rejected_archives(spark: SparkSession, tables_dir: str, location: str) -> DataFrame:
    """Write the list of archives without the document as a new committed version; returns it."""
    rejected = inv.archive_member_check(_exports(spark, tables_dir))
    versions.write_next(spark, location, {None: rejected}, sort_by={None: ["subject_id", "export_id"]})
    return versions.read_current(spark, location, rejected.schema)


def archive_member_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that lack the XML document member, so refreshes skip and report them.

    The list is written to a fresh folder under the shared work root and read back.
    """
    return write_rejected_archives(spark, tables_dir, run_folder(spark, "rejected_archives"))


ARCHIVE_MEMBER_CHECK_SQL = "WITH " + S.NEWEST + f"""
SELECT e.export_id, e.subject_id, e.path, len(e.members)::INTEGER AS member_count,
       e.export_id = n.export_id AS is_newest
FROM exports e JOIN newest n ON e.subject_id = n.subject_id
WHERE NOT {S.has_doc('e.members')}
"""


def export_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive: records, nested records and workouts it yielded and the days they cover."""
    return inv.export_inventory(_exports(spark, tables_dir), tables.read_table(spark, tables_dir, "raw_records"),
                                tables.read_table(spark, tables_dir, "raw_workouts"))


EXPORT_INVENTORY_SQL = f"""
WITH r AS (
  SELECT export_id, count(*) FILTER (WHERE parent_tag IS NULL) AS record_rows,
         count(*) FILTER (WHERE parent_tag IS NOT NULL) AS nested_rows,
         min(CASE WHEN parent_tag IS NULL THEN {S.local('end_date')}::DATE END) AS first_day,
         max(CASE WHEN parent_tag IS NULL THEN {S.local('end_date')}::DATE END) AS last_day
  FROM raw_records GROUP BY export_id),
w AS (SELECT export_id, count(*) AS workout_rows FROM raw_workouts GROUP BY export_id)
SELECT e.export_id, e.subject_id, coalesce(record_rows, 0) AS record_rows, coalesce(nested_rows, 0) AS nested_rows,
       coalesce(workout_rows, 0) AS workout_rows, first_day, last_day
FROM exports e LEFT JOIN r ON e.export_id = r.export_id LEFT JOIN w ON e.export_id = w.export_id
"""

# --------------------------------------------------------------- quarantine

def _written(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to their own table, in a fresh folder under the shared work root, and read it back."""
    location = run_folder(df.sparkSession, purpose)
    versions.write_next(df.sparkSession, location, {None: df}, sort_by={None: ["subject_id", "export_id"]})
    return versions.read_current(df.sparkSession, location, df.schema)


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records that cleaning cannot read, with the reason, in a table of their own."""
    return _written(inv.record_quarantine(tables.current_records(spark, tables_dir)), "record_quarantine")


RECORD_QUARANTINE_SQL = S.WITH + f"""
, q AS (
  SELECT *, CASE WHEN type IS NULL THEN 'missing_type'
                 WHEN {S.inst('start_date')} IS NULL OR {S.inst('end_date')} IS NULL THEN 'bad_time'
                 WHEN value IS NOT NULL AND NOT {S.is_num('value')} AND NOT coalesce(value IN ({S.KNOWN_TOKENS}), false)
                   THEN 'unknown_token' END AS reason
  FROM cur_records)
SELECT subject_id, export_id, reason, type, start_date, end_date, value FROM q WHERE reason IS NOT NULL
"""


def workout_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current workouts that cleaning cannot read, with the reason, in a table of their own."""
    return _written(inv.workout_quarantine(tables.current_workouts(spark, tables_dir)), "workout_quarantine")


WORKOUT_QUARANTINE_SQL = S.WITH + f"""
, q AS (
  SELECT *, CASE WHEN workout_activity_type IS NULL THEN 'missing_activity'
                 WHEN NOT {S.is_num('duration')} THEN 'bad_duration'
                 WHEN {S.inst('start_date')} IS NULL OR {S.inst('end_date')} IS NULL THEN 'bad_time' END AS reason
  FROM cur_workouts)
SELECT subject_id, export_id, reason, workout_activity_type, duration, start_date, end_date
FROM q WHERE reason IS NOT NULL
"""

# --------------------------------------------------------------- duplicates

def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records that repeat exactly, per subject and type."""
    return inv.exact_duplicate_records(tables.current_records(spark, tables_dir))


EXACT_DUPLICATE_RECORDS_SQL = S.WITH + """
, g AS (SELECT subject_id, type, count(*) AS n FROM cur_records
        GROUP BY export_id, subject_id, parent_tag, type, source_name, source_version, device, unit,
                 creation_date, start_date, end_date, value HAVING count(*) > 1)
SELECT subject_id, type, count(*) AS duplicate_groups, sum(n - 1)::BIGINT AS extra_rows FROM g GROUP BY ALL
"""


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings reported by more than one source, per subject and type."""
    return inv.cross_source_duplicates(tables.current_records(spark, tables_dir))


CROSS_SOURCE_DUPLICATES_SQL = S.WITH + """
, g AS (SELECT subject_id, type, count(DISTINCT source_name) AS s, count(*) AS n FROM cur_records
        GROUP BY subject_id, type, start_date, end_date, value)
SELECT subject_id, type, count(*) AS shared_groups, sum(n)::BIGINT AS rows FROM g WHERE s >= 2 GROUP BY ALL
"""


def nested_correlation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records nested inside Correlation elements and whether a top-level copy exists."""
    return inv.nested_correlation_records(tables.current_records(spark, tables_dir, top_level=False))


NESTED_CORRELATION_RECORDS_SQL = "WITH " + S.NEWEST + ", " + S.CURRENT + """,
allr AS (SELECT * FROM raw_records WHERE export_id IN (SELECT export_id FROM current_exports)),
top AS (SELECT DISTINCT export_id, type, start_date, end_date, value FROM allr WHERE parent_tag IS NULL)
SELECT n.subject_id, n.type, count(*) AS nested_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM top t WHERE t.export_id = n.export_id
            AND t.type IS NOT DISTINCT FROM n.type AND t.start_date IS NOT DISTINCT FROM n.start_date
            AND t.end_date IS NOT DISTINCT FROM n.end_date AND t.value IS NOT DISTINCT FROM n.value)) AS mirrored_rows
FROM allr n WHERE n.parent_tag IS NOT NULL GROUP BY ALL
"""

# ------------------------------------------------------------- inventories

def record_type_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, sources and date range per record type of each subject's current export."""
    return inv.record_type_inventory(tables.current_records(spark, tables_dir))


RECORD_TYPE_INVENTORY_SQL = S.WITH + f"""
SELECT subject_id, type, count(*) AS rows, count(DISTINCT source_name) AS sources,
       count(*) FILTER (WHERE {S.is_num('value')}) AS numeric_rows,
       min({S.local('end_date')}::DATE) AS first_day, max({S.local('end_date')}::DATE) AS last_day
FROM cur_records GROUP BY ALL
"""


def source_device_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which apps and devices feed each subject's current export."""
    return inv.source_device_breakdown(tables.current_records(spark, tables_dir))


SOURCE_DEVICE_BREAKDOWN_SQL = S.WITH + f"""
SELECT subject_id, source_name, count(*) AS rows, count(DISTINCT type) AS types, count(device) AS with_device,
       min({S.local('end_date')}::DATE) AS first_day, max({S.local('end_date')}::DATE) AS last_day
FROM cur_records GROUP BY ALL
"""


def utc_offset_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC offsets each subject's data uses and intervals spanning an offset change."""
    return inv.utc_offset_changes(tables.current_records(spark, tables_dir))


def _off(x):
    return f"(CASE WHEN {S.inst(x)} IS NOT NULL THEN substr({x}, 21, 5) END)"


UTC_OFFSET_CHANGES_SQL = S.WITH + f"""
, o AS (SELECT subject_id, {_off('start_date')} AS so, {_off('end_date')} AS eo FROM cur_records),
offs AS (SELECT subject_id, list_sort(list_distinct(list(so) || list(eo))) AS offsets,
                count(*) FILTER (WHERE so IS NOT NULL AND eo IS NOT NULL AND so <> eo) AS spanning_rows
         FROM o GROUP BY subject_id)
SELECT subject_id, offsets, len(offsets)::INTEGER AS n_offsets, spanning_rows FROM offs
"""


def record_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings are written after they end, per subject."""
    return inv.record_lateness_profile(tables.current_records(spark, tables_dir))


RECORD_LATENESS_PROFILE_SQL = S.WITH + f"""
, l AS (SELECT subject_id, {S.secs('creation_date')} - {S.secs('end_date')} AS lateness FROM cur_records)
SELECT subject_id, count(*) AS rows, count(lateness) AS timed_rows,
       count(*) FILTER (WHERE lateness > 86400) AS late_rows, max(lateness) AS max_lateness_seconds,
       quantile_cont(lateness, 0.5)::DOUBLE AS median_lateness_seconds
FROM l GROUP BY subject_id
"""


def daily_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count, sum, min and max of every numeric record type per subject and unit."""
    return inv.daily_quantity_totals(tables.current_records(spark, tables_dir))


DAILY_QUANTITY_TOTALS_SQL = S.WITH + f"""
, n AS (SELECT subject_id, {S.local('end_date')}::DATE AS day, substr(type, 25) AS kind, unit,
               TRY_CAST(value AS DOUBLE) AS v
        FROM cur_records WHERE {S.is_num('value')})
SELECT subject_id, day, kind, unit, count(*) AS readings, sum(v::DECIMAL(28,9))::DOUBLE AS total,
       min(v) AS min_value, max(v) AS max_value
FROM n WHERE day IS NOT NULL GROUP BY ALL
"""


def daily_stand_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours stood and idle per subject and day."""
    return inv.daily_stand_hours(tables.current_records(spark, tables_dir, since=vocab.REPORT_START,
                                                        kinds=[vocab.STAND_HOUR]))


DAILY_STAND_HOURS_SQL = S.WITH + f"""
SELECT subject_id, {S.local('end_date')}::DATE AS EndDate,
       count(*) FILTER (WHERE value = 'HKCategoryValueAppleStandHourStood') AS stood_hours,
       count(*) FILTER (WHERE value = 'HKCategoryValueAppleStandHourIdle') AS idle_hours
FROM cur_records WHERE substr(type, 25) = 'AppleStandHour'
GROUP BY 1, 2 HAVING EndDate >= DATE '2024-01-01'
"""


def daily_active_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many subjects recorded anything each day, over current exports."""
    return inv.daily_active_subjects(tables.current_records(spark, tables_dir))


DAILY_ACTIVE_SUBJECTS_SQL = S.WITH + f"""
, d AS (SELECT subject_id, {S.local('end_date')}::DATE AS day FROM cur_records)
SELECT day, count(DISTINCT subject_id) AS subjects, count(*) AS records FROM d WHERE day IS NOT NULL GROUP BY day
"""


def daily_active_subjects_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subjects per day over all archives and nesting levels."""
    return inv.daily_active_subjects_approx(tables.read_table(spark, tables_dir, "raw_records"))


# --------------------------------------------------------- workout children

def elevation_unit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which elevation units occur, per subject."""
    return inv.elevation_unit_audit(tables.current_workouts(spark, tables_dir))


ELEVATION_UNIT_AUDIT_SQL = S.WITH + """
, e AS (SELECT subject_id, list_filter(metadata, lambda m: m.key = 'HKElevationAscended')[-1].value AS v
        FROM cur_workouts WHERE len(list_filter(metadata, lambda m: m.key = 'HKElevationAscended')) > 0)
SELECT subject_id, CASE WHEN strpos(v, ' ') > 0 THEN substr(v, strpos(v, ' ') + 1) END AS unit, count(*) AS workouts
FROM e GROUP BY ALL
"""


def workout_statistics_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per workout statistic of current workouts."""
    return inv.workout_statistics_flat(tables.current_workouts(spark, tables_dir))


WORKOUT_STATISTICS_FLAT_SQL = S.WITH + f"""
, u AS (SELECT subject_id, export_id, start_date AS workout_start, substr(workout_activity_type, 22) AS activity,
               unnest(statistics) AS s, generate_subscripts(statistics, 1) AS position FROM cur_workouts)
SELECT subject_id, export_id, workout_start, activity, position::INTEGER AS position, s.type AS type, s.unit AS unit,
       {S.num('s.average')} AS average, {S.num('s.minimum')} AS minimum, {S.num('s.maximum')} AS maximum,
       {S.num('s.sum')} AS sum
FROM u
"""


def workout_metadata_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per workout metadata entry, with number and unit split apart."""
    return inv.workout_metadata_flat(tables.current_workouts(spark, tables_dir))


WORKOUT_METADATA_FLAT_SQL = S.WITH + f"""
, u AS (SELECT subject_id, export_id, start_date AS workout_start,
               unnest(metadata) AS m, generate_subscripts(metadata, 1) AS position FROM cur_workouts)
SELECT subject_id, export_id, workout_start, position::INTEGER AS position, m.key AS key, m.value AS value,
       {S.num("split_part(m.value, ' ', 1)")} AS number,
       CASE WHEN strpos(m.value, ' ') > 0 THEN substr(m.value, strpos(m.value, ' ') + 1) END AS unit
FROM u
"""
