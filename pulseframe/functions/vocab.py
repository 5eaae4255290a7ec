"""Fixed vocabularies and defaults of the health export format and the reports.

The token lists are the exact texts the export writes; the dates are the report
defaults. Every function that uses one takes it as a keyword argument.
"""

from __future__ import annotations

import datetime as _dt

# Member of an export archive that holds the XML document.
DOCUMENT_MEMBER = "apple_health_export/export.xml"

# Sleep-stage category values; a record whose value is one of these is a sleep row.
SLEEP_VALUES = (
    "HKCategoryValueSleepAnalysisInBed",
    "HKCategoryValueSleepAnalysisAsleepCore",
    "HKCategoryValueSleepAnalysisAsleepDeep",
    "HKCategoryValueSleepAnalysisAwake",
    "HKCategoryValueSleepAnalysisAsleepREM",
    "HKCategoryValueSleepAnalysisAsleepUnspecified",
)

# Category values that are known and carry no number (sleep stages plus these).
OTHER_CATEGORY_VALUES = (
    "HKCategoryValueNotApplicable",
    "HKCategoryValueHeadphoneAudioExposureEventSevenDayLimit",
    "HKCategoryValueEnvironmentalAudioExposureEventMomentaryLimit",
    "HKCategoryValueAppleStandHourIdle",
    "HKCategoryValueAppleStandHourStood",
)
KNOWN_TOKENS = SLEEP_VALUES + OTHER_CATEGORY_VALUES

# Sleep stages summed into the daily report, as (value token, output column).
SLEEP_STAGE_COLUMNS = (
    ("HKCategoryValueSleepAnalysisAsleepCore", "CoreSleepHours"),
    ("HKCategoryValueSleepAnalysisAsleepDeep", "DeepSleepHours"),
    ("HKCategoryValueSleepAnalysisAsleepREM", "REMSleepHours"),
)

# Record kinds (type without its prefix) summed per day, as (kind, output column).
RESTING_HEART_RATE = "RestingHeartRate"
ACTIVE_ENERGY = "ActiveEnergyBurned"
BASAL_ENERGY = "BasalEnergyBurned"
VO2_MAX = "VO2Max"
STAND_HOUR = "AppleStandHour"
STOOD_VALUE = "HKCategoryValueAppleStandHourStood"
IDLE_VALUE = "HKCategoryValueAppleStandHourIdle"

# Tracked workout activities, as (activity without prefix, minutes column, flag column).
TRACKED_ACTIVITIES = (
    ("TraditionalStrengthTraining", "StrengthTrainingMinutes", "StrengthTrained"),
    ("Running", "RunningMinutes", "Ran"),
    ("HighIntensityIntervalTraining", "HIITMinutes", "HIITTrained"),
    ("CoreTraining", "CoreTrainingMinutes", "CoreTrained"),
)
STRENGTH_ACTIVITY = "TraditionalStrengthTraining"
RUNNING_ACTIVITY = "Running"
# Report label that replaces the strength activity name in the grouped workouts.
ACTIVITY_RELABEL = {"TraditionalStrengthTraining": "StrengthTraining"}

DISTANCE_STAT_TYPE = "HKQuantityTypeIdentifierDistanceWalkingRunning"
ELEVATION_KEY = "HKElevationAscended"
# Unit relabelling applied to the elevation unit text.
ELEVATION_UNIT_RELABEL = {"cm": "m"}

# Lengths of the type prefixes that are cut off: "HKQuantityTypeIdentifier" (24)
# for record types and "HKWorkoutActivityType" (21) for workout activities.
RECORD_TYPE_PREFIX_LEN = 24
ACTIVITY_PREFIX_LEN = 21

# Hours that sleep rows move forward so that 20:00 local starts the sleep day.
SLEEP_SHIFT_HOURS = 4

# Report defaults.
REPORT_START = _dt.date(2024, 1, 1)
WEEKLY_REPORT_AFTER = _dt.date(2024, 11, 17)
REGIMEN_SPLIT = _dt.date(2024, 12, 31)

# Output table names of a full refresh, in load order.
REPORT_TABLES = ("health_record", "workouts_grouped", "vo2max", "sleep_boxplots", "regimen_boxplots")
