"""A small hand-written export (made up for the tests) and its expected reports.

One subject, every time at offset -0500. Each row exercises one rule of the
reports; the expected tables were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from xml.sax.saxutils import quoteattr

SUBJECT = "00000000-0000-4000-8000-000000000001"
OFF = "-0500"

Q, C, SV, AV, W = ("HKQuantityTypeIdentifier", "HKCategoryTypeIdentifier", "HKCategoryValueSleepAnalysis",
                   "HKCategoryValue", "HKWorkoutActivityType")

# (type, value, start, end, nested in a Correlation)
RECORDS = [
    (Q + "StepCount", "100", "2023-12-31 12:00", "2023-12-31 12:00", False),
    (C + "SleepAnalysis", SV + "AsleepDeep", "2024-12-28 20:15", "2024-12-28 21:30", False),
    (C + "SleepAnalysis", SV + "AsleepCore", "2024-12-28 22:00", "2024-12-29 02:30", False),
    (C + "SleepAnalysis", SV + "AsleepREM", "2024-12-29 02:30", "2024-12-29 04:00", False),
    (C + "SleepAnalysis", SV + "Awake", "2024-12-29 04:00", "2024-12-29 04:10", False),
    (Q + "RestingHeartRate", "60", "2024-12-29 08:00", "2024-12-29 08:00", False),
    (Q + "RestingHeartRate", "62", "2024-12-29 20:30", "2024-12-29 20:30", False),
    (Q + "ActiveEnergyBurned", "300.25", "2024-12-29 09:00", "2024-12-29 10:00", False),
    (Q + "ActiveEnergyBurned", "200.25", "2024-12-29 11:00", "2024-12-29 12:00", False),
    (Q + "ActiveEnergyBurned", "999", "2024-12-29 13:00", "2024-12-29 14:00", True),
    (Q + "BasalEnergyBurned", "1601.5", "2024-12-29 00:00", "2024-12-29 23:00", False),
    (C + "SleepAnalysis", SV + "AsleepCore", "2024-12-30 00:00", "2024-12-30 04:00", False),
    (C + "SleepAnalysis", SV + "AsleepDeep", "2024-12-30 04:00", "2024-12-30 05:00", False),
    (Q + "ActiveEnergyBurned", "410", "2024-12-30 09:00", "2024-12-30 10:00", False),
    (Q + "VO2Max", "41.5", "2024-12-30 10:00", "2024-12-30 10:00", False),
    (Q + "VO2Max", "42.0", "2024-12-30 18:00", "2024-12-30 18:00", False),
    (C + "AppleStandHour", AV + "AppleStandHourStood", "2024-12-31 09:00", "2024-12-31 10:00", False),
    (C + "SleepAnalysis", SV + "AsleepCore", "2025-01-02 00:00", "2025-01-02 05:00", False),
    (C + "SleepAnalysis", SV + "AsleepDeep", "2025-01-02 05:00", "2025-01-02 06:00", False),
    (C + "SleepAnalysis", SV + "AsleepREM", "2025-01-02 06:00", "2025-01-02 08:00", False),
]

# (activity, day, duration, distance statistics in order, elevation text)
WORKOUTS = [
    ("TraditionalStrengthTraining", "2024-12-29", "45.5", [], None),
    ("Running", "2024-12-29", "30.5", ["3.25"], "4525 cm"),
    ("Running", "2024-12-29", "31.5", ["9.9", "1.04"], "1000"),
    ("TraditionalStrengthTraining", "2024-12-30", "60", [], None),
    ("HighIntensityIntervalTraining", "2024-12-30", "20.4", [], None),
    ("TraditionalStrengthTraining", "2024-12-31", "30", [], None),
    ("CoreTraining", "2024-12-31", "0.4", [], None),
    ("Running", "2025-01-01", "25", [], None),
    ("Walking", "2025-01-02", "40", [], None),
]


def _t(minute_text: str) -> str:
    return f"{minute_text}:00 {OFF}"


def document() -> str:
    lines = ['<?xml version="1.0" encoding="UTF-8"?>', '<HealthData locale="en_US">',
             f'<ExportDate value="2025-01-03 09:00:00 {OFF}"/>']
    for typ, value, start, end, nested in RECORDS:
        unit = "" if typ.startswith(C) else ' unit="Cal"'
        rec = (f"<Record type={quoteattr(typ)} sourceName=\"Watch\" sourceVersion=\"1.0\"{unit} "
               f"creationDate={quoteattr(_t(end))} startDate={quoteattr(_t(start))} endDate={quoteattr(_t(end))} "
               f"value={quoteattr(value)}/>")
        lines.append(f'<Correlation type="HKCorrelationTypeIdentifierFood">{rec}</Correlation>' if nested else rec)
    for act, day, duration, distances, elevation in WORKOUTS:
        lines.append(f'<Workout workoutActivityType="{W}{act}" duration="{duration}" durationUnit="min" '
                     f'sourceName="Watch" sourceVersion="1.0" creationDate="{_t(day + " 18:00")}" '
                     f'startDate="{_t(day + " 17:00")}" endDate="{_t(day + " 18:00")}">')
        if elevation is not None:
            lines.append(f'<MetadataEntry key="HKElevationAscended" value={quoteattr(elevation)}/>')
        for d in distances:
            lines.append(f'<WorkoutStatistics type="HKQuantityTypeIdentifierDistanceWalkingRunning" '
                         f'startDate="{_t(day + " 17:00")}" endDate="{_t(day + " 18:00")}" sum="{d}" unit="mi"/>')
        lines.append("</Workout>")
    lines.append("</HealthData>")
    return "\n".join(lines)


def write_archive(folder: str, subject: str = SUBJECT, name: str = "export.zip", body: str | None = None,
                  members: tuple[str, ...] = ("apple_health_export/export.xml",), mtime: float | None = None) -> str:
    os.makedirs(os.path.join(folder, subject), exist_ok=True)
    path = os.path.join(folder, subject, name)
    with zipfile.ZipFile(path, "w") as zf:
        for m in members:
            zf.writestr(m, body if body is not None and m.endswith("export.xml") else (document() if m.endswith(
                "export.xml") else ""))
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


D = dt.date
N = None
# Expected daily summary rows, in the declared column order after subject_id.
HEALTH_RECORD = [
    (D(2024, 12, 29), "Sunday", 4.5, 1.2, 1.5, 7.2, 4.0, 1.0, N, N, 122.0, 500.0, 1602.0, 2102.0,
     46, 62, 4.2, 55.2, 0, 0, 108, D(2024, 12, 29), 1, 1, 0, 0, 1),
    (D(2024, 12, 30), "Monday", 4.0, 1.0, N, N, N, N, N, N, N, 410.0, N, N,
     60, 0, 0.0, 0.0, 20, 0, 80, D(2025, 1, 5), 1, 0, 1, 0, 1),
    (D(2024, 12, 31), "Tuesday", N, N, N, N, 5.0, 1.0, 2.0, 8.0, N, N, N, N,
     30, 0, 0.0, 0.0, 0, 0, 30, D(2025, 1, 5), 1, 0, 0, 0, 1),
    (D(2025, 1, 2), "Thursday", 5.0, 1.0, 2.0, 8.0, N, N, N, N, N, N, N, N,
     0, 0, 0.0, 0.0, 0, 0, 0, D(2025, 1, 5), 0, 0, 0, 0, 0),
]

WORKOUTS_GROUPED = [
    (D(2024, 12, 29), "Running", 62), (D(2024, 12, 29), "StrengthTraining", 46),
    (D(2024, 12, 30), "HighIntensityIntervalTraining", 20), (D(2024, 12, 30), "StrengthTraining", 60),
    (D(2024, 12, 31), "CoreTraining", 0), (D(2024, 12, 31), "StrengthTraining", 30),
    (D(2025, 1, 1), "Running", 25), (D(2025, 1, 2), "Walking", 40),
]

VO2MAX = [(D(2024, 12, 30), 41.5), (D(2024, 12, 30), 42.0)]

SLEEP_BOXPLOTS = [(D(2024, 12, 29), 7.2, 7.2, 7.2, 7.2, 7.2), (D(2025, 1, 5), 8.0, 8.0, 8.0, 8.0, 8.0)]

REGIMEN_BOXPLOTS = [(46.0, 49.5, 53.0, 56.5, 60.0, "A"), (30.0, 30.0, 30.0, 30.0, 30.0, "B")]

EXPECTED = {"health_record": HEALTH_RECORD, "workouts_grouped": WORKOUTS_GROUPED, "vo2max": VO2MAX,
            "sleep_boxplots": SLEEP_BOXPLOTS, "regimen_boxplots": REGIMEN_BOXPLOTS}
