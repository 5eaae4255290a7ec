"""pulseframe: wearable-health export analytics on Apache Spark.

Reads the parsed elements of zipped health exports for any number of people,
cleans measurements and workouts into typed DataFrames and builds daily,
weekly and per-regimen reports, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
