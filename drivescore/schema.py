"""Column names and schemas of the fix tables and the feature profiles."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of a GPS fix in the device's export order.
FIX_COLUMNS = ["TERMINALNO", "TIME", "TRIP_ID", "LONGITUDE", "LATITUDE",
               "DIRECTION", "HEIGHT", "SPEED", "CALLSTATE", "Y"]

FIX_TYPES = {
    "TERMINALNO": T.LongType(),
    "TIME": T.LongType(),
    "TRIP_ID": T.LongType(),
    "LONGITUDE": T.DoubleType(),
    "LATITUDE": T.DoubleType(),
    "DIRECTION": T.DoubleType(),
    "HEIGHT": T.DoubleType(),
    "SPEED": T.DoubleType(),
    "CALLSTATE": T.IntegerType(),
    "Y": T.DoubleType(),
}

DOUBLE_COLUMNS = [c for c in FIX_COLUMNS if isinstance(FIX_TYPES[c], T.DoubleType)]

LABELLED_SCHEMA = T.StructType([T.StructField(c, FIX_TYPES[c], True) for c in FIX_COLUMNS])
UNLABELLED_SCHEMA = T.StructType([T.StructField(c, FIX_TYPES[c], True) for c in FIX_COLUMNS[:-1]])

# A driver is a device id within one population: ids are unique per population only.
KEY = ["split", "TERMINALNO"]
TRAIN = "train"
TEST = "test"

# Upload order: file number in path order, then row position within the file.
UPLOAD_SEQ = "upload_seq"

# Model inputs of the final job, in order.
FINAL_FEATURES = [
    "trip_max",
    "lon_max", "lon_min", "lon_50", "lon_std",
    "lat_max", "lat_min", "lat_50", "lat_std",
    "heg_max", "heg_min", "heg_mean", "heg_50", "heg_std",
    "sp_max", "sp_mean", "sp_50", "sp_std",
    "dis", "avg_dis",
    "ave_dri_time", "dri_time",
]

# The tuning profile drops the four standard deviations.
V4_FEATURES = [f for f in FINAL_FEATURES if not f.endswith("_std")]

# The third notebook's profile: seconds-based driving time and the longest trip.
V3_FEATURES = [
    "trip_max",
    "lon_max", "lon_min", "lon_50",
    "lat_max", "lat_min", "lat_50",
    "heg_max", "heg_min", "heg_mean", "heg_50",
    "sp_max", "sp_mean", "sp_50",
    "dis", "avg_dis",
    "dri_time", "ave_dri_time", "dri_time_trip_max",
]

# The second notebook's profile over time-de-duplicated rows.
V2_FEATURES = [
    "trip_max",
    "lon_max", "lon_min", "lon",
    "lat_max", "lat_min", "lat",
    "heg_max", "heg_min", "heg_mean", "heg",
    "vol",
    "sp_max", "sp_mean",
    "dis",
    "ave_dri_time", "dri_time",
]

# The exploratory profile over raw rows, unscaled.
EXPLORE_FEATURES = [
    "trip_max",
    "lon_max", "lon_min", "lon",
    "lat_max", "lat_min", "lat",
    "heg_max", "heg_min", "heg_mean", "heg",
    "vol",
    "sp_max", "sp_mean",
    "call_ratio_0", "call_ratio_1",
]

# Strings a CSV export writes for a missing value.
MISSING_TOKENS = ["", "NA", "NaN", "null", "NULL", "nan", "N/A"]

# Local time zone of the calendar features.
DEFAULT_TZ = "Asia/Shanghai"
