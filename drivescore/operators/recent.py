"""What a driver's readings were in the minutes before each fix.

Fixes are dealt by driver and hour, so a device that logs every second spreads
over as many tasks as it has hours.  The last minutes of an hour go to the next
hour too, as guests that the first fixes there look back on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivescore.operators.cleaning import first_rows
from drivescore.operators.sequence import DEFAULT_BUCKET_SECONDS, dealt, time_bucket
from drivescore.schema import KEY

WINDOW_SECONDS = 300

_HOUR = "_hour"
_PART = [*KEY, _HOUR]


def _with_guests(fixes: DataFrame, seconds: int) -> DataFrame:
    """The first fix per driver and time, in its hour and in the next one if that can look back on it."""
    hour = time_bucket()
    until_next = (hour + 1) * DEFAULT_BUCKET_SECONDS - F.col("TIME")
    hours = F.when(until_next <= seconds, F.array(hour, hour + 1)).otherwise(F.array(hour))
    return first_rows(dealt(fixes.withColumn(_HOUR, F.explode(hours)), _PART, fixes), [*_PART, "TIME"])


def _hosts(fixes: DataFrame) -> DataFrame:
    return fixes.filter(F.col(_HOUR) == time_bucket()).drop(_HOUR)


def filled_readings(fixes: DataFrame, columns: Sequence[str] = ("HEIGHT", "SPEED"),
                    seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every driver's de-duplicated fixes with missing readings taken from the latest earlier one.

    A reading is carried for up to ``seconds``; ``<column>_age`` tells how old
    it is.  Both are NULL where no reading is recent enough.
    """
    so_far = Window.partitionBy(*_PART).orderBy("TIME")
    rows = _with_guests(fixes.select(*KEY, "TIME", *columns, "upload_seq"), seconds)
    latest = {c: F.last(F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), "TIME")),
                        ignorenulls=True).over(so_far) for c in columns}
    found = _hosts(rows.select(*_PART, "TIME", *[v.alias(f"_{c}") for c, v in latest.items()]))
    out = []
    for c in columns:
        age = F.col("TIME") - F.col(f"_{c}.TIME")
        out += [F.when(age <= seconds, F.col(f"_{c}.value")).alias(c),
                F.when(age <= seconds, age).alias(f"{c.lower()}_age")]
    return found.select(*KEY, "TIME", *out)


def recent_speed(fixes: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every driver's de-duplicated fixes with the mean and top speed of the time up to them."""
    before = Window.partitionBy(*_PART).orderBy("TIME").rangeBetween(-seconds, 0)
    rows = _with_guests(fixes.select(*KEY, "TIME", "SPEED", "upload_seq"), seconds)
    return _hosts(rows.select(*_PART, "TIME", F.count("SPEED").over(before).alias("readings"),
                              F.avg("SPEED").over(before).alias("mean_speed"),
                              F.max("SPEED").over(before).alias("max_speed")))
