"""Defaults shared by the jobs.  Every job also takes them as arguments."""

# Business time zone of the fleet; periods are local calendar weeks or days.
LOCAL_TZ = "America/Mexico_City"

# Allow-listed organisational groups reported by default (exact names).
DEFAULT_GROUPS = ("FLT-01", "FLT-02", "FLT-03", "FLT-05", "FLT-08", "FLT-10")

# Group name given to a vehicle whose first tag has no allow-listed parent.
NO_GROUP_LABEL = "Sin Parent Tag"

# Behaviour types in report-column order, followed by the one speeding band
# the report keeps.  Types not listed here sort after them alphabetically.
BEHAVIOR_TYPES = (
    "harshAcceleration",
    "harshBraking",
    "harshTurn",
    "crash",
    "rollingStop",
    "followingDistance",
    "inattentiveDriving",
    "mobileUsage",
)
MAX_SPEED = "maxSpeed"

# The fixed offset older loads subtracted from the UTC period end to stamp
# their cutoff.
FIXED_CUTOFF_OFFSET_HOURS = 6

# Default run time of the weekly jobs, and the default explicit range
# (day, month, year of first and last day).
DEFAULT_AS_OF = "2022-12-14T12:00:00Z"
DEFAULT_RANGE = (28, 11, 2022, 4, 12, 2022)
