"""Labels for report rows. They are lower case, so they never collide with upper-cased source values."""

ALL = "all"
UNKNOWN = "unknown"
