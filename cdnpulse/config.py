"""Constants of the CDN access-log model.

Every value here is a default; the operators take them as keyword arguments.
"""

# Length of one report window, in seconds.
WINDOW_SECONDS = 300

# Grace after a window ends before its files count as late, in seconds.
GRACE_SECONDS = 300

# Customer ids are exactly this long; the platform total uses 'all', which cannot clash.
CID_LENGTH = 22
ALL_CID = "all"

# Length of every ranked list.
TOP_N = 25

# Node role that marks the upper (parent) cache tier; every other role is edge.
UPPER_ROLE = "m"

# Inclusive upper bounds, in bytes, of size classes 0 to 14; class 15 takes the rest:
# 100 B; 1, 3, 5, 10, 32, 64, 128, 256, 512 KiB; 1, 2, 10, 50, 100 MiB.
SIZE_BOUNDS = (
    100,
    1024,
    3072,
    5120,
    10240,
    32768,
    65536,
    131072,
    262144,
    524288,
    1048576,
    2097152,
    10485760,
    52428800,
    104857600,
)
SIZE_CLASSES = len(SIZE_BOUNDS) + 1

# Location labels: a label whose first field is the home country is kept whole,
# every other address (foreign, empty country or unknown) folds into OTHER_AREA.
HOME_COUNTRY = "中国"
OTHER_AREA = "其他"

# Marker of the bracketed log format one origin uses, and the tag routed lines get.
MARKER = '] "'
MARKER_TAG = "marked"

# Delivery tags never routed to per-tag files: exact values, then substrings.
DROPPED_TAGS = ("", "-", "pass")
DROPPED_TAG_PARTS = ("origin", ".", "mozilla")

# The partner tag whose per-host traffic is exported.
PARTNER_TAG = "kestrel"

# Error slots, in report order: status prefix or exact status.
ERROR_SLOTS = (
    ("5xx", "prefix", "5"),
    ("502", "exact", "502"),
    ("503", "exact", "503"),
    ("504", "exact", "504"),
    ("4xx", "prefix", "4"),
    ("403", "exact", "403"),
    ("404", "exact", "404"),
)

# Label formats of windows and months.
WINDOW_FORMAT = "yyyy_MM_dd-HH-mm"
MONTH_FORMAT = "yyyyMM"
DAY_FORMAT = "yyyy-MM-dd"
FOLDER_FORMAT = "yyyy_MM_dd/HH/mm"
