"""Run-wide defaults of the basket pipeline.

Every job takes these as parameters; the values here are only the defaults a
nightly run uses when the caller does not pass its own.
"""

from __future__ import annotations

import datetime as dt

# The instant a run is computed "as of"; windows are cut back from its date.
DEFAULT_AS_OF = dt.datetime(2026, 12, 2, 6, 0, 0)
# The instant of the run before it, whose stored counts an incremental run starts from.
PREVIOUS_AS_OF = dt.datetime(2026, 11, 28, 6, 0, 0)

# Trailing windows (days) that are mined and served.
WINDOWS = (7, 30, 90, 180)

# Order history joined before any window is cut (days).
HISTORY_DAYS = 190

# Window whose rules are mined and served.
RULE_WINDOW = 180

# Envs served from a single table, exempt from slot rotation.
FIXED_SLOT_ENVS = ("demo",)

# Field separator of the raw snapshot and catalogue exports (U+0001).
FIELD_SEP = "\u0001"

# Refresh cycles: three-day periods counted from this instant.
REFRESH_EPOCH = dt.datetime(2017, 1, 10, 0, 0, 0)
REFRESH_PERIOD_SECONDS = 259_200

# Part-of-speech tags whose tokens never become keywords:
# w punctuation, x non-word, c conjunction, e interjection, r pronoun, y modal particle.
DENY_POS = ("w", "x", "c", "e", "r", "y")

# Size budget of one (env, window) itemset result.
SIZE_TARGET = 1_000_000
SIZE_TRIGGER_180 = 1_500_000
SIZE_TRIGGER_OTHER = 1_200_000

# Minimum rule confidence (inclusive).
MIN_CONFIDENCE = 0.1

# Basket text is written in at most this many files per (env, window).
BASKET_FILES = 20

# Largest dimension (rows) that is broadcast to every task (about 50 MB of
# narrow catalogue rows); beyond it joins shuffle both sides and rely on
# adaptive skew splitting.
BROADCAST_MAX_ROWS = 500_000

