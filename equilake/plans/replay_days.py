"""Run dates for the standard replay: an initial load and a second load a year later.

Only replays and single-step views default to these dates, to keep their results comparable across
releases. Loads, scans and reports never do, and the CLI always requires explicit dates.
"""

from datetime import date

EARLIER_RUN = date(2024, 3, 18)
AS_OF = date(2025, 3, 17)
