"""Default reporting dates for the ``queries`` modules.

No other part of the library has a default date, and only the CLI reads the system clock.
"""

from datetime import date

AS_OF = date(2024, 1, 15)
HISTORY_START_DATE = date(2022, 11, 1)
