"""Fixed racing constants used by the plan scoring and feature jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tyre life in laps by compound; other compounds use OTHER_LIFE.
COMPOUND_LIFE = {"SOFT": 20, "MEDIUM": 30, "HARD": 45, "INTER": 25, "WET": 20}
OTHER_LIFE = 30

# Pace offset in ms per lap against the softest compound.
COMPOUND_OFFSET_MS = {"SOFT": 0, "MEDIUM": 400, "HARD": 800, "INTER": 1500, "WET": 2500}
OTHER_OFFSET_MS = 0

# Lap-time loss in ms per lap of tyre age.
COMPOUND_WEAR_MS = {"SOFT": 80, "MEDIUM": 50, "HARD": 30, "INTER": 60, "WET": 40}
OTHER_WEAR_MS = 50

# Time lost in the pit lane on a planned stop, ms.
PIT_LOSS_MS = 25000

# Full fuel load at the start, kg.
FUEL_START_KG = 110.0

# Compounds of the standard one-hot columns.
STANDARD_COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"]

# Compound names the lap checks accept.
VALID_LAP_COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET", "UNKNOWN"]

# Race, qualifying, sprint, sprint qualifying and practice sessions.
SESSION_TYPES = ["R", "Q", "S", "SQ", "FP1", "FP2", "FP3"]


def canonical_compound(col: Column) -> Column:
    """Upper-case a compound and fold the intermediate alias: INTERMEDIATE is INTER."""
    up = F.upper(col)
    return F.when(up == "INTERMEDIATE", F.lit("INTER")).otherwise(up)


def compound_lookup(col: Column, table: dict[str, int], default: int) -> Column:
    """Look a compound up in a constant table, folding case and the INTER alias."""
    mapping = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, canonical_compound(col)), F.lit(default))
