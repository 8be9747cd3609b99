"""The routing rule as one array expression.

Given the candidates of a payment -- an array of ``struct(psp, p,
priority)`` holding only providers that have a score and a fee row -- the
rule picks:

* ``default_psp`` when there is no candidate or every candidate scores 0,
  even if that provider is not a candidate itself;
* otherwise the candidate of smallest priority among those whose p equals
  the best p or lies less than ``tolerance`` below it.  The comparison is
  strict and in double precision (0.9 - 0.8 qualifies, 0.8 - 0.7 does not).

Fees never enter the rule; priority is the cheapness order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 0.1
DEFAULT_PSP = "Simplecard"


def best_p(candidates: Column) -> Column:
    return F.array_max(F.transform(candidates, lambda x: x["p"]))


def chosen_struct(candidates: Column, tolerance: float = TOLERANCE) -> Column:
    """Candidate (priority, psp, p) chosen by the tolerance rule (no default)."""
    best = best_p(candidates)
    close = F.filter(candidates, lambda x: (x["p"] == best) | ((best - x["p"]) < F.lit(float(tolerance))))
    return F.array_min(F.transform(close, lambda x: F.struct(
        x["priority"].alias("priority"), x["psp"].alias("psp"), x["p"].alias("p"))))


def route(candidates: Column, tolerance: float = TOLERANCE, default_psp: str = DEFAULT_PSP):
    """Return (chosen_psp, chosen_p) columns for an array of candidates."""
    all_zero = F.forall(candidates, lambda x: x["p"] == F.lit(0.0))
    use_default = (F.size(candidates) == 0) | all_zero
    pick = chosen_struct(candidates, tolerance)
    default_p = F.get(F.transform(F.filter(candidates, lambda x: x["psp"] == F.lit(default_psp)),
                                  lambda x: x["p"]), 0)
    chosen_psp = F.when(use_default, F.lit(default_psp)).otherwise(pick["psp"])
    chosen_p = F.when(use_default, default_p).otherwise(pick["p"])
    return chosen_psp, chosen_p
