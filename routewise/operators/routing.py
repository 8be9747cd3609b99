"""Candidates, linear success models and routing decisions.

A payment's candidates are the providers that have a usable score and a
fee row.  Candidates are gathered per payment with one aggregation on the
payment id (bounded by the number of providers), and the routing rule is
an array expression evaluated inside the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise import domain
from routewise.functions import routing as R
from routewise.functions.time import hour_of, is_weekend
from routewise.operators.dims import broadcast_if_small, collect_small

CANDIDATE = "struct<psp:string,p:double,priority:int>"


def candidates_from_scores(scores: DataFrame, fees: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per distinct payment id of ``scores`` with its candidate array.

    Rows without a score (null p) or without a fee row are no candidates;
    a payment with none keeps an empty array.
    """
    f = broadcast_if_small(fees.select(F.col("psp").alias("_fee_psp"), "priority"))
    s = scores.join(f, scores["psp"] == f["_fee_psp"], "left")
    usable = F.col("p").isNotNull() & F.col("priority").isNotNull()
    cand = F.when(usable, F.struct(F.col("psp"), F.col("p").cast("double").alias("p"),
                                   F.col("priority").cast("int").alias("priority")))
    return s.groupBy(key).agg(F.collect_list(cand).alias("candidates"))


def route_candidates(df: DataFrame, tolerance: float = domain.TOLERANCE,
                     default_psp: str = domain.DEFAULT_PROVIDER) -> DataFrame:
    """Add n_candidates, best_p, chosen_psp and chosen_p to rows with ``candidates``."""
    chosen_psp, chosen_p = R.route(F.col("candidates"), tolerance, default_psp)
    return df.select("*", F.size("candidates").cast("int").alias("n_candidates"),
                     R.best_p(F.col("candidates")).alias("best_p"),
                     chosen_psp.alias("chosen_psp"), chosen_p.alias("chosen_p"))


def route_scores(scores: DataFrame, fees: DataFrame, tolerance: float = domain.TOLERANCE) -> DataFrame:
    """Routing decision for every payment id of ``scores``."""
    return route_candidates(candidates_from_scores(scores, fees), tolerance)


# --- linear success models given as weight rows -----------------------------

def load_linear_models(weights: DataFrame, max_rows: int = 10_000) -> dict[str, dict[str, float]]:
    """Weights per provider and feature from (psp, feature, weight) rows.

    These are model parameters (a few dozen rows), so they are read once on
    the driver and turned into column expressions.
    """
    models: dict[str, dict[str, float]] = {}
    for r in collect_small(weights.select("psp", "feature", "weight"), max_rows, "score_weights"):
        models.setdefault(r["psp"], {})[r["feature"]] = float(r["weight"])
    return models


def feature_column(name: str, inputs: dict[str, F.Column]) -> F.Column:
    """Value of a model feature for a row.

    ``inputs`` maps the plain features (amount, hour, secured_3d,
    is_weekend) and the categorical sources (country, card) to columns.
    ``country_X`` / ``card_X`` are 1 when the value equals X exactly.
    """
    if name == "intercept":
        return F.lit(1.0)
    for cat in ("country", "card"):
        if name.startswith(cat + "_"):
            src = inputs.get(cat)
            if src is None:
                return F.lit(0.0)
            return F.coalesce(src == F.lit(name[len(cat) + 1:]), F.lit(False)).cast("double")
    if name not in inputs:
        raise ValueError(f"unknown model feature {name!r}")
    return inputs[name].cast("double")


def linear_probability(model: dict[str, float], inputs: dict[str, F.Column]) -> F.Column:
    """p = 1 / (1 + exp(-sum weight x feature)); a missing weight counts 0."""
    z = F.lit(0.0)
    for name in sorted(model):
        z = z + F.lit(model[name]) * feature_column(name, inputs)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def attempt_inputs() -> dict[str, F.Column]:
    return {"amount": F.col("amount"), "hour": hour_of("tmsp"),
            "secured_3d": F.coalesce(F.col("secured_3d"), F.lit(0)),
            "is_weekend": is_weekend("tmsp"), "country": F.col("country"), "card": F.col("card")}


def request_inputs() -> dict[str, F.Column]:
    return {"amount": F.col("amount"), "hour": F.coalesce(F.col("hour"), F.lit(0)),
            "secured_3d": F.coalesce(F.col("secured_3d"), F.lit(0)),
            "is_weekend": is_weekend("requested_at"), "country": F.col("country"), "card": None}


def score_array(models: dict[str, dict[str, float]], inputs: dict[str, F.Column]) -> F.Column:
    """array<struct<psp, p>> with one element per provider, ordered by name."""
    return F.array(*[F.struct(F.lit(psp).alias("psp"), linear_probability(models[psp], inputs).alias("p"))
                     for psp in sorted(models)])


def with_priorities(scores: F.Column, fees_rows: list) -> F.Column:
    """Turn (psp, p) elements into routing candidates: providers without a
    fee row or without a score drop out."""
    prio = {r["psp"]: int(r["priority"]) for r in fees_rows}
    mapping = F.create_map(*[x for k, v in sorted(prio.items()) for x in (F.lit(k), F.lit(v))]) if prio \
        else F.create_map().cast("map<string,int>")
    tagged = F.transform(scores, lambda e: F.struct(e["psp"].alias("psp"), e["p"].alias("p"),
                                                    F.try_element_at(mapping, e["psp"]).alias("priority")))
    return F.filter(tagged, lambda e: e["priority"].isNotNull() & e["p"].isNotNull())
