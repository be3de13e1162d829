"""Pareto ranking of plans on (service, revenue), and the compromise plan.

Dominance is found without pairing rows: per scenario, plans are sorted by
service, and a running maximum of revenue over plans with at least as much
service tells whether some plan is at least as good on both counts.
Windows run over the plans of one scenario, which are bounded by the
number of plans in the sweep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = ("scenario", "iteration")


def dominance(totals: DataFrame, ties: str = "keep_one") -> DataFrame:
    """Flag dominated plans; ``totals`` has scenario, iteration, service, revenue.

    A plan is dominated if another is at least as good on both and better on
    one.  Of plans with equal (service, revenue), ``ties='keep_one'`` keeps
    the lowest iteration above 1 (else iteration 1) undominated;
    ``ties='drop'`` marks them all dominated.

    One range window per scenario, ordered by service, finds the best
    (revenue, service) among plans with at least this service: the plan is
    strictly dominated when that revenue is higher, or equal with higher
    service.
    """
    at_least = (Window.partitionBy("scenario").orderBy(F.col("service").desc())
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    best = F.max(F.struct(F.col("revenue").alias("r"), F.col("service").alias("s"))).over(at_least)
    j = totals.withColumn("_best", best)
    strict = ((F.col("_best.r") > F.col("revenue"))
              | ((F.col("_best.r") == F.col("revenue")) & (F.col("_best.s") > F.col("service"))))
    same_point = Window.partitionBy("scenario", "service", "revenue")
    if ties == "drop":
        tied = F.count(F.lit(1)).over(same_point) > 1
    elif ties == "keep_one":
        order = same_point.orderBy((F.col("iteration") == 1).asc(), F.col("iteration").asc())
        tied = F.row_number().over(order) > 1
    else:
        raise ValueError("ties must be 'keep_one' or 'drop'")
    return j.withColumn("dominated", (strict | tied).cast("int")).drop("_best")


def pareto_flag(totals: DataFrame, ties: str = "keep_one") -> DataFrame:
    """Per plan: service, revenue and ``dominated`` (1 dominated, 0 on the front)."""
    flagged = dominance(totals, ties)
    return flagged.select(*RUN, F.col("service").cast("double").alias("service"),
                          F.col("revenue").cast("double").alias("revenue"), "dominated")


def _term(a: str, hi: str, lo: str):
    up = F.abs(F.col(a) - F.col(hi)).cast("double")
    down = F.abs(F.col(a) - F.col(lo)).cast("double")
    return F.when(up + down == 0, F.lit(0.0)).otherwise(up / (up + down))


def rank_iterations(totals: DataFrame, ties: str = "keep_one", front_only: bool = True) -> DataFrame:
    """Pareto class, compromise distance and chosen plan per scenario and iteration.

    For service and revenue, hi is the maximum over all plans and lo the
    minimum over undominated plans; an undominated plan's distance is the
    sum over both of |a - hi| / (|a - hi| + |a - lo|), a dominated plan's is
    1.  The undominated plan with the smallest distance (lowest iteration on
    ties) is chosen: optimal = 1, class 2; other undominated plans are class
    0 and dominated ones class 1.  With ``front_only=False`` dominated plans
    may be chosen too.  Bounds and choice are windows over the scenario's
    plans, so the totals are computed once.
    """
    flagged = dominance(totals, ties)
    front = F.col("dominated") == 0
    scenario = Window.partitionBy("scenario")
    scored = (flagged
              .withColumn("_hi_s", F.max("service").over(scenario))
              .withColumn("_lo_s", F.min(F.when(front, F.col("service"))).over(scenario))
              .withColumn("_hi_r", F.max("revenue").over(scenario))
              .withColumn("_lo_r", F.min(F.when(front, F.col("revenue"))).over(scenario)))
    scored = scored.withColumn(
        "distance", F.when(front, _term("service", "_hi_s", "_lo_s") + _term("revenue", "_hi_r", "_lo_r"))
        .otherwise(F.lit(1.0)))
    eligible = front if front_only else F.lit(True)
    scored = scored.withColumn("_best", F.min(F.when(eligible, F.struct("distance", "iteration"))).over(scenario))
    chosen = F.coalesce(F.col("iteration") == F.col("_best.iteration"), F.lit(False))
    return scored.select(
        *RUN,
        *[F.col(c).cast("double").alias(c) for c in ("s_total", "backlog_total", "service", "revenue")],
        "distance",
        F.when(chosen, F.lit(2)).when(front, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("pareto_class"),
        chosen.cast("int").alias("optimal"))


def representative_iterations(ranked: DataFrame) -> DataFrame:
    """Per scenario the first, last and chosen undominated iterations after iteration 1.

    Every scenario gets all three roles; a role without a plan has a NULL
    iteration.
    """
    later = (F.col("pareto_class") != 1) & (F.col("iteration") > 1)
    roles = ranked.groupBy("scenario").agg(
        F.min(F.when(later, F.col("iteration"))).alias("first"),
        F.max(F.when(later, F.col("iteration"))).alias("last"),
        F.max(F.when(later & (F.col("optimal") == 1), F.col("iteration"))).alias("optimal"))
    return roles.unpivot("scenario", ["first", "last", "optimal"], "role", "iteration").select(
        "scenario", "role", F.col("iteration").cast("int").alias("iteration"))


def epsilon_thresholds(totals: DataFrame, step: float = 0.5, floor: float = 0.85) -> DataFrame:
    """Service thresholds of the sweep: iteration n >= 2 gets L - step * (n - 2).

    L is the service of iteration 1; thresholds continue while they stay
    strictly above ceil(floor * L).  A scenario may get none.  Arithmetic
    is exact in decimals.
    """
    anchor = (totals.where(F.col("iteration") == 1)
              .select("scenario", F.col("service").cast("decimal(28,9)").alias("_L")))
    step_d = F.lit(str(step)).cast("decimal(10,4)")
    floor_d = F.lit(str(floor)).cast("decimal(10,4)")
    anchor = anchor.withColumn("_c", F.ceil(F.col("_L") * floor_d))
    count = F.ceil((F.col("_L") - F.col("_c")) / step_d).cast("bigint")
    ks = F.when(count >= 0, F.sequence(F.lit(0).cast("bigint"), count)).otherwise(
        F.array().cast("array<bigint>"))
    out = anchor.select("scenario", "_L", "_c", F.explode(ks).alias("_k"))
    out = out.withColumn("_t", F.col("_L") - step_d * F.col("_k")).where(F.col("_t") > F.col("_c"))
    return out.select("scenario", (F.col("_k") + 2).cast("int").alias("iteration"),
                      F.col("_t").alias("threshold_exact"))


def epsilon_select(thresholds: DataFrame, candidates: DataFrame, slack: float = 1e-9) -> DataFrame:
    """Per threshold, the candidate with service >= threshold - slack and the best objective.

    Ties go to higher service, then the lowest candidate.  ``candidates`` has
    scenario, iteration, service and objective (exact decimals).  Thresholds
    and candidates are sorted together by service within a scenario; a
    running maximum over candidates at or above each threshold gives its
    choice, so no threshold is paired with every candidate.
    """
    slack_d = F.lit(str(slack)).cast("decimal(20,12)")
    best = F.struct(F.col("objective").alias("objective"), F.col("service").alias("service"),
                    (-F.col("iteration")).alias("neg_iteration"))
    cand = candidates.select("scenario", F.col("service").cast("decimal(38,12)").alias("_key"),
                             F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("iteration"),
                             F.lit(None).cast("decimal(28,9)").alias("threshold_exact"),
                             best.alias("_best"))
    thr = thresholds.select("scenario", (F.col("threshold_exact") - slack_d).cast("decimal(38,12)").alias("_key"),
                            F.lit(1).alias("_kind"), "iteration", "threshold_exact",
                            F.lit(None).cast(cand.schema["_best"].dataType).alias("_best"))
    both = cand.unionByName(thr)
    w = (Window.partitionBy("scenario").orderBy(F.col("_key").desc(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = both.withColumn("_choice", F.max("_best").over(w)).where(
        (F.col("_kind") == 1) & F.col("_choice").isNotNull())
    return chosen.select(
        "scenario", "iteration", F.col("threshold_exact").cast("double").alias("threshold"),
        (-F.col("_choice.neg_iteration")).cast("int").alias("candidate"),
        F.col("_choice.service").cast("double").alias("service"),
        F.col("_choice.objective").cast("double").alias("objective"))


def sweep_winners(candidates: DataFrame, step: float = 0.5, floor: float = 0.85, slack: float = 1e-9) -> DataFrame:
    """The plans that a threshold sweep chooses, each with the iterations that it wins.

    Iteration 1 is the plan with the best service L; iteration n >= 2 is the
    best objective among plans with service >= L - step * (n - 2), while that
    threshold stays above ceil(floor * L).  Ties go to higher service, then the
    lowest candidate.  The winner changes only where another plan comes within
    reach, so a scenario has at most one row per candidate, however many
    thresholds it has.  ``candidates`` has scenario, candidate, service and
    objective (exact decimals).  Returns scenario, candidate, iteration (the
    first one won) and last_iteration.
    """
    service, step_d = F.col("service").cast("decimal(28,9)"), F.lit(str(step)).cast("decimal(10,4)")
    order = Window.partitionBy("scenario").orderBy(F.col("service").desc(), F.col("objective").desc(), "candidate")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.struct("objective", "service", (-F.col("candidate")).alias("neg_candidate"))
    rows = (candidates.withColumn("_L", F.first(service).over(so_far))
            .withColumn("_won", F.max(best).over(so_far)))
    reach = F.greatest(F.lit(0), F.ceil((F.col("_L") - F.lit(str(slack)).cast("decimal(12,10)") - service) / step_d))
    lowest = F.ceil(F.col("_L") * F.lit(str(floor)).cast("decimal(10,4)"))
    rows = (rows.withColumn("_from", reach.cast("bigint"))
            .withColumn("_end", F.ceil((F.col("_L") - lowest) / step_d).cast("bigint"))
            .withColumn("_to", F.least("_end", F.coalesce(F.lead("_from").over(order), F.col("_end"))) - 1)
            .withColumn("_first", F.row_number().over(order) == 1))
    won = rows.where(F.col("_first") | (F.col("_from") <= F.col("_to")))
    return (won.groupBy("scenario", (-F.col("_won.neg_candidate")).cast("int").alias("candidate"))
            .agg(F.min(F.when(F.col("_first"), 1).otherwise(F.col("_from") + 2)).cast("int").alias("iteration"),
                 F.max(F.greatest(F.col("_to") + 2, F.lit(1))).cast("bigint").alias("last_iteration")))
