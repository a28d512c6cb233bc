"""Driver scoring: rankings, scorecards, criterion profiles, histories and system totals.

Every per-driver figure comes from one grouped aggregate of ``evaluations`` on
``driver_id``. Spark computes it in two phases (partial per map task, final after the
shuffle), so a driver holding a tenth of all evaluations still costs one row per map task
in the shuffle. Joins to ``drivers`` and ``vehicles`` happen after the aggregate, on
one row per driver.

A driver's mean is always ``sum(points) / (7 * count)``: integers are summed and divided
once, so the mean that is ranked, starred and printed is the same number everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import evaluation_count_text, fixed_decimals, medal, month_start, points, score_out_of_five, stars, vehicle_caption, zoneless_text
from fleetlens.plans.numbering import number_rows
from fleetlens.schemas import CRITERIA, CRITERION_LONG_LABELS, CRITERION_SHORT_LABELS


def mean_of_points(points_sum: Column | str, count: Column | str, n_criteria: int = len(CRITERIA)) -> Column:
    """``points_sum / (n_criteria * count)`` as a double; NULL when count is 0."""
    ps = F.col(points_sum) if isinstance(points_sum, str) else points_sum
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(ps.cast("double"), (n * F.lit(n_criteria)).cast("double"))


def driver_totals(evaluations: DataFrame, criteria: tuple[str, ...] = CRITERIA, per_criterion: bool = False) -> DataFrame:
    """Per non-null ``driver_id``: evaluation_count, points_sum, last_evaluated_at and,
    optionally, the sum of each criterion. Orphan driver ids are kept."""
    aggs = [
        F.count(F.lit(1)).alias("evaluation_count"),
        F.sum(points(criteria)).cast("long").alias("points_sum"),
        F.max("evaluated_at").alias("last_evaluated_at"),
    ]
    if per_criterion:
        aggs += [F.avg(c).alias(f"mean_{c}") for c in criteria]
    return evaluations.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(*aggs)


def stored_driver_totals(drivers: DataFrame, evaluations: DataFrame, per_criterion: bool = False) -> DataFrame:
    """``driver_totals`` restricted to stored drivers (one row each, evaluated only)."""
    totals = driver_totals(evaluations, per_criterion=per_criterion)
    return totals.join(drivers.select("driver_id"), "driver_id", "left_semi")


def driver_standings(drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Every stored driver with the plate of its vehicle (NULL for no or an unknown vehicle),
    its evaluation count (0 for none) and its mean score."""
    totals = driver_totals(evaluations).select("driver_id", "evaluation_count", "points_sum")
    count = F.coalesce("evaluation_count", F.lit(0)).cast("long")
    return (
        drivers.join(vehicles.select("vehicle_id", "plate"), "vehicle_id", "left")
        .join(totals, "driver_id", "left")
        .select(
            "driver_id", "name", "vehicle_id", "plate", "registered_on",
            count.alias("evaluation_count"), mean_of_points("points_sum", "evaluation_count").alias("mean_score"),
        )
    )


def evaluation_cube(evaluations: DataFrame, drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Figures for every selection of month, city, vehicle type and ownership; ``level`` names the
    selected fields. City, type and ownership are those of the driver's current vehicle.

    Evaluations are summed up per driver and month first, then per month, city, type and
    ownership, so the 16 selections multiply only those sums. A driver has one vehicle and so
    counts once in each month, and in its first month where a selection leaves months out. Only an
    id that finds several vehicles keeps its own rows, to be counted once in any selection."""
    fields = ["month", "city", "vehicle_type", "ownership"]
    by_driver = Window.partitionBy("driver_id")
    sums = (
        evaluations.groupBy("driver_id", month_start("evaluated_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(points()).cast("long").alias("points"))
        .withColumn("first", F.row_number().over(by_driver.orderBy("month")) == 1)
    )
    places = (
        drivers.select("driver_id", "vehicle_id")
        .join(vehicles.select("vehicle_id", *fields[1:]), "vehicle_id", "left")
        .select("driver_id", *fields[1:], (F.count(F.lit(1)).over(by_driver) > 1).alias("several"))
    )
    several = F.coalesce("several", F.lit(False))
    once = F.when(~several, F.col("driver_id"))
    cells = (
        sums.join(places, "driver_id", "left")
        .groupBy(*fields, F.when(several, F.col("driver_id")).alias("repeated_id"))
        .agg(
            F.sum("n").alias("n"),
            F.sum("points").alias("points"),
            F.count(once).alias("drivers"),
            F.count(F.when(F.col("first"), once)).alias("first_drivers"),
        )
    )
    level = F.concat_ws(",", *[F.when(F.grouping(f) == 0, F.lit(f)) for f in fields])
    counted_once = F.when(F.grouping("month") == 0, F.sum("drivers")).otherwise(F.sum("first_drivers"))
    cube = cells.cube(*fields).agg(
        level.alias("level"),
        F.sum("n").alias("evaluation_count"),
        (counted_once + F.count_distinct("repeated_id")).alias("driver_count"),
        F.sum("points").alias("_points"),
    )
    return cube.filter(F.col("evaluation_count") > 0).select(
        "level", *fields, "evaluation_count", "driver_count", mean_of_points("_points", "evaluation_count").alias("mean_score")
    )


def _ranked(totals: DataFrame) -> DataFrame:
    with_mean = totals.withColumn("mean_score", mean_of_points("points_sum", "evaluation_count"))
    return number_rows(with_mean, [F.desc("mean_score"), F.asc("driver_id")], name="position", stage_input=True)


def driver_ranking(drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Every evaluated stored driver, ranked 1..n by mean score, then driver id.

    Orphan evaluations and unevaluated drivers give no row. The vehicle is the driver's
    current one; plate and model are NULL when it is missing or unknown.
    """
    totals = driver_totals(evaluations).join(
        drivers.select("driver_id", "name", "vehicle_id"), "driver_id", "inner"
    )
    with_vehicle = totals.join(vehicles.select("vehicle_id", "plate", "model"), "vehicle_id", "left")
    ranked = _ranked(with_vehicle)
    return ranked.select(
        "position",
        medal("position").alias("medal"),
        "driver_id",
        "name",
        "plate",
        "model",
        vehicle_caption().alias("vehicle_caption"),
        "mean_score",
        fixed_decimals("mean_score", 2).alias("mean_text"),
        stars("mean_score").alias("stars"),
        "evaluation_count",
    )


def top_drivers(drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked drivers for the podium view.

    The top ``k`` is taken before numbering (``TakeOrderedAndProject`` keeps ``k`` rows per
    task), so no full ranking is materialised.
    """
    totals = driver_totals(evaluations).join(drivers.select("driver_id", "name"), "driver_id", "inner")
    with_mean = totals.withColumn("mean_score", mean_of_points("points_sum", "evaluation_count"))
    top = with_mean.orderBy(F.desc("mean_score"), F.asc("driver_id")).limit(k)
    w = Window.orderBy(F.desc("mean_score"), F.asc("driver_id"))
    # At most k rows reach this window.
    return top.select(F.row_number().over(w).cast("long").alias("position"), "driver_id", "name", "mean_score")


def driver_scorecards(drivers: DataFrame, evaluations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per evaluated stored driver: seven criterion means, overall mean, stars, count and
    latest evaluation time. ``ids`` (a ``driver_id`` column) limits the drivers."""
    evals = evaluations if ids is None else evaluations.join(ids.select("driver_id"), "driver_id", "left_semi")
    cards = stored_driver_totals(drivers, evals, per_criterion=True)
    mean = mean_of_points("points_sum", "evaluation_count")
    return cards.select(
        "driver_id",
        *[f"mean_{c}" for c in CRITERIA],
        mean.alias("mean_score"),
        stars(mean).alias("stars"),
        "evaluation_count",
        "last_evaluated_at",
        F.date_format("last_evaluated_at", "dd/MM/yyyy").alias("last_evaluated_text"),
    )


def criterion_profile(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Seven labelled criterion means per evaluated driver, in fixed order (radar charts)."""
    cards = stored_driver_totals(drivers, evaluations, per_criterion=True)
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(c).alias("criterion"),
            F.lit(CRITERION_SHORT_LABELS[i]).alias("short_label"),
            F.lit(CRITERION_LONG_LABELS[i]).alias("long_label"),
            F.col(f"mean_{c}").alias("mean_score"),
        )
        for i, c in enumerate(CRITERIA)
    ]
    long = cards.select("driver_id", F.inline(F.array(*entries)))
    return long.select(
        "driver_id",
        "ordinal",
        "criterion",
        "short_label",
        "long_label",
        "mean_score",
        fixed_decimals("mean_score", 2).alias("mean_text"),
        stars("mean_score").alias("stars"),
    )


def _newest(evaluations: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest evaluations of every non-null driver id, with ``recency`` 1..n.

    Spark plans a ``WindowGroupLimit`` below the shuffle, so each map task forwards at most
    ``n`` rows per driver and a hot driver does not flood one task.
    """
    w = Window.partitionBy("driver_id").orderBy(F.desc("evaluated_at"), F.desc("evaluation_id"))
    return (
        evaluations.filter(F.col("driver_id").isNotNull())
        .withColumn("recency", F.row_number().over(w).cast("long"))
        .filter(F.col("recency") <= n)
    )


def recent_evaluation_texts(evaluations: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest evaluations of each driver as lines of text: every criterion as
    ``label: score/5``, then the comment if there is one."""
    # This view spells one label out.
    labels = dict(zip(CRITERIA, CRITERION_LONG_LABELS)) | {"maintenance_knowledge": "Conhecimento de Manutenção"}
    scores = [F.concat(F.lit(f"{label}: "), score_out_of_five(c)) for c, label in labels.items()]
    comment = F.concat(F.lit("Comentário: "), F.nullif(F.col("comment"), F.lit("")))
    lines = F.array_compact(F.array(*scores, comment))
    return _newest(evaluations, n).select("driver_id", "recency", "evaluation_id", lines.alias("lines"))


def recent_evaluations(evaluations: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest evaluations of each driver with their display captions.

    The scores are added up first, so that the rows sorted for the newest ones are short.
    """
    keys = ["driver_id", "evaluation_id", "evaluated_at"]
    newest = _newest(evaluations.select(*keys, "comment", "evaluator", points().alias("points")), n)
    mean = F.col("points").cast("double") / F.lit(float(len(CRITERIA)))
    mean_text = fixed_decimals(mean, 1)
    evaluated_text = zoneless_text("evaluated_at")
    return newest.select(
        "driver_id",
        "recency",
        "evaluation_id",
        mean.alias("mean_score"),
        mean_text.alias("mean_text"),
        F.nullif(F.col("comment"), F.lit("")).alias("comment_text"),
        "evaluator",
        evaluated_text.alias("evaluated_text"),
        F.concat(
            F.lit("⭐ "),
            mean_text,
            F.lit(" - "),
            evaluated_text,
            F.lit(" - por "),
            F.coalesce(F.col("evaluator"), F.lit("None")),
        ).alias("caption"),
    )


def driver_dashboard(drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame, n_recent: int = 5) -> DataFrame:
    """One row per evaluated stored driver with headline figures, the seven criterion
    means and the ids of the newest evaluations."""
    cards = driver_totals(evaluations, per_criterion=True).join(
        drivers.select("driver_id", "name", "vehicle_id"), "driver_id", "inner"
    )
    cards = cards.join(vehicles.select("vehicle_id", "plate", "model"), "vehicle_id", "left")
    recent = (
        _newest(evaluations.select("driver_id", "evaluation_id", "evaluated_at"), n_recent)
        .groupBy("driver_id")
        .agg(F.sort_array(F.collect_list(F.struct("recency", "evaluation_id"))).alias("_recent"))
    )
    mean = mean_of_points("points_sum", "evaluation_count")
    label = F.concat(
        F.col("name"),
        F.lit(" - "),
        F.coalesce(F.col("plate"), F.lit("None")),
        F.lit(" "),
        F.coalesce(F.col("model"), F.lit("None")),
    )
    return cards.join(recent, "driver_id", "left").select(
        "driver_id",
        label.alias("label"),
        mean.alias("mean_score"),
        fixed_decimals(mean, 2).alias("mean_text"),
        stars(mean).alias("stars"),
        "evaluation_count",
        F.date_format("last_evaluated_at", "dd/MM/yyyy").alias("last_evaluated_text"),
        F.array(*[F.col(f"mean_{c}") for c in CRITERIA]).alias("criterion_means"),
        F.transform("_recent", lambda r: r["evaluation_id"]).alias("recent_ids"),
    )


def evaluation_history(evaluations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every evaluation of a non-null driver id with its points and mean, numbered per
    driver from the newest (``history_rank``)."""
    evals = evaluations.filter(F.col("driver_id").isNotNull())
    if ids is not None:
        evals = evals.join(ids.select("driver_id"), "driver_id", "left_semi")
    with_points = evals.withColumn("points", points()).withColumn(
        "mean_score", F.col("points").cast("double") / F.lit(float(len(CRITERIA)))
    )
    numbered = number_rows(
        with_points,
        [F.desc("evaluated_at"), F.desc("evaluation_id")],
        partition_by=["driver_id"],
        name="history_rank",
    )
    return numbered.select(
        "evaluation_id",
        "driver_id",
        *CRITERIA,
        "comment",
        "evaluator",
        "evaluated_at",
        "points",
        "mean_score",
        "history_rank",
    )


def system_overview(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Exactly one row: number of drivers, of evaluations and the overall mean score.

    Both tables feed one aggregate through a union, so each is scanned once and no join is
    needed to put the totals side by side.
    """
    d = drivers.select(F.lit(1).alias("_d"), F.lit(0).alias("_e"), F.lit(0).cast("long").alias("_p"))
    e = evaluations.select(F.lit(0).alias("_d"), F.lit(1).alias("_e"), points().cast("long").alias("_p"))
    totals = d.unionByName(e).agg(
        F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("driver_count"),
        F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("evaluation_count"),
        F.sum("_p").alias("_points"),
    )
    mean = F.coalesce(mean_of_points("_points", "evaluation_count"), F.lit(0.0))
    return totals.select(
        "driver_count",
        "evaluation_count",
        mean.alias("mean_score"),
        fixed_decimals(mean, 2).alias("mean_text"),
    )


def criterion_system_means(evaluations: DataFrame) -> DataFrame:
    """Mean of each criterion over all evaluations, orphans included; seven rows."""
    agg = evaluations.agg(
        F.count(F.lit(1)).alias("evaluation_count"), *[F.avg(c).alias(c) for c in CRITERIA]
    )
    entries = [
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("criterion"), F.col(c).alias("mean_score"))
        for i, c in enumerate(CRITERIA)
    ]
    return agg.select(F.inline(F.array(*entries)), "evaluation_count")


def score_distribution(evaluations: DataFrame) -> DataFrame:
    """Histogram of stored score values per criterion, out-of-range values included.

    Each evaluation is unpivoted into seven ``(criterion, score)`` pairs that are counted
    with a partial aggregate. The grand total comes from the same aggregate, summed over
    one criterion's rows in a window over at most a few dozen rows per criterion.
    """
    long = evaluations.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("criterion"), F.col(c).alias("score")) for c in CRITERIA]))
    )
    counts = long.groupBy("criterion", "score").agg(F.count(F.lit(1)).alias("evaluation_count"))
    total = F.sum("evaluation_count").over(Window.partitionBy("criterion"))
    return counts.select(
        "criterion",
        "score",
        "evaluation_count",
        (F.col("evaluation_count").cast("double") / total.cast("double")).alias("share"),
    )


def all_fives_share(evaluations: DataFrame) -> DataFrame:
    """Per exact evaluator text, how often all seven scores were left at five."""
    all_fives = F.lit(True)
    for c in CRITERIA:
        all_fives = all_fives & (F.col(c) == 5)
    grouped = evaluations.groupBy("evaluator").agg(
        F.count(F.lit(1)).alias("evaluation_count"), F.count_if(all_fives).alias("all_fives_count")
    )
    return grouped.select(
        "evaluator",
        "evaluation_count",
        "all_fives_count",
        (F.col("all_fives_count").cast("double") / F.col("evaluation_count").cast("double")).alias("all_fives_share"),
    )


def weakest_criterion(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Per evaluated stored driver, the criterion with the lowest mean; the earlier
    criterion wins a tie."""
    cards = stored_driver_totals(drivers, evaluations, per_criterion=True)
    entries = F.array(
        *[F.struct(F.col(f"mean_{c}").alias("m"), F.lit(i).alias("o"), F.lit(c).alias("c")) for i, c in enumerate(CRITERIA)]
    )
    low = F.array_min(entries)
    return cards.select("driver_id", low["c"].alias("criterion"), low["m"].alias("mean_score"))


def criterion_leaders(drivers: DataFrame, evaluations: DataFrame, min_count: int = 5) -> DataFrame:
    """The best eligible driver on each criterion (highest mean, then more evaluations,
    then smaller id) among stored drivers with at least ``min_count`` evaluations.

    Per criterion, ``max`` of a struct ordered by those keys picks the leader in a grouped
    aggregate. There are only seven groups, but each input row becomes a map-side partial
    maximum, so no task holds more than one row per criterion.
    """
    cards = stored_driver_totals(drivers, evaluations, per_criterion=True).filter(
        F.col("evaluation_count") >= min_count
    )
    long = cards.select(
        "driver_id",
        "evaluation_count",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("criterion"), F.col(f"mean_{c}").alias("mean_score"))
                    for i, c in enumerate(CRITERIA)
                ]
            )
        ),
    )
    best = long.groupBy("ordinal", "criterion").agg(
        F.max(F.struct("mean_score", "evaluation_count", (-F.col("driver_id")).alias("neg_id"))).alias("b")
    )
    return best.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        "criterion",
        (-F.col("b.neg_id")).alias("driver_id"),
        F.col("b.mean_score").alias("mean_score"),
        F.col("b.evaluation_count").alias("evaluation_count"),
    )


def criterion_correlation(evaluations: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of criteria over all evaluations (21 rows).

    One aggregate collects exact integer sums (n, sum a, sum a*a, sum a*b), which merge
    across tasks without rounding. They are unpivoted to one row per pair, where a single
    small expression forms the coefficient. A pair with a constant column, or fewer than
    two evaluations, gives NULL.
    """
    pairs = [(a, b) for i, a in enumerate(CRITERIA) for b in CRITERIA[i + 1 :]]
    sums = ["count(1) AS n"]
    sums += [f"sum(CAST(`{c}` AS BIGINT)) AS s_{c}" for c in CRITERIA]
    sums += [f"sum(CAST(`{c}` AS BIGINT) * `{c}`) AS q_{c}" for c in CRITERIA]
    sums += [f"sum(CAST(`{a}` AS BIGINT) * `{b}`) AS p_{a}__{b}" for a, b in pairs]
    entries = ", ".join(
        f"named_struct('criterion_a', '{a}', 'criterion_b', '{b}', 'sa', s_{a}, 'sb', s_{b}, "
        f"'qa', q_{a}, 'qb', q_{b}, 'pab', p_{a}__{b})"
        for a, b in pairs
    )
    long = evaluations.selectExpr(*sums).selectExpr("n", f"inline(array({entries}))")
    return correlation_of_sums(long)


def correlation_of_sums(sums: DataFrame) -> DataFrame:
    """``correlation`` of each pair from its count ``n``, sums ``sa, sb``, sums of squares ``qa,
    qb`` and of products ``pab``."""
    wide = [f"CAST({c} AS DECIMAL(19, 0)) AS {c}" for c in ("n", "sa", "sb", "qa", "qb", "pab")]
    long = sums.selectExpr("criterion_a", "criterion_b", *wide)
    return long.selectExpr(
        "criterion_a",
        "criterion_b",
        # n * q passes 64 bits below a billion evaluations.
        "CASE WHEN n >= 2 AND n * qa - sa * sa > 0 AND n * qb - sb * sb > 0 "
        "THEN CAST(n * pab - sa * sb AS DOUBLE) "
        "/ sqrt(CAST(n * qa - sa * sa AS DOUBLE) * CAST(n * qb - sb * sb AS DOUBLE)) END AS correlation",
    )


def driver_consistency(drivers: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Spread of each stored driver's per-evaluation means (drivers with two or more)."""
    per_eval = evaluations.filter(F.col("driver_id").isNotNull()).select(
        "driver_id", (points().cast("double") / F.lit(float(len(CRITERIA)))).alias("m")
    )
    stats = per_eval.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("evaluation_count"),
        F.avg("m").alias("mean_score"),
        F.stddev_samp("m").alias("stddev_score"),
    )
    return stats.filter(F.col("evaluation_count") >= 2).join(drivers.select("driver_id"), "driver_id", "left_semi")


def evaluator_activity(evaluations: DataFrame) -> DataFrame:
    """Per exact evaluator text (NULL is one group): evaluations given, drivers covered,
    mean score given and first and last evaluation time."""
    grouped = evaluations.groupBy("evaluator").agg(
        F.count(F.lit(1)).alias("evaluation_count"),
        F.count_distinct("driver_id").alias("driver_count"),
        F.sum(points()).cast("long").alias("_points"),
        F.min("evaluated_at").alias("first_at"),
        F.max("evaluated_at").alias("last_at"),
    )
    return grouped.select(
        "evaluator",
        "evaluation_count",
        "driver_count",
        mean_of_points("_points", "evaluation_count").alias("mean_score"),
        "first_at",
        "last_at",
    )


def evaluator_bias(evaluations: DataFrame, min_count: int = 20) -> DataFrame:
    """How far each active evaluator's mean lies above (or below) the system mean.

    The system mean is one scalar, computed by its own global aggregate and applied as
    a literal. No join or window has to bring it to the groups.
    """
    system = evaluations.agg(
        F.sum(points()).cast("long").alias("p"), F.count(F.lit(1)).alias("n")
    ).first()
    system_mean = None if not system["n"] else system["p"] / (len(CRITERIA) * system["n"])
    grouped = evaluations.groupBy("evaluator").agg(
        F.count(F.lit(1)).alias("evaluation_count"), F.sum(points()).cast("long").alias("_points")
    )
    mean = mean_of_points("_points", "evaluation_count")
    return grouped.filter(F.col("evaluation_count") >= min_count).select(
        "evaluator",
        "evaluation_count",
        mean.alias("mean_score"),
        (mean - F.lit(system_mean).cast("double")).alias("bias"),
    )


def ranking_cards(drivers: DataFrame, vehicles: DataFrame, evaluations: DataFrame) -> DataFrame:
    """The ranking as display cards: medal, name, vehicle, evaluation count text, the mean
    with two decimals and its stars, in ranking order (``position``)."""
    ranked = driver_ranking(drivers, vehicles, evaluations)
    return ranked.select(
        "position",
        "medal",
        "driver_id",
        "name",
        "vehicle_caption",
        evaluation_count_text("evaluation_count").alias("count_text"),
        "mean_text",
        "stars",
    )


def evaluator_driver_pairs(evaluations: DataFrame) -> DataFrame:
    """Per (exact evaluator text, non-null driver id): evaluations given and their mean.
    Shows evaluators who keep rating the same drivers, and how."""
    grouped = (
        evaluations.filter(F.col("driver_id").isNotNull())
        .groupBy("evaluator", "driver_id")
        .agg(F.count(F.lit(1)).alias("evaluation_count"), F.sum(points()).cast("long").alias("_p"))
    )
    return grouped.select(
        "evaluator", "driver_id", "evaluation_count", mean_of_points("_p", "evaluation_count").alias("mean_score")
    )
