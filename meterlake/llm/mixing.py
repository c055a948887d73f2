"""Mixing sources to target weights that change in the course of training. Only built-in functions are used.

Training runs from position 0 to 1. A source's schedule lists its weight at evenly spaced positions, with
straight lines between them. The integral of the schedule sets the source's share of all words, and its
running integral says how many of those are due by each position. A source's documents queue epoch after
epoch, shuffled anew for each; inverting the demand at a document's place in the queue gives its position.
Sorting by position then merges the queues into one stream, in which each reading of a document has its offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import coalesce_zero
from meterlake.llm.copies import document_key, unique_column_name
from meterlake.operators.joins import join_lookup, join_null_safe
from meterlake.operators.ranking import with_row_number, with_running_total
from meterlake.sources.scratch import materialize

MAX_EPOCHS = 3
# Mean weights of 5, 2 and 1: the heavy sources grow in weight, the middle ones peak halfway, the light ones fade.
ROTATING_SCHEDULES = ((3.0, 5.0, 7.0), (1.0, 3.0, 1.0), (1.5, 1.0, 0.5))


def plan_rotating_mix(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = ROTATING_SCHEDULES
) -> DataFrame:
    """The `plan_mix` that takes as many words as `docs` has, with `schedules` dealt to its sources in turn."""
    sizes = document_sizes(docs)
    return plan_mix(
        sizes,
        compute_source_targets(sizes, assign_rotating_schedules(sizes, schedules)),
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """A stored table of `key`, `source`, `size` in words and number of `rows`, per distinct document.

    Words are parted by ASCII white space; a null text has none. Rows equal in id, text and source are one
    document that is taken or left as a whole. The null source is a source like any other.
    """
    size = coalesce_zero(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )
    sized = docs.select(
        _source_document_key().alias("key"), "source", size.alias("size")
    )
    return materialize(
        sized.groupBy("key", "source", "size").agg(F.count("*").alias("rows")),
        "document-sizes",
    )


def assign_rotating_schedules(
    sizes: DataFrame, schedules: Sequence[Sequence[float]] = ROTATING_SCHEDULES
) -> DataFrame:
    """Deal `schedules` in turn to the sources, taken by code point with null last: `source`, `schedule`."""
    sources = sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    choices = F.array(
        *(
            F.array(*(F.lit(float(weight)) for weight in schedule))
            for schedule in schedules
        )
    )
    turn = ((F.col("place") - 1) % len(schedules)).cast("int")
    numbered = with_row_number(sources, "place", [], ["unnamed", "source"])
    return numbered.select("source", choices[turn].alias("schedule"))


def compute_source_targets(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Per source: `schedule`, its running `integral` and whole `weight`, `source_size`, and `target` in words.

    The sources share `budget` times all words by weight. None gives more than `max_epochs` times its size;
    the excess is shared anew among the others. A source without a schedule, or with a weight of 0, gives nothing.
    """
    totals = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    sources = materialize(
        join_null_safe(
            totals, schedules.select("source", "schedule"), ["source"], "left"
        )
        .withColumn("schedule", _normalise_schedule(F.col("schedule")))
        .withColumn("integral", _cumulative_integral(F.col("schedule")))
        .withColumn("weight", F.element_at("integral", -1)),
        "sources",
    )
    weight = F.col("weight")
    ceiling = F.col("source_size") * max_epochs
    words, weights = sources.agg(
        coalesce_zero(F.sum("source_size")), coalesce_zero(F.sum(weight))
    ).first()

    # Sources fill up in the order of ceiling per weight. Supposing that all before some source are full gives a
    # number of words per weight for the rest; a wrong guess gives too few, so the largest number is the right one.
    queue = sources.where(weight > 0).select(
        "source", "weight", "source_size", (ceiling / weight).alias("full_at")
    )
    queue = with_running_total(queue, "ceilings", ceiling, [], ["full_at", "source"])
    queue = with_running_total(queue, "weights", weight, [], ["full_at", "source"])
    words_left = budget * words - (F.col("ceilings") - ceiling)
    weight_left = F.greatest(weights - F.col("weights"), F.lit(0)) + weight
    (level,) = queue.agg(coalesce_zero(F.max(words_left / weight_left))).first()
    return sources.withColumn("target", F.least(ceiling.cast("double"), weight * level))


def plan_mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """`sizes` with `source_size`, `target`, and two lists that have an entry for each time a document is taken.

    `positions` say when the schedule calls for it, and `starts` how many words of the merged stream come before it.
    A document is taken whole if its middle lies within the target, so a source misses its target by at most half
    a document, and the numbers of times that its documents are taken differ by at most one. Documents without
    words are never taken. The plan depends on the rows alone, not on their order or partitioning.
    """
    documents = join_lookup(
        sizes,
        targets.select("source", "source_size", "target"),
        ["source"],
        spread_by=["key"],
    )
    readings = _schedule_samples(_build_epoch_queues(documents), targets)
    stream = with_running_total(
        readings, "end", F.col("words"), [], ["position", "key"]
    )
    place = F.struct("position", (F.col("end") - F.col("words")).alias("start"))
    places = stream.groupBy("key").agg(
        F.sort_array(F.collect_list(place)).alias("places")
    )
    plan = documents.join(places, "key", "left").select(
        *documents.columns,
        F.coalesce("places.position", F.array()).alias("positions"),
        F.coalesce("places.start", F.array()).alias("starts"),
    )
    return materialize(plan, "mix")


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, position: str | None = None
) -> DataFrame:
    """The rows of `docs`, each as often as `plan` takes it, range-sorted by position and then by key.

    All columns are kept. The position is added only if `position` gives it a name.
    """
    key, positions, at = (
        unique_column_name(docs, name) for name in ("key", "positions", "position")
    )
    taken = plan.where(F.size("positions") > 0).select(
        F.col("key").alias(key), F.col("positions").alias(positions)
    )
    mixed = (
        docs.withColumn(key, _source_document_key())
        .join(taken, key)
        .withColumn(at, F.explode(positions))
        .drop(positions)
    )
    ordered = mixed.orderBy(at, key).drop(key)
    return (
        ordered.drop(at)
        if position is None
        else ordered.withColumn(position, F.col(at)).drop(*{at} - {position})
    )


def _source_document_key() -> Column:
    return document_key().withField("source", F.col("source"))


def _build_epoch_queues(documents: DataFrame) -> DataFrame:
    """A row per document and `epoch` that its source begins, with its `words` and those of the epoch `through` it."""
    epochs = F.sequence(
        F.lit(0).cast("long"), F.ceil(F.try_divide("target", "source_size")) - 1
    )
    drawn = (
        documents.where((F.col("size") > 0) & (F.col("target") > 0))
        .select(
            "key",
            "source",
            (F.col("size") * F.col("rows")).alias("words"),
            F.explode(epochs).alias("epoch"),
        )
        .withColumn(
            "lot",
            F.when(F.col("epoch") == 0, F.xxhash64("key")).otherwise(
                F.xxhash64("key", "epoch")
            ),
        )
    )
    return with_running_total(
        drawn, "through", F.col("words"), ["source", "epoch"], ["lot", "key"]
    )


def _schedule_samples(queues: DataFrame, targets: DataFrame) -> DataFrame:
    """The queued readings within their source's target: `key`, `words` and the `position` at which each is due."""
    middle = (
        F.col("epoch") * F.col("source_size") + F.col("through") - F.col("words") / 2
    )
    position = _invert_integral(
        F.col("schedule"), F.col("integral"), middle / F.col("target") * F.col("weight")
    )
    due = join_lookup(queues, targets, ["source"], spread_by=["lot"]).where(
        middle < F.col("target")
    )
    return materialize(
        due.select("key", "words", position.alias("position")), "readings"
    )


def _normalise_schedule(schedule: Column) -> Column:
    """A schedule of at least two weights: a single weight is constant, and none is 0."""
    constant = F.array_repeat(coalesce_zero(F.get(schedule, 0)), 2)
    invalid = F.exists(
        schedule, lambda weight: weight.isNull() | ~weight.between(0, 1e300)
    )
    return (
        F.when(
            invalid,
            F.raise_error("the weights of a schedule must be finite and not negative"),
        )
        .when(F.size(schedule) > 1, schedule)
        .otherwise(constant)
        .cast("array<double>")
    )


def _cumulative_integral(schedule: Column) -> Column:
    """The area under the schedule up to each of its points."""
    steps = F.size(schedule) - 1
    return F.aggregate(
        F.sequence(F.lit(1), steps),
        F.array(F.lit(0.0)).cast("array<double>"),
        lambda areas, end: F.array_append(
            areas, areas[end - 1] + (schedule[end - 1] + schedule[end]) / 2 / steps
        ),
    )


def _invert_integral(schedule: Column, integral: Column, area: Column) -> Column:
    """The position by which the area under the schedule reaches `area`, which is above 0."""
    steps = F.size(schedule) - 1
    step = (
        F.least(F.size(F.filter(integral, lambda reached: reached < area)), steps) - 1
    )
    first = schedule[step]
    rise = schedule[step + 1] - schedule[step]
    rest = (area - integral[step]) * steps
    # The root of first * x + rise * x * x / 2 = rest, in the form that also holds where the line is flat.
    within = F.try_divide(
        2 * rest,
        first + F.sqrt(F.greatest(first * first + 2 * rise * rest, F.lit(0.0))),
    )
    return (step + F.least(within, F.lit(1.0))) / steps
