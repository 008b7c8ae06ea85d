"""Online learning for a logistic model, with one gradient descent step per day of labelled payments."""

import warnings
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    exp,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    struct,
)

from riskloom.functions.clock import elapsed_days
from riskloom.functions.stats import sigmoid
from riskloom.ml.linear import LinearModel, Term
from riskloom.schema import LABEL
from riskloom.sources.files import Folder
from riskloom.sources.tables import quoted, write_by_date
from riskloom.workspace import scratch_folder

LEARNING_RATE = 0.1

_UPDATE_SCHEMA = (
    "day_index bigint, n_rows bigint, log_loss double, "
    "model struct<intercept: double, terms: array<struct<feature: string, weight: double>>>"
)


@dataclass(frozen=True)
class GradientUpdate:
    """The updated model, the batch size, and the batch's mean log loss before the update."""

    model: LinearModel
    n_rows: int
    log_loss: float


def gradient_step(
    model: LinearModel, labelled_df: DataFrame, learning_rate: float = LEARNING_RATE
) -> GradientUpdate:
    """Take one gradient descent step on the mean log loss over `labelled_df`. Feature scaling is unchanged."""
    log_odds = col("log_odds")
    # Numerically stable log loss: it stays finite even when the probability rounds to 0 or 1.
    loss = (
        greatest(log_odds, lit(0.0))
        - col(LABEL) * log_odds
        + log1p(exp(-F.abs(log_odds)))
    )
    gradient_exprs = [expr(f"sum(error * {quoted(name)})") for name in model.features]
    n_rows, total_loss, total_error, *gradients = (
        labelled_df.withColumn("log_odds", model.log_odds())
        .withColumn("error", sigmoid(log_odds) - col(LABEL))
        .agg(count("*"), F.sum(loss), F.sum("error"), *gradient_exprs)
        .first()
    )
    step_size = learning_rate / n_rows
    terms = tuple(
        replace(term, weight=term.weight - step_size * gradient / term.std)
        for term, gradient in zip(model.terms, gradients, strict=True)
    )
    updated_model = replace(
        model, intercept=model.intercept - step_size * total_error, terms=terms
    )
    return GradientUpdate(updated_model, n_rows, total_loss / n_rows)


def update_daily(
    model: LinearModel,
    labelled_df: DataFrame,
    progress_dir: str,
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Apply one gradient step per day of `labelled_df`, in order, and return the weights after each day.

    Each day's result is saved in `progress_dir`. Later calls resume from the last saved day and its weights, so no
    day is applied twice; `model` supplies the initial weights only if nothing has been saved. Warns about
    late-arriving labels for days that were already applied.
    """
    spark = labelled_df.sparkSession
    progress = Folder(spark, progress_dir).create()
    pending_df = labelled_df.select(
        elapsed_days("time_s").alias("day_index"), LABEL, *model.features
    )
    if progress_files := progress.names():
        latest = progress.read_json(progress_files[-1])
        model = LinearModel(
            **{
                **latest["model"],
                "terms": tuple(Term(**term) for term in latest["model"]["terms"]),
            }
        )
        applied_df = spark.read.json(
            progress.path, schema=_UPDATE_SCHEMA, multiLine=True
        )
        late_days_df = (
            pending_df.groupBy("day_index")
            .count()
            .join(applied_df, "day_index")
            .filter("count > n_rows")
        )
        if late_count := late_days_df.agg(F.sum(col("count") - col("n_rows"))).first()[
            0
        ]:
            warnings.warn(
                f"{late_count} labelled payments belong to days that were already applied.",
                stacklevel=2,
            )
        pending_df = pending_df.filter(col("day_index") > latest["day_index"])

    # Partition by day to avoid rescanning the full input for each day.
    with scratch_folder(spark, "days") as staging:
        write_by_date(pending_df, staging.path, "day_index")
        for day in sorted(map(int, staging.partition_values("day_index"))):
            day_df = spark.read.schema(pending_df.drop("day_index").schema).parquet(
                f"{staging.path}/day_index={day}"
            )
            update = gradient_step(model, day_df, learning_rate)
            progress.write_json(
                f"day-{day:019d}.json", {"day_index": day, **asdict(update)}
            )
            model = update.model

    intercept = struct(
        lit("intercept").alias("feature"), col("model.intercept").alias("weight")
    )
    updates_df = spark.read.json(progress.path, schema=_UPDATE_SCHEMA, multiLine=True)
    return updates_df.select(
        "day_index",
        inline(array_prepend("model.terms", intercept)),
        "n_rows",
        "log_loss",
    )
