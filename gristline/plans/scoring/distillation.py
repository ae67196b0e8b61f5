"""Knowledge distillation of a small loan grade model from a teacher model's logged logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count

from gristline.functions.arrays import argmax, is_finite_vector, kl_divergence, softmax
from gristline.functions.randomness import DEFAULT_SEED
from gristline.operators.cleaning import tagged_union
from gristline.operators.metrics import accuracy
from gristline.operators.models import learners
from gristline.operators.models.model import Model, Preprocessor
from gristline.operators.models.training import training_set
from gristline.operators.splits import in_split
from gristline.plans import job
from gristline.plans.loans.applications import GRADES, KEY, NUMBERS, load_loans
from gristline.plans.loans.classifiers import scaling_recipe, split_grades
from gristline.plans.scoring.requests import load_requests, deduplicate_requests
from gristline.session import parallel_map
from gristline.sources.storage import (
    materialize,
    resolve_output_folder,
    store,
    write_report,
)

TEMPERATURE = 5.0


def _mean_soft_targets(requests: DataFrame, temperature: float) -> DataFrame:
    """Average soft targets per loan, so loans have equal weight regardless of request count."""
    logits = col("teacher_logits")
    valid_requests = deduplicate_requests(
        requests.filter(is_finite_vector(logits, len(GRADES))), KEY, "teacher_logits"
    )
    means = [avg(col("softened")[i]) for i in range(len(GRADES))]
    request_targets = valid_requests.withColumn(
        "softened", softmax(logits, temperature)
    )
    return request_targets.groupBy(KEY).agg(array(*means).alias("soft_targets"))


@job
def soft_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    temperature: float = TEMPERATURE,
) -> DataFrame:
    """Convert teacher logits to soft targets and compute the teacher-student KL divergence."""
    output = resolve_output_folder(spark, output_dir)
    teacher = col("teacher_logits")
    student = col("student_logits")
    is_valid = is_finite_vector(teacher, len(GRADES)) & is_finite_vector(
        student, len(GRADES)
    )
    requests = load_requests(spark, data_dir).filter(is_valid)
    request_targets = deduplicate_requests(
        requests, "teacher_logits", "student_logits"
    ).withColumn("soft_targets", softmax(teacher, temperature))
    divergence = kl_divergence(col("soft_targets"), softmax(student, temperature))
    targets = request_targets.select(
        "request_id", "soft_targets", divergence.alias("divergence")
    )
    targets = store(targets, f"{output}/soft_targets")
    summary = targets.agg(avg("divergence").alias("mean_divergence"))
    write_report(summary, f"{output}/metrics.json")
    return targets


@job
def distill_student(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    temperature: float = TEMPERATURE,
    label_share: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a linear grade model with and without the teacher's soft targets, and compare them.

    Both student models are saved. The students and the teacher are evaluated on accuracy and
    teacher agreement, using the test loans that the teacher has scored.
    """
    output = resolve_output_folder(spark, output_dir)
    soft_targets = _mean_soft_targets(load_requests(spark, data_dir), temperature)
    loans = split_grades(load_loans(spark, data_dir), seed).select(
        KEY, "split", "label", *NUMBERS
    )
    examples = materialize(loans.join(soft_targets, KEY))
    train = examples.filter(in_split("train"))
    test = examples.filter(in_split("test")).withColumn(
        "teacher", argmax(col("soft_targets"))
    )

    preprocessor = Preprocessor.fit(train, scaling_recipe(), NUMBERS)
    students = {
        "student_alone": learners.logistic_regression(n_classes=len(GRADES)),
        "student_distilled": learners.distilled_logistic_regression(
            "soft_targets", len(GRADES), temperature, label_share
        ),
    }
    with training_set(
        preprocessor.vectors(train), None, "label", ["soft_targets"]
    ) as train_set:

        def fit_and_score(name: str) -> tuple[str, DataFrame]:
            model = Model(preprocessor, students[name](train_set))
            model.save(spark, f"{output}/{name}")
            return name, model.score(test)

        scored = dict(parallel_map(spark, fit_and_score, students))

    scored["teacher"] = test.withColumn("prediction", col("teacher"))
    return (
        tagged_union(scored, "model")
        .groupBy("model")
        .agg(
            count("*").alias("n_test"),
            accuracy("label").alias("accuracy"),
            accuracy("teacher").alias("agreement"),
        )
    )
