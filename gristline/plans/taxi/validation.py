"""Build data contracts for the taxi data and validate each dataset against them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from gristline.operators import contracts
from gristline.operators.contracts import Contract, Domain, FeatureSpec
from gristline.plans import job
from gristline.plans.taxi.examples import (
    FEATURES,
    SERVING,
    TRAIN,
    in_dataset,
    load_examples,
)
from gristline.sources.storage import resolve_output_folder, store

TRAINING_ENVIRONMENT = "TRAINING"
SERVING_ENVIRONMENT = "SERVING"
CALENDAR_RANGES = {
    "trip_start_hour": (0, 23),
    "trip_start_day": (1, 7),
    "trip_start_month": (1, 12),
}
# New companies and tracts are common, so only this fraction must be in the training domain.
MIN_KNOWN_SHARE = 0.9
EXTRA_PAYMENT_TYPES = ["Prepaid"]


def _infer_and_save_contract(
    spark: SparkSession, data_dir: str, contract_dir: str
) -> Contract:
    train = load_examples(spark, data_dir).filter(in_dataset(TRAIN))
    source = f"dataset {TRAIN} of taxi_trips in {data_dir}"
    contracts.infer_contract(train, FEATURES, source).save(spark, contract_dir)
    return Contract.load(spark, contract_dir)


def curated_contract(train: DataFrame) -> Contract:
    """Build a contract from manually curated rules and the domains observed in training data."""
    optional_spec = FeatureSpec("", presence="optional", max_values=1)
    relaxed_domain_spec = replace(optional_spec, min_domain_mass=MIN_KNOWN_SHARE)
    categorical_int_spec = replace(optional_spec, value_type="INT", is_categorical=True)
    specs = [
        replace(optional_spec, name="payment_type", domain="payment_types"),
        replace(relaxed_domain_spec, name="company", domain="companies"),
        replace(relaxed_domain_spec, name="pickup_census_tract", domain="tracts"),
        *[
            replace(categorical_int_spec, name=name, min_value=low, max_value=high)
            for name, (low, high) in CALENDAR_RANGES.items()
        ],
        FeatureSpec("tips", "FLOAT", "required", 1, excused_in=[SERVING_ENVIRONMENT]),
    ]
    domains = {
        "payment_types": Domain.observed(
            train, "payment_type", also=EXTRA_PAYMENT_TYPES
        ),
        "companies": Domain.observed(train, "company"),
        "tracts": Domain.observed(train, "dropoff_census_tract"),
    }
    environments = [TRAINING_ENVIRONMENT, SERVING_ENVIRONMENT]
    return Contract(
        {spec.name: spec for spec in specs}, domains, environments, "curated by hand"
    )


@job
def infer_contract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer feature types, presence and domains from training data and save as editable JSON."""
    contract_dir = f"{resolve_output_folder(spark, output_dir)}/contract"
    return _infer_and_save_contract(spark, data_dir, contract_dir).summary(spark)


@job
def validate_against_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contract_dir: str | None = None,
) -> DataFrame:
    """Report each dataset's anomalies against a saved contract, inferring one if none is given."""
    output = resolve_output_folder(spark, output_dir)
    if contract_dir:
        contract = Contract.load(spark, contract_dir)
    else:
        contract = _infer_and_save_contract(spark, data_dir, f"{output}/contract")
    examples = load_examples(spark, data_dir).drop("example_id")
    violations = contracts.count_violations(examples, contract, by=["dataset"])
    return store(contracts.anomalies(violations, by=["dataset"]), f"{output}/anomalies")


@job
def validate_curated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all datasets against curated domain, range and presence constraints.

    The ``tips`` label is not required in serving data.
    """
    contract_dir = f"{resolve_output_folder(spark, output_dir)}/curated_contract"
    examples = load_examples(spark, data_dir)
    curated_contract(examples.filter(in_dataset(TRAIN))).save(spark, contract_dir)
    contract = Contract.load(spark, contract_dir)
    environment = when(in_dataset(SERVING), SERVING_ENVIRONMENT).otherwise(
        TRAINING_ENVIRONMENT
    )
    feature_values = examples.select("dataset", *contract.features)
    violations = contracts.count_violations(
        feature_values, contract, ["dataset"], environment
    )
    return contracts.evaluate_checks(violations, by=["dataset"])
