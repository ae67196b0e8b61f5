"""Data contracts: infer expectations from training data and validate new data against them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType

from gristline.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN
from gristline.operators.cleaning import nullify_missing, union_by_name, to_long
from gristline.operators.profiles import (
    group_features_by_type,
    compute_list_lengths,
    profile,
)
from gristline.operators.statistics import count_values
from gristline.session import parallel_map
from gristline.sources.storage import read_document, store, write_document
from gristline.sources.tables import create_local_table

MAX_INFERRED_DOMAIN = 100

_SPEC_SCHEMA = (
    "feature string, value_type string, presence string, max_values int, domain string, "
    "min_domain_mass double, min_value double, max_value double, excused_in array<string>, "
    "is_categorical boolean"
)
_VIOLATION_COUNT_COLUMNS = (
    "n_wrong_type",
    "n_outside_domain",
    "n_outside_range",
    "n_too_long",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Constraints on a single feature.

    ``value_type`` is INT, FLOAT or BYTES, and ``presence`` is required, optional or absent.
    ``domain`` names a set of allowed values in the contract, which must cover at least
    ``min_domain_mass`` of the non-missing values. ``excused_in`` lists the environments where the
    feature may be missing. ``is_categorical`` marks a numeric feature as a category code, such as
    a weekday, so it is profiled like a string.
    """

    name: str
    value_type: str = "BYTES"
    presence: str = "absent"
    max_values: int = 0
    domain: str | None = None
    min_domain_mass: float = 1.0
    min_value: float | None = None
    max_value: float | None = None
    excused_in: list[str] = field(default_factory=list)
    is_categorical: bool = False


@dataclass(frozen=True)
class Domain:
    """Allowed values: a short, editable list plus an optional ``value`` table of any size."""

    values: list[str] = field(default_factory=list)
    table: DataFrame | None = None

    @classmethod
    def observed(cls, df: DataFrame, feature: str, also: Sequence[str] = ()) -> Domain:
        """Build a domain from a feature's distinct non-missing values (uncapped) plus ``also``."""
        values_df = to_long(
            nullify_missing(df, [feature]), [feature], value_type="string"
        )
        return cls(list(also), values_df.select("value").dropna().distinct())


@dataclass(frozen=True)
class Contract:
    """Constraints on a table's features, and the source dataset they were derived from."""

    features: Mapping[str, FeatureSpec]
    domains: Mapping[str, Domain] = field(default_factory=dict)
    environments: list[str] = field(default_factory=list)
    source: str = ""

    def with_feature(self, name: str, **changes: Any) -> Contract:
        """Return a copy with ``changes`` applied to one feature's spec."""
        updated_spec = replace(self.features[name], **changes)
        if updated_spec.domain is not None and updated_spec.domain not in self.domains:
            raise ValueError(f"The contract has no domain called {updated_spec.domain}")
        return replace(self, features={**self.features, name: updated_spec})

    def with_domain(self, name: str, domain: Domain) -> Contract:
        """Return a copy with a domain added or replaced. Multiple features can share a domain."""
        return replace(self, domains={**self.domains, name: domain})

    def with_environments(self, *names: str) -> Contract:
        """Return a copy with the given environments, such as training and serving."""
        return replace(self, environments=list(names))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the editable ``contract.json``, with the domains' tables beside it."""
        table_names = [
            name for name, domain in self.domains.items() if domain.table is not None
        ]
        # Write to new paths because a contract loaded from this folder still reads the old ones.
        paths = {name: f"domains/{uuid.uuid4().hex}" for name in table_names}
        parallel_map(
            spark,
            lambda name: store(self.domains[name].table, f"{folder}/{paths[name]}"),
            table_names,
        )
        document = {
            "source": self.source,
            "environments": self.environments,
            "features": [asdict(spec) for spec in self.features.values()],
            "domains": {
                name: {"values": domain.values, "table": paths.get(name)}
                for name, domain in self.domains.items()
            },
        }
        write_document(spark, f"{folder}/contract.json", document)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Contract:
        """Read a saved contract."""
        document = read_document(spark, f"{folder}/contract.json")

        def read_table(path: str | None) -> DataFrame | None:
            return (
                spark.read.schema("value string").parquet(f"{folder}/{path}")
                if path
                else None
            )

        return cls(
            {spec["name"]: FeatureSpec(**spec) for spec in document["features"]},
            {
                name: Domain(entry["values"], read_table(entry.get("table")))
                for name, entry in document["domains"].items()
            },
            document["environments"],
            document["source"],
        )

    def profile(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Profile the contract's features, treating those marked ``is_categorical`` as categories."""
        categorical_cols = [
            name for name, spec in self.features.items() if spec.is_categorical
        ]
        return profile(df, list(self.features), by, categorical_cols)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its type, presence and inline domain values."""
        records = [
            (
                *astuple(spec)[:4],
                self.domains[spec.domain].values if spec.domain else None,
            )
            for spec in self.features.values()
        ]
        return create_local_table(
            spark,
            records,
            "feature string, value_type string, presence string, max_values int, "
            "allowed_values array<string>",
        )


def infer_contract(
    df: DataFrame,
    features: Sequence[str],
    source: str = "",
    statistics: DataFrame | None = None,
) -> Contract:
    """Infer the strictest contract that ``df`` satisfies. Pass ``statistics`` to reuse its profile."""
    statistics = profile(df, features) if statistics is None else statistics
    feature_stats = {row.feature: row for row in statistics.collect()}
    specs = {
        name: _infer_spec(name, df.schema[name].dataType, feature_stats.get(name))
        for name in features
    }
    # Safe to collect: the profile shows that these features have low cardinality.
    domain_cols = [name for name, spec in specs.items() if spec.domain]
    values_df = (
        to_long(nullify_missing(df, domain_cols), domain_cols, value_type="string")
        .dropna()
        .distinct()
    )
    rows = sorted(values_df.collect())
    domains = {
        name: Domain([row.value for row in rows if row.feature == name])
        for name in domain_cols
    }
    return Contract(specs, domains, source=source)


def _infer_spec(name: str, data_type: DataType, statistics: Row | None) -> FeatureSpec:
    if isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    value_type = "BYTES"
    if isinstance(data_type, NumericType):
        value_type = "INT" if isinstance(data_type, IntegralType) else "FLOAT"
    if statistics is None or statistics.n_present == 0:
        return FeatureSpec(name, value_type)

    if value_type == "BYTES" and statistics.n_decimals == statistics.n_present:
        value_type = "INT" if statistics.n_integers == statistics.n_present else "FLOAT"
    presence = "required" if statistics.n_present == statistics.n_rows else "optional"
    has_domain = (
        value_type == "BYTES"
        and 0 < (statistics.n_distinct or 0) <= MAX_INFERRED_DOMAIN
    )
    return FeatureSpec(
        name, value_type, presence, statistics.max_values, name if has_domain else None
    )


def count_violations(
    df: DataFrame,
    contract: Contract,
    by: Sequence[str] = (),
    environment: Column | None = None,
) -> DataFrame:
    """Return the constraints and their violation counts for each group and feature.

    All columns except ``by`` are treated as features. ``environment`` names a group's environment.
    """
    spark = df.sparkSession
    specs = {name: FeatureSpec(name) for name in df.columns if name not in by}
    missing_cols = {
        name: lit(None).cast("string")
        for name in contract.features
        if name not in specs
    }
    specs.update(contract.features)
    df = nullify_missing(df.withColumns(missing_cols), list(specs))
    domain_cols = [name for name, spec in specs.items() if spec.domain]
    numeric_cols, categorical_cols, array_cols = group_features_by_type(
        df, list(specs), domain_cols
    )
    specs_df = broadcast(
        create_local_table(spark, map(astuple, specs.values()), _SPEC_SCHEMA)
    )
    value = col("value")
    value_type = col("value_type")

    def is_out_of_range(number: Column) -> Column:
        return (number < col("min_value")) | (number > col("max_value"))

    def aggregate_counts(
        values_df: DataFrame, weight: Column, **violations: Column
    ) -> DataFrame:
        conditions = {"n_rows": lit(True), "n_present": value.isNotNull()}
        conditions.update(
            {
                name: violations.get(name, lit(False))
                for name in _VIOLATION_COUNT_COLUMNS
            }
        )
        return values_df.groupBy(*by, "feature").agg(
            *[
                F.sum(when(cond, weight).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ]
        )

    counts_df = count_values(df, categorical_cols, by).join(specs_df, "feature")
    violation_dfs = [
        aggregate_counts(
            to_long(df, numeric_cols, by).join(specs_df, "feature"),
            lit(1),
            n_wrong_type=(value_type == "INT") & (value != rint(value)),
            n_outside_range=is_out_of_range(value),
        ),
        aggregate_counts(
            counts_df.join(
                _allowed_values(spark, contract), ["domain", "value"], "left"
            ),
            col("n"),
            n_wrong_type=((value_type == "INT") & ~value.rlike(INTEGER_PATTERN))
            | ((value_type == "FLOAT") & ~value.rlike(DECIMAL_PATTERN)),
            n_outside_domain=expr(
                "domain IS NOT NULL AND value IS NOT NULL AND allowed IS NULL"
            ),
            n_outside_range=is_out_of_range(value.try_cast("double")),
        ),
    ]
    if array_cols:
        lengths_df = compute_list_lengths(df, array_cols, by).join(specs_df, "feature")
        is_too_long = (col("presence") != "absent") & (value > col("max_values"))
        violation_dfs.append(
            aggregate_counts(lengths_df, lit(1), n_too_long=is_too_long)
        )

    is_exempt = (
        lit(False) if environment is None else array_contains("excused_in", environment)
    )
    return (
        union_by_name(violation_dfs)
        .join(specs_df, "feature")
        .withColumn("excused", is_exempt.eqNullSafe(True))
    )


def _allowed_values(spark: SparkSession, contract: Contract) -> DataFrame:
    domains = contract.domains.items()
    inline_values = [
        (name, value) for name, domain in domains for value in domain.values
    ]
    domain_dfs = [
        create_local_table(spark, inline_values, "domain string, value string")
    ]
    for name, domain in domains:
        if domain.table is not None:
            domain_dfs.append(domain.table.withColumn("domain", lit(name)))
    return union_by_name(domain_dfs).distinct().withColumn("allowed", lit(True))


def _meets_min_domain_mass() -> Column:
    domain_mass = try_divide(
        col("n_present") - col("n_outside_domain"), col("n_present")
    )
    return (col("n_outside_domain") == 0) | (domain_mass >= col("min_domain_mass"))


def _is_required() -> Column:
    return (col("presence") == "required") & ~col("excused")


def anomalies(violations_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert ``count_violations`` output to one row per group, feature and detected anomaly type."""
    n_rows = col("n_rows")
    n_present = col("n_present")
    count_exprs = {
        "missing_column": when(_is_required() & (n_present == 0), n_rows),
        "low_presence": when(_is_required() & (n_present > 0), n_rows - n_present),
        "new_column": when(col("presence") == "absent", n_present),
        "wrong_type": col("n_wrong_type"),
        "unexpected_value": when(~_meets_min_domain_mass(), col("n_outside_domain")),
        "out_of_range": col("n_outside_range"),
        "too_many_values": col("n_too_long"),
    }
    long_df = violations_df.withColumns(count_exprs).unpivot(
        [*by, "feature", "n_rows"], [*count_exprs], "kind", "n_bad"
    )
    return long_df.filter("n_bad > 0").select(
        *by, "feature", "kind", "n_bad", (col("n_bad") / n_rows).alias("fraction")
    )


def evaluate_checks(violations_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report pass or fail for each domain, range and presence check, from ``count_violations`` output."""

    def build_check(
        kind: str, applies: Column, total_col: str, n_bad: Column, passed: Column
    ) -> Column:
        return struct(
            applies.alias("applies"),
            lit(kind).alias("check_kind"),
            col(total_col).alias("n_checked"),
            n_bad.alias("n_bad"),
            passed.alias("passed"),
        )

    has_domain = col("domain").isNotNull()
    has_range = coalesce("min_value", "max_value").isNotNull()
    n_outside_range = col("n_outside_range")
    n_missing = col("n_rows") - col("n_present")
    checks = array(
        build_check(
            "domain",
            has_domain,
            "n_present",
            col("n_outside_domain"),
            _meets_min_domain_mass(),
        ),
        build_check(
            "range", has_range, "n_present", n_outside_range, n_outside_range == 0
        ),
        build_check("presence", _is_required(), "n_rows", n_missing, n_missing == 0),
    )
    return (
        violations_df.select(*by, "feature", inline(checks))
        .filter("applies")
        .drop("applies")
    )
