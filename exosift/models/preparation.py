"""Imputation and categorical encoding for candidate feature columns of any cardinality.

A `FeatureSpec` embeds its small category lists in the query plan. This module also encodes
high-cardinality columns such as names and positions, whose vocabularies are tables that grow with
the data.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from exosift.functions.sql import quote
from exosift.operators.categories import INDEXED_SUFFIX, Vocabulary
from exosift.operators.correlation import (
    PRUNING_RESULT_FIELDS,
    Correlations,
    PruningResult,
    compute_correlations,
)
from exosift.operators.fill import (
    FillValues,
    fill_gaps,
    fill_with_group_means,
    compute_mean_fill_values,
)
from exosift.operators.reshape import (
    column_name_expr,
    melt_as_doubles,
    create_small_dataframe,
)
from exosift.operators.selection import FEATURE_COUNT, select_features
from exosift.schema import (
    KEY,
    LABEL,
    RECORD_FIELDS,
    REDUNDANT_COLUMNS,
    Fields,
    feature_candidates,
    numeric_candidates,
    select_record_fields,
    categorical_candidates,
)
from exosift.session import run_concurrently
from exosift.storage import latest_version, new_version


def scoring_fields(dropped: Sequence[str] = REDUNDANT_COLUMNS) -> Fields:
    """Return the record's candidate fields except `dropped`: numeric first, then categorical."""
    return select_record_fields(
        name for name in feature_candidates(RECORD_FIELDS) if name not in dropped
    )


def prepare_within_groups(
    df: DataFrame, fields: Fields, by: str, row_key: str
) -> DataFrame:
    """Impute and encode the columns in `fields` independently within each `by` group."""
    imputed_df = fill_with_group_means(df, numeric_candidates(fields), [by], row_key)
    return Vocabulary.fit(df, categorical_candidates(fields), [by]).encode(
        imputed_df, row_key
    )


def prepared_names(fields: Fields) -> list[str]:
    """Return the output column names that `prepare_within_groups` uses for `fields`."""
    return [
        name + INDEXED_SUFFIX if dtype == "string" else name
        for name, dtype in fields.items()
    ]


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: ordered features, fill values, vocabulary and pruned columns."""

    features: Sequence[str]
    fills: FillValues
    vocabulary: Vocabulary
    dropped: Sequence[str] = ()

    @classmethod
    def fit(cls, rows: DataFrame) -> "Preparation":
        """Compute mean fill values and frequency-ordered category codes for all candidates.

        A numeric column with no values is filled with 0.
        """
        fields = dict(rows.dtypes)
        fill_values, vocabulary = run_concurrently(
            rows.sparkSession,
            lambda: compute_mean_fill_values(rows, numeric_candidates(fields), 0.0),
            lambda: Vocabulary.fit(rows, categorical_candidates(fields)),
        )
        return cls(feature_candidates(fields), fill_values, vocabulary)

    @classmethod
    def fit_and_select(
        cls, rows: DataFrame, keep: int = FEATURE_COUNT
    ) -> "Preparation":
        """Fit on labelled rows, prune redundant columns and select the top `keep` by chi-square."""
        fitted = cls.fit(rows)
        imputed_df = fill_gaps(rows, fitted.fills)
        features, dropped = select_features(
            imputed_df, fitted.correlations(rows), LABEL, keep
        )
        fill_values = {
            name: value for name, value in fitted.fills.items() if name in features
        }
        categorical_cols = [name for name in features if name not in fill_values]
        return cls(
            features, fill_values, fitted.vocabulary.subset(categorical_cols), dropped
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load the latest version saved at `path`."""
        version = latest_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no preparation is saved at {path}")
        metadata = json.loads(spark.read.text(f"{version}/columns").first().value)
        categorical_cols = [
            name for name in metadata["features"] if name not in metadata["fills"]
        ]
        vocabulary = Vocabulary.load(spark, f"{version}/codes", categorical_cols)
        return cls(
            metadata["features"], metadata["fills"], vocabulary, metadata["dropped"]
        )

    def save(self, path: str) -> None:
        """Save the fill values, vocabulary, dropped columns and feature order as a new version."""
        spark = self.vocabulary.entries.sparkSession
        metadata = {
            "features": self.features,
            "fills": self.fills,
            "dropped": self.dropped,
        }
        with new_version(spark, path) as version:
            self.vocabulary.save(f"{version}/codes")
            metadata_df = create_small_dataframe(
                spark, [[json.dumps(metadata)]], {"value": "string"}
            )
            metadata_df.write.text(f"{version}/columns")

    def transform(
        self, rows: DataFrame, row_key: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return `row_key`, `keep` and the preprocessed features under their original names."""
        output_cols = [quote(name) for name in (row_key, *keep, *self.features)]
        encoded_df = self.vocabulary.encode(rows.selectExpr(*output_cols), row_key)
        renames = {name + INDEXED_SUFFIX: name for name in self.vocabulary.extents}
        return fill_gaps(encoded_df.withColumnsRenamed(renames), self.fills).selectExpr(
            *output_cols
        )

    def correlations(self, rows: DataFrame) -> Correlations:
        """Compute correlations of the preprocessed features on the catalog rows used to fit."""
        return compute_correlations(
            self.transform(rows, KEY), self.features, self.fills
        )

    def feature_table(
        self, rows: DataFrame, row_key: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Preprocess and melt rows into ``feature_no``, ``column_name`` and ``feature_value``."""
        long_df = melt_as_doubles(
            self.transform(rows, row_key, keep), self.features, [row_key, *keep]
        )
        return long_df.selectExpr(
            row_key,
            "column_no AS feature_no",
            f"{column_name_expr(self.features)} AS column_name",
            "value AS feature_value",
            *keep,
        )


def save_drop_list(
    spark: SparkSession, results: Sequence[PruningResult], path: str
) -> DataFrame:
    """Save the pruning results for use at scoring time, and return the saved table."""
    results_df = create_small_dataframe(spark, results, PRUNING_RESULT_FIELDS)
    with new_version(spark, path) as version:
        results_df.write.parquet(version)
    return spark.read.schema(results_df.schema).parquet(version)


def load_drop_list(spark: SparkSession, path: str) -> list[str]:
    """Return the columns marked as dropped in the latest version saved at `path`."""
    results_df = spark.read.parquet(latest_version(spark, path) or path)
    return sorted(row.column_name for row in results_df.where("dropped").collect())
