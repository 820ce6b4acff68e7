"""Model input features: source columns, their order, and their numeric encoding."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from exosift.functions.numbers import double_or_null
from exosift.functions.sql import constant, double, quote
from exosift.operators.categories import get_top_categories
from exosift.operators.fill import compute_mean_fill_values
from exosift.operators.profile import estimate_distinct
from exosift.schema import CATALOG_FIELDS, LABEL, Fields, is_numeric
from exosift.session import run_concurrently

# Error margin for approximate distinct counts: if an estimate exceeds a limit by this factor, the
# true cardinality can safely be assumed to exceed the limit too.
_SKETCH_SLACK = 1.2


class Feature(NamedTuple):
    """A single model input.

    Numeric values pass through and strings are encoded as their index in `categories`. Missing
    and unknown values are replaced with `fill_value`.
    """

    column_name: str
    fill_value: float
    categories: Sequence[str] = ()


@dataclass(frozen=True)
class FeatureSpec:
    """A model's ordered features, applied as a projection to a batch or streaming DataFrame."""

    features: Sequence[Feature]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], codes: int) -> "FeatureSpec":
        """Compute mean fill values and the top `codes` categories of each string column.

        A numeric column with no values is filled with 0. Less frequent categories share the next
        code with null and unseen values.
        """
        dtypes = dict(df.dtypes)
        categorical_cols = [name for name in columns if dtypes[name] == "string"]
        numeric_cols = [name for name in columns if dtypes[name] != "string"]
        fill_values, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: compute_mean_fill_values(df, numeric_cols, 0.0),
            lambda: get_top_categories(df, categorical_cols, codes),
        )
        features = {
            name: Feature(name, fill_value) for name, fill_value in fill_values.items()
        }
        for name, categories in vocabulary.items():
            features[name] = Feature(name, float(len(categories)), tuple(categories))
        return cls([features[name] for name in columns])

    @classmethod
    def fit_for_trees(
        cls, df: DataFrame, columns: Sequence[str], max_bins: int
    ) -> "FeatureSpec":
        """Like `fit`, but exclude string columns whose category codes would not fit in `max_bins`.

        An approximate distinct count filters out high-cardinality columns first, which avoids
        computing exact value counts for columns such as names.
        """
        dtypes = dict(df.dtypes)
        estimates = estimate_distinct(
            df, [name for name in columns if dtypes[name] == "string"]
        )
        high_cardinality = {
            row.column_name
            for row in estimates.collect()
            if row.distinct_estimate > max_bins * _SKETCH_SLACK
        }
        spec = cls.fit(
            df, [name for name in columns if name not in high_cardinality], max_bins
        )
        return cls(
            [feature for feature in spec.features if len(feature.categories) < max_bins]
        )

    @property
    def columns(self) -> list[str]:
        """The input column names, in feature order."""
        return [feature.column_name for feature in self.features]

    @property
    def outputs(self) -> list[str]:
        """The columns that `apply` adds, in feature order."""
        return [f"feature_{feature_idx}" for feature_idx in range(len(self.features))]

    def subset(self, columns: Iterable[str]) -> "FeatureSpec":
        """Return a spec containing only `columns`, in the given order."""
        by_name = {feature.column_name: feature for feature in self.features}
        return FeatureSpec([by_name[name] for name in columns])

    def check(self, fields: Fields) -> None:
        """Raise ValueError if rows with this schema cannot be scored."""
        for name, _, categories in self.features:
            if name == LABEL:
                raise ValueError("the label cannot be a feature")
            if name not in fields:
                raise ValueError(f"the input lacks the model's feature {name}")
            valid_string = fields[name] == "string" and not is_numeric(
                CATALOG_FIELDS.get(name, "string")
            )
            valid_numeric = is_numeric(fields[name]) and not categories
            if not (valid_string or valid_numeric):
                raise ValueError(
                    f"the model's feature {name} cannot be read from {fields[name]}"
                )

    def values(self, fields: Fields) -> list[str]:
        """Return one SQL expression per feature. They never evaluate to null or NaN."""
        self.check(fields)
        expressions = []
        for name, fill_value, categories in self.features:
            if fields[name] == "string":
                codes = {category: code for code, category in enumerate(categories)}
                value = f"try_element_at({constant(codes, 'map<string, double>')}, {quote(name)})"
            else:
                value = double_or_null(name)
            expressions.append(f"coalesce({value}, {double(fill_value)})")
        return expressions

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the features as the double columns named by `outputs`."""
        named_exprs = zip(self.values(dict(df.dtypes)), self.outputs)
        return df.selectExpr("*", *(f"{expr} AS {name}" for expr, name in named_exprs))
