"""Preprocessing jobs that fit, save and apply imputation, encoding and feature pruning."""

from pyspark.sql import DataFrame

from exosift.models.preparation import (
    Preparation,
    load_drop_list,
    prepare_within_groups,
    prepared_names,
    save_drop_list,
    scoring_fields,
)
from exosift.operators.columns import filter_labelled
from exosift.operators.reshape import column_name_expr, melt_as_doubles
from exosift.sources.messages import decode
from exosift.storage import materialize


def fit_preparation(catalog: DataFrame, path: str) -> Preparation:
    """Fit imputation, encoding, pruning and selection on the labelled rows, and save to `path`."""
    preparation = Preparation.fit_and_select(filter_labelled(catalog))
    preparation.save(path)
    return preparation


def fit_drop_list(catalog: DataFrame, path: str) -> DataFrame:
    """Flag candidate features correlated above 0.9 with an earlier one, and save to `path`."""
    redundancy_results = Preparation.fit(catalog).correlations(catalog).find_redundant()
    return save_drop_list(catalog.sparkSession, redundancy_results, path)


def prepare_with_drop_list(messages: DataFrame, path: str) -> DataFrame:
    """Preprocess each logged batch independently, excluding columns in the drop list at `path`.

    Returns ``message_id``, ``batch_no``, ``column_name`` and ``feature_value``, with one row per
    message and retained candidate feature.
    """
    fields = scoring_fields(load_drop_list(messages.sparkSession, path))
    keys = ["message_id", "batch_no"]
    records = materialize(decode(messages, fields).select(*keys, *fields), "records")
    prepared = prepare_within_groups(
        records, fields, by="batch_no", row_key="message_id"
    )
    return melt_as_doubles(prepared, prepared_names(fields), keys).selectExpr(
        *keys,
        f"{column_name_expr(list(fields))} AS column_name",
        "value AS feature_value",
    )
