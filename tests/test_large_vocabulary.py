"""Test stream preprocessing when neither the vocabulary nor a batch's values can be broadcast."""

from exosift.operators import categories
from exosift.operators.joins import BROADCAST_BYTES
from exosift.plans import streams, streams_sql
from tests.support import assert_same_table, run_sql


def test_stream_is_encoded_with_bucketed_vocabulary(spark, awkward_dir, monkeypatch):
    bucketed_tables = []
    materialize_bucketed = categories.materialize_bucketed

    def record_materialization(*args):
        bucketed_tables.append(materialize_bucketed(*args))
        return bucketed_tables[-1]

    monkeypatch.setattr(categories, "materialize_bucketed", record_materialization)
    monkeypatch.setattr(categories, "_BYTES_PER_ENTRY", BROADCAST_BYTES // 16)
    monkeypatch.setattr(categories, "_BYTES_PER_HASH", BROADCAST_BYTES)
    actual = streams.preprocess_stream_prefitted(spark, awkward_dir).toArrow()
    assert_same_table(
        actual, run_sql(streams_sql.PREPARED_WITH_CATALOG_CODES_SQL, awkward_dir)
    )
    assert len(bucketed_tables) == 1
