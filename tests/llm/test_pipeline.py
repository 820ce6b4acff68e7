"""End-to-end tests of the pipeline stages on sample data with injected duplicates and edge cases."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from exosift.llm.frames import stage
from exosift.llm.queries import read_documents, get_tokenizer_file
from tests.llm.support import preserves_clashing_columns, with_clashing_columns


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    sample_df = read_documents(spark, sample_dir)
    labelled_rows = sample_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    high_quality_rows = [row for row in sorted(labelled_rows) if row.quality == 1]
    original = next(
        row
        for row in high_quality_rows
        if row.n_chars > 5000 and row.text.count("\n") > 12
    )
    # Synthetic rows: exact duplicates, a near-duplicate with different whitespace, spam, and null or empty text.
    synthetic_docs = [
        (5001, original.text),
        (5002, original.text.replace("\n", "\t").replace(" ", "  ")),
        (5003, "spam$$$ spam### " * 50),
        (5004, None),
        (5005, ""),
        (None, original.text),
    ]
    synthetic_docs = spark.createDataFrame(
        [(*row, None, None, None) for row in synthetic_docs], sample_df.schema
    )
    docs_df = with_clashing_columns(
        sample_df.union(synthetic_docs).union(sample_df.where("doc_id < 10"))
    )

    columns, outputs = docs_df.columns, {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(apply_stage(spark, docs_df, sample_dir), name)
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert all(id_counts["quality"][row.doc_id] for row in high_quality_rows)
    assert not {5003, 5004, 5005} & set(id_counts["quality"])
    assert {5001, None} <= set(id_counts["quality"]) - set(id_counts["line_dedup"])
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert 5002 in set(id_counts["line_dedup"]) - set(id_counts["near_dedup"])
    assert (
        original.doc_id in id_counts["near_dedup"]
        and max(id_counts["near_dedup"].values()) == 1
    )
    assert (
        set(id_counts["mixing"]) <= set(id_counts["near_dedup"])
        and max(id_counts["mixing"].values()) == 2
    )
    assert preserves_clashing_columns(outputs["mixing"])

    words_before, words_after = (
        sum(len(row.text.split()) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert abs(words_after / words_before - 1.5) < 0.005
    texts = [row.text for row in outputs["mixing"]]
    encodings = Tokenizer.from_file(get_tokenizer_file()).encode_batch(
        texts, add_special_tokens=False
    )
    assert sum(row.length for row in outputs["packing"]) == sum(
        len(encoding.ids) + 1 for encoding in encodings
    )


def test_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
