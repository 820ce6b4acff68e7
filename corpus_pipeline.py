"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last return the columns of
``docs``. See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.llm.frames import stage_and_clean_shuffle
from exosift.llm.line_dedup import deduplicate_lines
from exosift.llm.mixing import mix_documents
from exosift.llm.near_duplicates import drop_near_duplicates
from exosift.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    assign_chunks_to_sequences,
)
from exosift.llm.queries import (
    TRAINING_MIX,
    fit_quality_model,
    read_documents,
    get_tokenizer_file,
)
from exosift.session import build_session


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a model fitted on the ratings in `data_dir`."""
    return fit_quality_model(spark, data_dir).select(docs)


def keep_first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents with no lines left, and recompute ``n_chars``."""
    deduplicated = deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each chunk's token ``ids`` and sequence position, ready for `assemble_sequences`."""
    return assign_chunks_to_sequences(
        tokenise_and_chunk(docs, get_tokenizer_file())
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", keep_first_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, staging each one's output as Parquet."""
    docs = read_documents(spark, data_dir)
    for name, apply_stage in STAGES:
        docs = stage_and_clean_shuffle(apply_stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data folder, and write the packed sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
