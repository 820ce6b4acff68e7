"""Near-duplicate document detection using the weighted Jaccard similarity of word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.llm.arrays import (
    combine_hashes,
    offsets_to_segment_ids,
    concat_ranges,
    find_group_offsets,
)
from exosift.llm.bag_minhash import compute_bag_signatures
from exosift.llm.batches import SLICE_BYTES
from exosift.llm.frames import document_key, stage, unpack_row, sanitize_text, pack_row
from exosift.llm.similarity import BLOCK_TEXTS, cluster_by_similarity
from exosift.llm.text import Words, hash_shingles


@dataclass(frozen=True)
class ShingleBags:
    """Represents texts as multisets of lowercased word shingles, with BagMinHash signatures.

    With the default bands, the false negative rate at the threshold is 3 in a million pairs.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    slice_bytes: int = SLICE_BYTES // 2

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the BagMinHash signature of each text, with shingle counts as weights."""
        hashes, offsets, order, group_offsets = self._tally(texts)
        distinct = order[group_offsets[:-1]]
        size = self.bands * self.rows_per_band
        text_ids = offsets_to_segment_ids(offsets)[distinct]
        return compute_bag_signatures(
            text_ids, hashes[distinct], np.diff(group_offsets), len(texts), size
        )

    def elements(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash each shingle with its occurrence index, reducing multiset overlap to set overlap."""
        hashes, offsets, order, group_offsets = self._tally(texts)
        hashes[order] = combine_hashes(
            hashes[order], concat_ranges(0, np.diff(group_offsets))
        )
        return hashes, offsets

    def _tally(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Group equal shingles per text; return hashes, offsets, sort order and group offsets."""
        words = Words.of(pc.utf8_lower(texts))
        hashes, offsets = hash_shingles(words.hashes(), words.offsets, self.words)
        group_keys = combine_hashes(hashes, offsets_to_segment_ids(offsets))
        order = np.argsort(group_keys)
        return hashes, offsets, order, find_group_offsets(group_keys[order])


def cluster_near_duplicates(
    docs: DataFrame,
    measure: ShingleBags = ShingleBags(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    Documents are linked if the weighted Jaccard similarity of their shingles meets the
    threshold. Each connected component is a cluster. Its document with the lowest id is kept,
    and that id becomes the ``class_id``.

    A text shorter than a shingle is a single shingle, so null, empty and blank texts form one
    cluster. Null ids sort last. Rows with the same id and text get the same result, and different
    texts with the same id are separate documents. Other columns are ignored.
    """
    return _cluster_documents(docs, measure, block_texts).selectExpr(
        "place.doc_id",
        "first.doc_id AS class_id",
        "holders AS class_size",
        "place = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, measure: ShingleBags = ShingleBags()
) -> DataFrame:
    """Return exactly one row, with all its columns, per cluster from `cluster_near_duplicates`."""
    keys = ["doc_key", "text_key"]
    duplicates = (
        _cluster_documents(docs, measure, BLOCK_TEXTS)
        .where("place != first")
        .select("place.*")
    )
    df = docs.select(pack_row(), *document_key()).dropDuplicates(keys)
    return unpack_row(
        df.join(stage(duplicates.select(keys).distinct(), "copies"), keys, "left_anti"),
        {},
    )


def _cluster_documents(
    docs: DataFrame, measure: ShingleBags, block_texts: int
) -> DataFrame:
    sort_key = F.struct(*document_key(), "doc_id").alias("place")
    keyed = docs.select(sort_key, F.coalesce(sanitize_text(), F.lit("")).alias("text"))
    return cluster_by_similarity(keyed, measure, docs.count(), block_texts)
