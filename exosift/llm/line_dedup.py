"""Corpus-wide removal of exact and near-duplicate lines."""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.functions.sql import let
from exosift.llm.arrays import mix
from exosift.llm.batches import SLICE_BYTES
from exosift.llm.frames import (
    document_key,
    estimate_text_bytes,
    has_words,
    stage_and_clean_shuffle,
    unpack_row,
    pack_row,
)
from exosift.llm.similarity import BLOCK_TEXTS, cluster_by_similarity
from exosift.llm.text import code_points, hash_shingles
from exosift.operators.reshape import with_struct_fields

_BYTES_PER_LINE = 64
_EMPTY_BIN = np.iinfo(np.uint32).max

# An odd multiplier that mixes bits well: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class CharacterShingles:
    """Represents lines as sets of character shingles, with one-permutation MinHash signatures.

    With the default bands, the false negative rate is about 1 in 1,000 pairs at the threshold,
    and 1 in 100,000 at a similarity of 0.85.
    """

    characters: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows_per_band: int = 6
    slice_bytes: int = SLICE_BYTES // 4

    def elements(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's shingle hashes. A line shorter than a shingle is a single shingle."""
        return hash_shingles(*code_points(texts), self.characters)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Hash each line's shingles into bins and return the minimum hash per bin.

        This processes every character in the corpus, so it works in place on 32-bit hashes.
        """
        num_bins = self.bands * self.rows_per_band
        characters, offsets = code_points(pc.utf8_rpad(texts, self.characters, "\n"))
        hashes = characters * _HASH_MULTIPLIER
        for shift in range(1, self.characters):
            hashes[:-shift] += characters[shift:]
            hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 16
        hashes *= _HASH_MULTIPLIER
        hashes[offsets[1:, None] - np.arange(1, self.characters)] = _EMPTY_BIN
        flat_indices = np.repeat(np.arange(len(texts)) * num_bins, np.diff(offsets))
        flat_indices += (hashes >> 16) * np.uint32(num_bins) >> 16
        min_hashes = np.full(len(texts) * num_bins, _EMPTY_BIN, np.uint32)
        np.minimum.at(min_hashes, flat_indices, hashes)
        return self._densified(min_hashes).reshape(-1, num_bins)

    @functools.cached_property
    def _donors(self) -> np.ndarray:
        """Probe offsets from each bin (one column per bin) to all bins, in a fixed random order."""
        num_bins = self.bands * self.rows_per_band
        sort_keys = mix(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
            num_bins, num_bins
        )
        return np.argsort(sort_keys, axis=0) - np.arange(num_bins)

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its probe sequence."""
        dense = min_hashes.copy()
        empty = np.flatnonzero(min_hashes == _EMPTY_BIN)
        bins = empty % len(self._donors)
        for probe_offsets in self._donors:
            if not len(empty):
                break
            dense[empty] = candidates = min_hashes.take(
                empty + probe_offsets.take(bins)
            )
            still_empty = (candidates == _EMPTY_BIN).nonzero()[0]
            empty = empty.take(still_empty)
            bins = bins.take(still_empty)
        return dense


def find_duplicate_lines(
    docs: DataFrame,
    measure: CharacterShingles = CharacterShingles(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each duplicate line's position ``place`` and its cluster's ``first`` occurrence.

    Both are structs of ``doc_key``, ``text_key`` (see `document_key`) and a zero-based ``line_no``.
    """
    keyed = docs.select(*document_key(), F.col("text").cast("string"))
    lines = (
        keyed.select("doc_key", "text_key", F.posexplode(F.split("text", "\n")))
        .toDF("doc_key", "text_key", "line_no", "text")
        .where(has_words())
        .select(F.struct("doc_key", "text_key", "line_no").alias("place"), "text")
    )
    estimated_lines = estimate_text_bytes(docs) // _BYTES_PER_LINE
    clusters = cluster_by_similarity(lines, measure, estimated_lines, block_texts)
    return clusters.where("place != first").select("place", "first")


def remove_duplicate_lines(
    docs: DataFrame,
    measure: CharacterShingles = CharacterShingles(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add their count as ``removed_lines``.

    Texts are split on line feeds. Two lines are linked if the Jaccard similarity of their shingles
    meets the threshold. Only the first line of each connected component is kept, ordered by
    ``doc_id`` and then position. Blank lines are always kept.

    A null text stays null, and a text with every line removed becomes empty. Null ids sort last.
    Rows with the same id and text are one document and get the same result. Other columns pass
    through, except that an existing ``removed_lines`` column is replaced.
    """
    removals = (
        find_duplicate_lines(docs, measure, block_texts)
        .groupBy("place.doc_key", "place.text_key")
        .agg(F.collect_set("place.line_no").alias("cut"))
    )
    removals = stage_and_clean_shuffle(removals, "cut_lines")
    df = docs.select(pack_row(), *document_key()).join(
        removals, ["doc_key", "text_key"], "left"
    )
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), cut), n -> lines[n])"
    )
    deduped_sql = let(
        "lines", r"split(row.text, '\n')", rf"array_join({kept_lines_sql}, '\n')"
    )
    df = with_struct_fields(
        df, f"struct(IF(cut IS NULL, row.text, {deduped_sql}) AS text)"
    )
    removed_count = F.expr("coalesce(array_size(cut), 0)")
    return unpack_row(df, {"text": F.col("text"), "removed_lines": removed_count})


def deduplicate_lines(
    docs: DataFrame, measure: CharacterShingles = CharacterShingles()
) -> DataFrame:
    """Apply `remove_duplicate_lines` without adding a column, and drop rows that become blank."""
    cleaned = remove_duplicate_lines(docs.select(pack_row(), "doc_id", "text"), measure)
    became_blank = (F.col("removed_lines") > 0) & ~has_words()
    return unpack_row(cleaned.where(~became_blank), {"text": F.col("text")})
