"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the value and the key, so equal values stay linked across documents
without a lookup table or a shuffle. Distinct values of the same format never collide.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.llm.feistel import FeistelCipher
from exosift.llm.frames import unpack_row, sanitize_text, pack_row
from exosift.llm.personal_data import PII_PREFILTER_PATTERN, find_pseudonyms

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise ``text``, adding a ``replaced`` count and ``replaced_spans`` in the new text.

    Covers Luhn-valid card numbers, IBANs with a valid checksum, valid social security
    numbers, IPv4 addresses, phone numbers, valid dates from 1900 to 2099, email addresses,
    and password and token assignments. Pseudonyms pass the same validation as the originals.
    Separators, a card's first digit, country codes and top-level domains are preserved.

    Null text stays null, with no replacements. Rows are processed independently. Other columns
    pass through; existing columns with the same name as an output column are overwritten.
    """
    return _rewrite(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise` using the same key. Zero-padding in dates may not round-trip."""
    return _rewrite(docs, FeistelCipher(key, backward=True))


def _rewrite(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")

    @F.arrow_udf(
        "text string, spans array<struct<kind: string, start: int, length: int>>"
    )
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = [{"text": None, "spans": []}] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        ).to_pylist():
            results[row] = _rewrite_text(texts[row].as_py(), cipher)
        return pa.array(results, _REWRITE_RESULT_TYPE)

    output_columns = {
        "text": F.coalesce("new.text", "row.text"),
        "replaced": F.size("new.spans"),
        "replaced_spans": F.col("new.spans"),
    }
    return unpack_row(
        docs.select(pack_row(), rewrite_batch(sanitize_text()).alias("new")),
        output_columns,
    )


def _rewrite_text(text: str, cipher: FeistelCipher) -> dict:
    parts = []
    spans = []
    last_end = 0
    length_delta = 0
    for kind, start, end, pseudonym in find_pseudonyms(text, cipher):
        parts += [text[last_end:start], pseudonym]
        spans.append(
            {"kind": kind, "start": start + length_delta, "length": len(pseudonym)}
        )
        last_end = end
        length_delta = length_delta + len(pseudonym) - (end - start)
    return {
        "text": "".join([*parts, text[last_end:]]) if spans else None,
        "spans": spans,
    }
