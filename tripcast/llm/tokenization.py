"""SentencePiece encoding with source byte offsets, and decoding back to text. Neither requires a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from tripcast.llm.batches import with_arrow_columns
from tripcast.llm.columns import sanitized_text
from tripcast.llm.pieces.model import PieceModel

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded string"


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text, adding the token `ids` and each piece's UTF-8 byte offsets as `starts` and `ends`.

    When one source character produces several pieces, through byte fallback or normalisation, the last piece spans
    the character and the others have empty spans. Null or empty text produces no pieces. Rows are encoded
    independently, regardless of document id.
    """
    return with_arrow_columns(
        docs, model.encode_with_spans, _ENCODED_SCHEMA, sanitized_text()
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` text column. Null ids are skipped, and a null array is treated as empty."""
    ids = coalesce(array_compact(col("ids").cast("array<int>")), array())
    return with_arrow_columns(
        df, lambda id_lists: [model.decode(id_lists)], _DECODED_SCHEMA, ids
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Compute `decode(encode(docs))` in a single pass, showing the text as seen by a model trained on the ids."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids, starts, ends = model.encode_with_spans(texts)
        return [ids, starts, ends, model.decode(ids)]

    return with_arrow_columns(
        docs,
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        sanitized_text(),
    )
