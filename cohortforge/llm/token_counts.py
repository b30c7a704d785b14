"""Token counts of whole texts for a SentencePiece model, without making token ids.

No piece of such a model goes past the start of a run of blanks or a line feed, so a text's count is the sum over its
*pre-tokens*: a run of blanks with the word after it, or a line feed. Each task counts the pieces of a distinct
pre-token once, keeps them in a table of at most ``MOST_KEPT`` entries, and looks a document's pre-tokens up there.

Rows: null and empty texts have no tokens. Other columns pass through unchanged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .arrow_text import ship_by_value, text_slices

MOST_KEPT = 500_000
MODEL_FILE = "piece_bpe_32k.model"

# The character U+2581 stands for a blank inside the model.
_PRE_TOKENS = re.compile("\n|[ ▁]+[^ ▁\n]*|[^ ▁\n]+")


def boundaries_hold(processor) -> bool:
    """Whether no piece of the model has a blank after another character, or a line feed."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return not any(re.search("[^▁]▁|\n", p) for p in pieces)


class PieceCounts(dict):
    """The number of pieces of each pre-token met so far."""

    def __init__(self, processor):
        self.encode = processor.encode

    def __missing__(self, token: str) -> int:
        if token[0] in " ▁":
            # The model puts a blank before every text it is given.
            n = len(self.encode(token[1:])) if len(token) > 1 else 1
        elif token == "\n":
            n = 1
        else:
            n = len(self.encode("\n" + token)) - 2
        if len(self) >= MOST_KEPT:
            self.clear()
        self[token] = n
        return n


def count_tokens(docs: DataFrame, model: bytes, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with a column ``into``: the number of tokens of ``text_col`` under a serialized SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    if not boundaries_hold(SentencePieceProcessor(model_proto=model)):
        raise ValueError("pieces of this model cross blanks or line feeds; its texts can't be counted by parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        counts = PieceCounts(SentencePieceProcessor(model_proto=model))
        look_up, split = counts.__getitem__, _PRE_TOKENS.findall
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(text_col)], names=["text"])
            n = [sum(map(look_up, split(" " + x))) if x else 0 for part in text_slices([texts]) for x in part.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(into), into, pa.array(n, pa.int64()))

    rows = docs.withColumn(into, F.lit(None).cast("long"))
    return rows.mapInArrow(run, rows.schema)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizer_dir`` holds the model's file; by default the environment variable TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, model).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


ship_by_value(__name__)
