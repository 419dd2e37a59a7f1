"""SentencePiece encoding and decoding of whole text columns.

Each task keeps a table of the distinct words it has met with their ids (see
``word_ids``), so a word is segmented once however often it occurs, and no row
leaves its task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.word_ids import MarkedPieces
from tidepool.sources.tables import read_table


#: Rows that a task encodes before it hands them on, which bounds the results it holds.
ROWS = 500


def text_of(table: MarkedPieces, ids: bytes) -> str:
    """The text that ids in bytes decode to."""
    return table.model.decode(np.frombuffer(ids, table.dtype).tolist())


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """(id, ids) of each row: ids as little-endian 32-bit bytes between the model's begin and end ids.

    A null text is the empty text: its begin and end ids alone.  With ``decoded``,
    a column of that name holds the text that the ids decode to, from the same pass.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = MarkedPieces(model)
        begin, end = (np.array([i], table.dtype).tobytes() for i in (table.model.bos_id(), table.model.eos_id()))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                out = pd.DataFrame({"id": part["id"], "ids": [begin + table.encode(t) + end for t in part["text"]]})
                yield out.assign(decoded=[text_of(table, i) for i in out["ids"]]) if decoded else out

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, ids binary" + ", decoded string" * decoded).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``; null ids give null."""
    @F.pandas_udf("string")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = MarkedPieces(model)
        for ids in parts:
            yield ids.map(lambda x: text_of(table, x), na_action="ignore")

    return encoded.withColumn("decoded", run("ids"))


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` with digests of their ids and of the text these decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = encode(read_table(spark, root, "documents"), model, decoded=True)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
