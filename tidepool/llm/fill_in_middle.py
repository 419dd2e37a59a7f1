"""Fill-in-middle examples from whole texts.

A text is cut twice, and its prefix, middle and suffix are set in another order
between sentinels, so that a model learns to write the middle last.  A document is
a piece table: spans over buffers that never change, one holding the text and one
each sentinel.  Cutting splits a span and an arrangement permutes spans; characters
are only copied when the output is written, and digests read the spans in turn.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

#: What stands before prefix, suffix and middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Order of the spans [prefix, middle, suffix, sentinel of prefix, of suffix, of middle] in each form's output.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Rows that a task arranges before it hands them on, which bounds the texts it holds.
ROWS = 500


class PieceTable:
    """Spans (buffer, start, stop) over byte buffers."""

    def __init__(self, buffers: list[bytes], spans: list[tuple[int, int, int]] | None = None):
        self.buffers = buffers
        self.spans = [(i, 0, len(b)) for i, b in enumerate(buffers)] if spans is None else spans

    def cut(self, span: int, *places: int) -> PieceTable:
        """The table with one of its spans split at offsets into its buffer, in ascending order."""
        buffer, start, stop = self.spans[span]
        ends = [start, *places, stop]
        return PieceTable(self.buffers, [*self.spans[:span], *((buffer, a, b) for a, b in zip(ends, ends[1:])), *self.spans[span + 1:]])

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        """The table with its spans in another order."""
        return PieceTable(self.buffers, [self.spans[i] for i in order])

    def __iter__(self) -> Iterator[memoryview]:
        return (memoryview(self.buffers[i])[start:stop] for i, start, stop in self.spans)

    def text(self) -> str:
        return b"".join(self).decode()

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self:
            digest.update(part)
        return digest.hexdigest()


def unit_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, first): where the units of a UTF-8 text begin, and whether each byte begins a character.

    A run of the letters A to Z in either case is one unit; so is every other character.
    """
    data = np.frombuffer(text, np.uint8)
    letter, first = (data | 32) - np.uint8(97) < 26, data & 0xC0 != 0x80
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[1:] & letter[:-1]
    return np.flatnonzero(first & ~inside), first


def arrange(docs: DataFrame, seed: str = "1", plain: int = 10, spm: int = 20, sentinels: tuple[str, str, str] = SENTINELS,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output, output_sha256) of each row; ``n`` counts the text's units.

    ``plain`` percent of the texts stay as they are, and ``spm`` percent of the others
    begin with the suffix; draws depend on ``seed`` and id alone.  Texts that hold a sentinel,
    empty texts and null ones (which count as empty) stay as they are.  Rows without an id share
    one draw, repeated rows get equal results, and other columns are ignored.
    """
    if len(set(sentinels)) < 3 or any(s.count(s[:1]) != 1 or s[0] != sentinels[0][0] for s in sentinels):
        raise ValueError("sentinels must differ and share a first character that stands nowhere else in them")
    marks = [s.encode() for s in sentinels]

    def example(key: int | None, text: str | None) -> tuple:
        data = (text or "").encode()
        starts, first = unit_starts(data)
        n, table = len(starts), PieceTable([data, *marks])
        digest = hashlib.sha256(f"{seed}:{'' if pd.isna(key) else key}".encode()).digest()
        one, two, keep, order = struct.unpack(">4I", digest[:16])
        if not data or keep % 100 >= 100 - plain or any(m in data for m in marks):
            table = PieceTable([data])
            return n, "plain", None, None, table.text(), table.sha256()
        ends = [*sorted((one % (n + 1), two % (n + 1)))]
        a, b = (int(starts[e]) if e < n else len(data) for e in ends)
        form = "spm" if order % 100 < spm else "psm"
        table = table.cut(0, a, b).arranged(FORMS[form])
        return n, form, int(first[:a].sum()), int(first[a:b].sum()), table.text(), table.sha256()

    columns = ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                out = pd.DataFrame([example(*row) for row in zip(part["key"], part["text"])], columns=columns)
                out[["prefix_chars", "middle_chars"]] = out[["prefix_chars", "middle_chars"]].astype("Int64")
                yield out.assign(id=part["id"].to_numpy())

    # The key is text, since pandas would turn a column of ids with a null into floats.
    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).alias("text"))
    types = dict(rows.dtypes)
    found = rows.mapInPandas(run, f"id {types['id']}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    return found.withColumnRenamed("id", id_col)


def restored(output: str, form: str, sentinels: tuple[str, str, str] = SENTINELS):
    """Column of the text that an output was made from, found from output and form alone."""
    marks = [s.encode() for s in sentinels]

    def original(text: str, form: str) -> str:
        if form == "plain":
            return text
        data, order, places = text.encode(), FORMS[form], []
        for i in order[::2]:
            at = data.index(marks[i - 3], places[-1] if places else 0)
            places += [at, at + len(marks[i - 3])]
        spans = PieceTable([data]).cut(0, *places[1:])
        return spans.arranged(tuple(order.index(i) for i in range(3))).text()

    @F.pandas_udf("string")
    def run(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(*row) for row in zip(outputs, forms)], dtype=object)

    return run(output, form)


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form and cuts of every row of ``documents``, with digests of the output and of the text restored from it."""
    made = arrange(read_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
