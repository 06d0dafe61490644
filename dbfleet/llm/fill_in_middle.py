"""Fill-in-the-middle form of training texts, assembled by a secondary sort.

A text is cut at two places into prefix, middle and suffix, which are written in another
order behind marks, so that a model learns to fill a gap.  The cuts and the form depend on
the document's key alone:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is; always for empty texts and those that hold a mark

Texts become pieces of at most ``CHUNK`` characters, keyed by document and place in the output.
Sorting the pieces within partitions lets a task write or digest outputs piece by piece, so
it never holds a whole text, however long.  ``restored`` sorts the pieces of the outputs again, by the
section that the marks name, which gives the original texts back.

A null text counts as empty and a null key as an empty one.  Repeated rows and keys are
documents of their own.  Other columns are not used, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from dbfleet.llm import textbytes as tb

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Where each mark's section stands in the original text.
SECTIONS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
CHUNK = 1 << 15
PLAIN_PERCENT = 10
SPM_PERCENT = 20  # of the others

# What identifies a document in a partition: the group it was dealt by, then its row.
DOCUMENT = ["_group", "_row"]
_DOCUMENT_FIELDS = [StructField(c, LongType()) for c in DOCUMENT]
# n, prefix_chars and middle_chars count characters (code points).
FORM = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
        StructField("middle_chars", LongType())]
PIECE = [StructField("position", IntegerType()), StructField("pieces", IntegerType()), StructField("mark", StringType()),
         StructField("piece", StringType())]


def _draw(key: Column, seed: int, k: int) -> Column:
    """The ``k``-th number of 32 bits that belongs to a document's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def with_form(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """``_key``, ``_text`` and for each document its form and the sizes of its sections (null if plain)."""
    body, size = F.col("_text"), F.col("n")
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text")).withColumn("n", F.length("_text").cast("long"))
    one, two, kind, order = (_draw(F.col("_key"), seed, k) for k in range(4))
    marked = body.contains(PREFIX) | body.contains(SUFFIX) | body.contains(MIDDLE)
    plain = (size == 0) | marked | (kind % 100 >= 100 - PLAIN_PERCENT)
    rows = rows.withColumn("form", F.when(plain, "plain").when(order % 100 < SPM_PERCENT, "spm").otherwise("psm"))
    one, two, cut = one % (size + 1), two % (size + 1), F.col("form") != "plain"
    return rows.select("_key", "_text", "n", "form", F.when(cut, F.least(one, two)).alias("prefix_chars"),
                       F.when(cut, F.abs(one - two)).alias("middle_chars"))


def _sections(text: str, form: str, a: int, b: int) -> list[tuple[str, str]]:
    """Marks and sections in the order of the output."""
    if form == "plain":
        return [("", text)]
    first = [(PREFIX, text[:a]), (SUFFIX, text[b:])]
    return [*(first if form == "psm" else first[::-1]), (MIDDLE, text[a:b])]


def output_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Pieces of every output, sorted by document and position within each partition.

    An output is its pieces end to end, each behind its ``mark`` (empty but for a section's first).
    """
    rows = with_form(docs, key, text, seed).withColumn("_group", F.xxhash64("_key", "_text"))
    schema = StructType([*_DOCUMENT_FIELDS, rows.schema["_key"], *FORM, *PIECE])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            of, position, pieces, marks, parts = [], [], [], [], []
            middles = batch["middle_chars"].to_pylist()
            for k, (body, form, a) in enumerate(zip(batch["_text"], batch["form"].to_pylist(), batch["prefix_chars"].to_pylist())):
                before = len(parts)
                for mark, section in _sections(body.as_py(), form, a, a + middles[k] if a is not None else None):
                    chunks = [section[c:c + CHUNK] for c in range(0, len(section), CHUNK)] or [""]
                    parts += chunks
                    marks += [mark] + [""] * (len(chunks) - 1)
                made = len(parts) - before
                of += [k] * made
                position += range(made)
                pieces += [made] * made
            at = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch["_group"].take(at), pa.array(row + np.array(of, np.int64)), *(batch[c].take(at) for c in arrow.names[2:-4]),
                *(pa.array(x, arrow.field(c).type) for c, x in zip(("position", "pieces", "mark", "piece"), (position, pieces, marks, parts)))],
                schema=arrow)
            row += len(batch)

    pieces = tb.bounded_batches(rows).mapInArrow(cut, schema)
    return pieces.repartition("_group").sortWithinPartitions(*DOCUMENT, "position")


def _strings(column: pa.Array) -> list[memoryview]:
    """UTF-8 bytes of each text of a column, not copied."""
    (texts,) = tb.text_slices(column, 1 << 62)
    data, at = memoryview(texts.data), texts.offsets.tolist()
    return [data[a:b] for a, b in zip(at[:-1], at[1:])]


def output_texts(pieces: DataFrame) -> DataFrame:
    """Whole outputs from sorted ``output_pieces``: the document's key, form and text."""
    schema = StructType([pieces.schema["_key"], pieces.schema["form"], StructField("text", StringType())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[str] = []
        for batch in batches:
            ends, texts = [], []
            for k, (position, count, mark, piece) in enumerate(zip(*(batch[c].to_pylist() for c in ("position", "pieces", "mark", "piece")))):
                parts += (mark, piece)
                if position == count - 1:
                    ends.append(k)
                    texts.append("".join(parts))
                    parts = []
            at = pa.array(ends, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["_key"].take(at), batch["form"].take(at), pa.array(texts, pa.string())], names=schema.names)

    return pieces.mapInArrow(join, schema)


def digested(pieces: DataFrame) -> DataFrame:
    """Append ``section`` and ``output_sha256`` to sorted ``output_pieces``.

    ``section`` is the place of a piece's section in the original text, as the marks read so far tell;
    the digest of an output stands in the row of its last piece.
    """
    schema = StructType([*pieces.schema.fields, StructField("section", IntegerType()), StructField("output_sha256", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, section = hashlib.sha256(), 0
        for batch in batches:
            sections, digests = [], []
            last = np.equal(batch["position"].to_numpy() + 1, batch["pieces"].to_numpy()).tolist()
            for mark, piece, end in zip(batch["mark"].to_pylist(), _strings(batch["piece"]) if len(batch) else [], last):
                section = SECTIONS.get(mark, section)
                digest.update(mark.encode())
                digest.update(piece)
                sections.append(section)
                digests.append(digest.hexdigest() if end else None)
                if end:
                    digest, section = hashlib.sha256(), 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sections, pa.int32()), pa.array(digests, pa.string())], names=schema.names)

    return pieces.mapInArrow(read, schema)


def restored(pieces: DataFrame) -> DataFrame:
    """One row for each document: its key, form, ``output_sha256`` and the restored text's digest.

    ``pieces`` come from ``digested``.  They lie in the right partitions already, so they are only sorted anew.
    """
    schema = StructType([pieces.schema["_key"], *FORM, StructField("output_sha256", StringType()), StructField("restored_sha256", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, seen, output = hashlib.sha256(), 0, None
        for batch in batches:
            ends, outputs, digests = [], [], []
            for k, (piece, count, found) in enumerate(zip(_strings(batch["piece"]) if len(batch) else [], batch["pieces"].to_pylist(), batch["output_sha256"].to_pylist())):
                digest.update(piece)
                seen, output = seen + 1, found or output
                if seen == count:
                    ends.append(k)
                    outputs.append(output)
                    digests.append(digest.hexdigest())
                    digest, seen = hashlib.sha256(), 0
            at = pa.array(ends, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c].take(at) for c in schema.names[:-2]), pa.array(outputs, pa.string()), pa.array(digests, pa.string())],
                                             names=schema.names)

    return pieces.sortWithinPartitions(*DOCUMENT, "section", "position").mapInArrow(read, schema)


def round_trip(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Form of every document with the digests of its output and of the text restored from that."""
    return restored(digested(output_pieces(docs, key, text, seed))).withColumnRenamed("_key", key)
