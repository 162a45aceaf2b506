"""Turn texts into fill-in-the-middle examples.

A text is cut at two random places into prefix, middle and suffix, and written so
that the middle comes last: a model that learns to continue such texts learns to
fill gaps. Cuts fall between characters, words or lines.

Every UTF-8 byte gets a class that says whether a character, a word or a line starts
there. A wavelet matrix over the classes of many texts counts the starts before any
byte, so both cuts are found by bisection on these counts, for all texts at once, and
only byte positions leave the Python workers.

Draws come from a hash of the row's key, so reruns agree. Texts that are null (taken as empty), empty, or
hold one of the marks stay as they are, as does a share of all others. Repeated rows give the same
example. Columns other than the key and the text are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketframe.llm.tables import read
from marketframe.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts left as they are, and of the others that begin with their suffix.
PLAIN, SUFFIX_FIRST = 10, 20

#: Bits of a byte's class.
CHARACTER, WORD, LINE = 4, 2, 1
#: The classes at which each unit starts.
UNITS = {"character": (4, 5, 6, 7), "word": (6, 7), "line": (5, 7)}
#: Bytes of text in one matrix; a longer text has one of its own.
MATRIX_BYTES = 1 << 22


def byte_classes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of each byte of ``raw``: texts end to end, which begin at ``starts``."""
    blank = (raw == 32) | (raw >= 9) & (raw <= 13)
    after_blank, after_break = np.ones(len(raw), bool), np.ones(len(raw), bool)
    after_blank[1:], after_break[1:] = blank[:-1], raw[:-1] == 10
    first = starts[starts < len(raw)]
    after_blank[first] = after_break[first] = True
    character = (raw & 0xC0) != 0x80
    return (CHARACTER * character + WORD * (character & after_blank & ~blank) + LINE * (character & after_break)).astype(np.uint8)


def find_cuts(raw: np.ndarray, ends: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text of ``raw``, which end at ``ends``: its units, those before each of two cuts, and the bytes before them.

    A draw modulo the number of units plus one is the number of units before a cut.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    matrix = WaveletMatrix(byte_classes(raw, starts), 3)

    def begun(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, at) for c in UNITS[unit])

    before = begun(starts)
    units = begun(ends) - before
    cuts = np.sort(draws % (units + 1)[:, None], axis=1)
    # the cut is where the next unit starts: the first byte up to which more units have begun than lie before the cut
    low, high = np.repeat(starts[:, None], 2, 1), np.repeat(ends[:, None], 2, 1)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        passed = begun(np.minimum(middle + 1, ends[:, None])) - before[:, None] > cuts
        high = np.where(open_ & passed, middle, high)
        low = np.where(open_ & ~passed, middle + 1, low)
    return units, cuts, np.where(cuts == 0, 0, low - starts[:, None])


_CUTS = "struct<units:bigint,prefix_units:bigint,middle_units:bigint,prefix_bytes:int,middle_bytes:int>"


def cut_column(text: Column, one: Column, other: Column, unit: str = "character") -> Column:
    """Where the two draws cut each text, in units and in bytes."""

    @arrow_udf(_CUTS)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *drawn in batches:
            draws = np.stack([d.to_numpy(zero_copy_only=False) for d in drawn], axis=1)
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            raw = np.frombuffer(data or b"", np.uint8)
            found, at = [], 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + MATRIX_BYTES, "right")) - 1)
                ends = offsets[at + 1 : to + 1] - offsets[at]
                units, cuts, places = find_cuts(raw[offsets[at] : offsets[to]], ends, draws[at:to], unit)
                found.append(np.column_stack([units, cuts[:, 0], cuts[:, 1] - cuts[:, 0], places[:, 0], places[:, 1] - places[:, 0]]))
                at = to
            columns = np.concatenate(found or [np.zeros((0, 5), np.int64)]).T
            names = ["units", "prefix_units", "middle_units", "prefix_bytes", "middle_bytes"]
            types = [pa.int64()] * 3 + [pa.int32()] * 2
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return cut(text, one, other)


def examples(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "character", seed: int = 1,
             plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One example per row of ``docs``: (key, units, form, prefix_units, middle_units, output).

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, where the counts of units are null.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"), digest.alias("_digest"))
    cut = rows.withColumn("_cut", cut_column(F.col("_text"), draw(0), draw(1), unit))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("_text", F.lit(mark))
    form = (
        F.when((F.col("_text") == "") | marked | (draw(2) % 100 >= 100 - plain), "plain")
        .when(draw(3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    raw, first, second = F.col("_text").cast("binary"), F.col("_cut.prefix_bytes"), F.col("_cut.middle_bytes")
    prefix = F.substring(raw, F.lit(1), first).cast("string")
    middle = F.substring(raw, first + 1, second).cast("string")
    suffix = F.substring(raw, first + second + 1, F.octet_length("_text")).cast("string")
    p, s, m = map(F.lit, (PREFIX, SUFFIX, MIDDLE))
    output = (
        F.when(F.col("form") == "plain", F.col("_text"))
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle))
        .otherwise(F.concat(p, prefix, s, suffix, m, middle))
    )
    counted = lambda name: F.when(F.col("form") != "plain", F.col(f"_cut.{name}")).alias(name)
    return cut.withColumn("form", form).select(
        F.col("_key").alias(key), F.col("_cut.units").alias("units"), "form", counted("prefix_units"), counted("middle_units"), output.alias("output")
    )


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that an example was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = lambda of, mark, n: F.split_part(of, F.lit(mark), F.lit(n))
    start, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    psm = F.concat(part(part(start, SUFFIX, 1), PREFIX, 2), middle, part(start, SUFFIX, 2))
    spm = F.concat(part(start, PREFIX, 2), middle, part(part(start, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's example, and of the text restored from it."""
    made = examples(read(spark, data_dir, "documents"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
