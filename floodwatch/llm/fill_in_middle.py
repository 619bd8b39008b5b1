"""Fill-in-the-middle training texts: a document's middle part moves to its end.

A text is a row of units (characters, or matches of a pattern), and both cuts are
given as ranks among them. An indexable skip list finds where they are: every link
of an express lane carries the units and the characters it jumps over, so going down
the lanes by accumulated widths reaches a rank exactly, and its place in the text
with it. Spark builds the new text from the two places.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FANOUT = 32  # links of one lane under a link of the next


def widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """The characters in each unit of a text, every one of them counted once.

    A unit ends where a match ends; what follows the last match is a unit of its own.
    """
    if unit is None:
        return np.ones(len(text), "int64")
    ends = [m.end() for m in unit.finditer(text) if m.end()]
    return np.diff(np.unique([0, *ends, len(text)]))


class SkipList:
    """Units in order, under express lanes whose links carry their widths."""

    def __init__(self, characters: np.ndarray):
        self.length = len(characters)
        self.lanes = [(np.ones(len(characters), "int64"), characters)]  # units and characters a link jumps over
        while len(self.lanes[-1][0]) > FANOUT:
            starts = np.arange(0, len(self.lanes[-1][0]), FANOUT)
            self.lanes.append(tuple(np.add.reduceat(lane, starts) for lane in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """How many characters lie before the unit of this rank."""
        link = characters = 0
        for units, own in reversed(self.lanes):
            link *= FANOUT
            ahead = np.cumsum(units[link : link + FANOUT])
            steps = int(np.searchsorted(ahead, rank, side="right"))
            if steps:
                rank -= int(ahead[steps - 1])
                characters += int(own[link : link + steps].sum())
                link += steps
        return characters


def cut_places(unit: str | None):
    """A pandas UDF from text and two random numbers to units, and to the characters before and in the middle."""

    @F.pandas_udf("n long, prefix_chars long, middle_chars long")
    def cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        pattern, rows = re.compile(unit) if unit else None, []
        for value, a, b in zip(text, one, other, strict=True):
            units = SkipList(widths(value, pattern))
            first, last = sorted((units.place(a % (units.length + 1)), units.place(b % (units.length + 1))))
            rows.append((units.length, first, last - first))
        return pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars"])

    return cuts


def fill_in_middle(documents: DataFrame, unit: str | None = None, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every text rearranged for infilling: prefix, suffix, then the middle to be written.

    Cuts and form depend on ``doc_id`` alone, so reruns agree; documents without an id
    all share one draw. ``form`` is ``psm``, ``spm`` (suffix first) or ``plain``: unchanged, also
    where a text is empty or null or already holds a marker. Columns: ``doc_id, n``
    (units), ``form, prefix_chars, middle_chars`` (null if plain) and ``text``.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), *[d.alias(f"draw{k}") for k, d in enumerate(draw)])
    cut = rows.withColumn("cut", cut_places(unit)("text", "draw0", "draw1")).select("*", "cut.*")
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    before, middle = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), before))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", before + middle + 1, F.length("text")))
    ending = F.concat(F.lit(MIDDLE), F.substring("text", before + 1, middle))
    shaped = F.when(F.col("form") == "psm", F.concat(prefix, suffix, ending)).when(F.col("form") == "spm", F.concat(suffix, prefix, ending))
    lengths = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return cut.withColumn("form", form).select("doc_id", "n", "form", *lengths, F.coalesce(shaped, "text").alias("text"))


def restored(text: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    rest, middle = F.substring_index(text, MIDDLE, 1), F.substring_index(text, MIDDLE, -1)

    def around(marker: str) -> tuple[Column, Column]:
        """What stands before and after the second marker, without the first one."""
        before = F.substring_index(rest, marker, 1)
        return F.substring(before, len(marker) + 1, 2**31 - 1), F.substring_index(rest, marker, -1)

    (prefix, suffix), (moved, start) = around(SUFFIX), around(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(start, middle, moved)).otherwise(text)
