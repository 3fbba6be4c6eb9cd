"""Fill-in-the-middle: texts cut in three and rearranged, so that a model learns to fill gaps.

Cuts fall between units (a run of letters A-Z, or any other character). The
offsets at which a text's units end form a compressed set: each 65,536 offsets
have a container, which is a sorted array, a bitmap or a list of runs, whichever
is smallest, and the containers' sizes are summed up. The k-th end is then found
in its container alone, so both cuts are read off without a list of all units.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.workers import batch_column

#: Marks before the prefix, the suffix and the middle; texts that hold one stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged, and how many of those put the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20

CONTAINER = 1 << 16
#: Bytes of a container as an array (for each member), a bitmap, and runs (for each run).
ARRAY_BYTES, BITMAP_BYTES, RUN_BYTES = 2, CONTAINER // 8, 4
_BYTE_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


class ArrayContainer:
    """Sorted members."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class BitmapContainer:
    """One bit for each possible member, with the number of members before every byte."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(CONTAINER, np.uint8)
        bits[members] = 1
        self.octets = np.packbits(bits)
        self.before = np.cumsum(_BYTE_ONES[self.octets]) - _BYTE_ONES[self.octets]

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.octets[at : at + 1]))[k - self.before[at]])


class RunContainer:
    """First members of runs of neighbours, with the number of members before every run."""

    def __init__(self, starts: np.ndarray, before: np.ndarray):
        self.starts, self.before = starts.astype(np.uint16), before

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[at]) + k - int(self.before[at])


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container of sorted members below 65,536."""
    first = np.flatnonzero(np.append(True, np.diff(members) != 1))
    if RUN_BYTES * len(first) < min(ARRAY_BYTES * len(members), BITMAP_BYTES):
        return RunContainer(members[first], first)
    return ArrayContainer(members) if ARRAY_BYTES * len(members) <= BITMAP_BYTES else BitmapContainer(members)


class BoundarySet:
    """A compressed set of increasing offsets that finds its k-th member."""

    def __init__(self, offsets: np.ndarray):
        high = offsets // CONTAINER
        cuts = np.flatnonzero(np.diff(high)) + 1
        parts = np.split(offsets, cuts) if len(offsets) else []
        self.bases = [int(part[0]) // CONTAINER * CONTAINER for part in parts]
        self.containers = [container(part - base) for part, base in zip(parts, self.bases, strict=True)]
        self.totals = np.cumsum([len(part) for part in parts], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.totals[-1]) if len(self.totals) else 0

    def select(self, k: int) -> int:
        """The member that ``k`` others precede."""
        at = int(np.searchsorted(self.totals, k, "right"))
        return self.bases[at] + self.containers[at].select(k - (int(self.totals[at - 1]) if at else 0))


def unit_ends(text: str) -> BoundarySet:
    """Where the text's units end, in characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.zeros(len(codes) + 1, bool)
    letter[:-1] = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    return BoundarySet(np.flatnonzero(~(letter[:-1] & letter[1:])) + 1)


def cut_points(text: str | None, one: int, other: int) -> dict[str, int]:
    """Units of a text, and the characters before each of two cuts drawn by two random numbers."""
    ends = unit_ends(text or "")
    low, high = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    return {"n": len(ends), "low": ends.select(low - 1) if low else 0, "high": ends.select(high - 1) if high else 0}


def rearranged(text: Column, key: Column) -> Column:
    """A text as a training example that asks for its middle.

    ``key`` seeds the cuts and the form, so that equal keys give equal results;
    a null key counts as empty. Returns ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``. Form ``psm`` gives prefix, suffix, middle and ``spm`` suffix,
    prefix, middle, each after its mark. Form ``plain`` leaves the text as it is,
    with null lengths: a tenth of all texts, null and empty ones, and those that hold a mark.
    """
    digest = F.sha2(F.coalesce(key, F.lit("")), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    kind = pa.struct([(name, pa.int64()) for name in ("n", "low", "high")])
    text = F.coalesce(text, F.lit(""))
    cuts = batch_column(lambda rows: [cut_points(r["text"], r["one"], r["other"]) for r in rows], "struct<n:long,low:long,high:long>", kind,
                        F.struct(text.alias("text"), draws[0].alias("one"), draws[1].alias("other")))
    plain = (text == "") | text.rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (draws[2] % 100 >= REARRANGED)
    form = F.when(plain, "plain").when(draws[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")

    def build(cut: Column) -> Column:
        low, high = cut["low"].cast("int"), cut["high"].cast("int")
        prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), low))
        suffix = F.concat(F.lit(SUFFIX), F.substring(text, high + 1, F.length(text)))
        middle = F.concat(F.lit(MIDDLE), F.substring(text, low + 1, high - low))
        output = F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
        return F.struct(cut["n"].alias("n"), form.alias("form"), F.when(~plain, cut["low"]).alias("prefix_chars"),
                        F.when(~plain, cut["high"] - cut["low"]).alias("middle_chars"), output.alias("output"))

    return F.get(F.transform(F.array(cuts), build), F.lit(0))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` made ``output`` of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # the first is empty, since a mark comes first
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(F.get(parts, F.lit(2))), F.when(form == "psm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
