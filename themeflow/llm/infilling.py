"""Turn texts into fill-in-the-middle examples, and back.

A text is cut at two of its tokens, and its parts are put in another order
with marks between them. All texts of a batch are one array of bytes: the cuts
give the output shift of each part, a cumulative sum spreads it to every byte,
and one scatter moves them all. The way back finds the marks and gathers the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeflow.llm.common import table
from themeflow.session import ship_package

#: Opens the prefix, the suffix and the middle of an output.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
#: Of a hundred texts so many are transformed; of a hundred of these, so many start with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20
#: Texts are moved in slices of about so many bytes, which bounds memory unless one text is longer.
SLICE_BYTES = 4 << 20

RESULT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of texts, with their bytes and the bounds of each text in them."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1)
        yield start, end, content[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        start = end


def marks(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all marks, and the texts that hold them."""
    letter = content[1:-1]
    at = np.flatnonzero((content[:-2] == PREFIX[0]) & (content[2:] == PREFIX[2]) & ((letter == PREFIX[1]) | (letter == SUFFIX[1]) | (letter == MIDDLE[1])))
    row = np.searchsorted(bounds, at, "right") - 1
    whole = at + MARK <= bounds[row + 1]
    return at[whole], row[whole]


def as_strings(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)).cast(pa.string())


def move(content: np.ndarray, starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """An array of ``size`` bytes with each part, from its start to the next one, moved to its target."""
    out = np.zeros(size, np.uint8)
    shifts = np.zeros(len(content) + 1, np.int64)
    # Parts without bytes share their start with the next part: the differences add up to the last one's shift.
    np.add.at(shifts, starts, np.diff(targets - starts, prepend=0))
    places = np.cumsum(shifts[:-1]) + np.arange(len(content))
    out[places] = content
    return out


def rearrange(content: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> pa.StructArray:
    """Cut texts and put their parts in order; ``draws`` has four random numbers a text: two cuts, whether, and which form."""
    first, last = bounds[:-1], bounds[1:]
    character = (content & 0xC0) != 0x80
    lower = content | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    token = character.copy()
    token[1:] &= ~(letter[1:] & letter[:-1])
    token[first[first < last]] = True
    at, before = np.flatnonzero(token), np.concatenate([[0], np.cumsum(token)])
    n = before[last] - before[first]
    units = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    place = lambda unit: np.where(unit < n, np.append(at, 0)[np.minimum(before[first] + unit, len(at))], last)
    cut, end = place(units[:, 0]), place(units[:, 1])
    plain = (n == 0) | (draws[:, 2] % 100 >= TRANSFORMED)
    plain[marks(content, bounds)[1]] = True
    turned = ~plain & (draws[:, 3] % 100 < SUFFIX_FIRST)

    out = np.concatenate([[0], np.cumsum(last - first + np.where(plain, 0, 3 * MARK))])
    start, prefix, middle, suffix = out[:-1], cut - first, end - cut, last - end
    # Where the content of each part begins in the output.
    to_prefix = start + np.where(plain, 0, np.where(turned, 2 * MARK + suffix, MARK))
    to_suffix = np.where(plain, start + prefix + middle, start + np.where(turned, MARK, 2 * MARK + prefix))
    to_middle = np.where(plain, start + prefix, start + 3 * MARK + prefix + suffix)
    parts = lambda *columns: np.stack(columns, axis=1).ravel()
    moved = move(content, parts(first, cut, end), parts(to_prefix, to_middle, to_suffix), int(out[-1]))
    for mark, target in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for i, byte in enumerate(mark):
            moved[target[~plain] - MARK + i] = byte

    chars = np.concatenate([[0], np.cumsum(character)])
    count = lambda a, b: pa.array(chars[b] - chars[a], mask=plain)
    form = pa.array(np.where(plain, "plain", np.where(turned, "spm", "psm")), pa.string())
    return pa.StructArray.from_arrays([pa.array(n), form, count(first, cut), count(cut, end), as_strings(moved, out)], fields=list(RESULT))


def restore(content: np.ndarray, bounds: np.ndarray, plain: np.ndarray) -> pa.Array:
    """The texts from which outputs were made."""
    at, row = marks(content, bounds)
    at = at[~plain[row]].reshape(-1, 3)  # each output that isn't plain has every mark once
    first, last = bounds[:-1].copy(), bounds[1:]
    made, turned = np.flatnonzero(~plain), content[at[:, 0] + 1] == SUFFIX[1]
    prefix, suffix = np.where(turned, at[:, 1], at[:, 0]) + MARK, np.where(turned, at[:, 0], at[:, 1]) + MARK
    prefix_end, suffix_end, middle = np.where(turned, at[:, 2], at[:, 1]), np.where(turned, at[:, 1], at[:, 2]), at[:, 2] + MARK

    out = np.concatenate([[0], np.cumsum(last - first - np.where(plain, 0, 3 * MARK))])
    # The source of each part, in the order of the text; a plain output is one part.
    source = np.stack([first, last, last], axis=1)
    size = np.stack([last - first, 0 * last, 0 * last], axis=1)
    source[made] = np.stack([prefix, middle, suffix], axis=1)
    size[made] = np.stack([prefix_end - prefix, last[made] - middle, suffix_end - suffix], axis=1)
    target = out[:-1, None] + np.cumsum(size, axis=1) - size
    shifts = np.zeros(int(out[-1]) + 1, np.int64)
    np.add.at(shifts, target.ravel(), np.diff((source - target).ravel(), prepend=0))
    return as_strings(content[np.cumsum(shifts[:-1]) + np.arange(int(out[-1]))], out)


def infill(texts: pa.Array, draws: pa.Array) -> pa.Array:
    numbers = np.frombuffer(b"".join(draws.to_pylist()), ">u4").astype(np.int64).reshape(-1, 4)
    done = [rearrange(content, bounds, numbers[a:b]) for a, b, content, bounds in slices(texts)]
    return pa.concat_arrays(done) if done else pa.array([], RESULT)


def restore_all(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    plain = np.array([form == "plain" for form in forms.to_pylist()], bool)
    done = [restore(content, bounds, plain[a:b]) for a, b, content, bounds in slices(outputs)]
    return pa.concat_arrays(done) if done else pa.array([], pa.string())


def infilled(text: Column, key: Column, seed: int = 1) -> Column:
    """``n`` tokens of each text, the ``form`` and ``output`` of its example, and the characters of its prefix and middle.

    Cuts and form depend on ``key`` and ``seed`` alone. Form ``psm`` has the
    prefix first and ``spm`` the suffix; ``plain`` is the text as it was, for
    empty and null texts, for those that hold a mark, and for a tenth of the others. A null key counts as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    make = F.arrow_udf(infill, "n long, form string, prefix_chars long, middle_chars long, output string")
    return make(text, F.unhex(F.substring(digest, 1, 32)))


def restored(output: Column, form: Column) -> Column:
    """The texts from which ``infilled`` made outputs."""
    return F.arrow_udf(restore_all, "string")(output, form)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with checksums of its example and of the text rebuilt from that."""
    ship_package(spark)
    made = table(spark, folder, "documents").select("doc_id", infilled(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
