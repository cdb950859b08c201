"""Fill-in-the-middle training texts: a document's lines rearranged so that a model learns to fill gaps.

A text is cut at two line ends into prefix, middle and suffix. The middle moves
to the end, behind markers, so that it is predicted from both sides. Whole
columns are cut at once: Arrow splits all texts of a batch into one flat column
of lines, gives each line its number within its text, selects the lines of each
part by that number and joins them again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7
MARKERS = ("<P>", "<S>", "<M>")
BYTES_AT_ONCE = 32 << 20

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def draws(key: Column, seed: int, count: int) -> list[Column]:
    """`count` repeatable random numbers below 2^32 for each key, from its SHA-256 digest. A null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def pieces_of(batch: pa.RecordBatch, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """`batch` in runs of rows whose texts have about `size` bytes, or one row where a text is longer."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def cut_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of lines of each text, and its three parts: lines up to the lower cut, up to the higher one, the rest.

    A line includes its line feed. The cuts are taken modulo the number of lines plus one.
    """
    split = pc.split_pattern(texts, "\n")
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    parent = pc.list_parent_indices(split).to_numpy()
    starts = np.cumsum(sizes) - sizes
    ordinal = np.arange(len(parent)) - starts[parent]
    flat = pc.list_flatten(split)
    last = ordinal == sizes[parent] - 1
    # What follows the last line feed is a line only if it is not empty.
    tail = pc.binary_length(flat.take(pa.array(starts + sizes - 1))).to_numpy(zero_copy_only=False)
    lines = sizes - (tail == 0)
    feeds = pc.if_else(pa.array(last), pa.scalar("", flat.type), pa.scalar("\n", flat.type))
    flat = pc.binary_join_element_wise(flat, feeds, pa.scalar("", flat.type))
    low, high = np.sort([first % (lines + 1), second % (lines + 1)], axis=0)
    parts = []
    for begin, end in ((np.zeros_like(low), low), (low, high), (high, sizes)):
        chosen = flat.filter(pa.array((ordinal >= begin[parent]) & (ordinal < end[parent])))
        offsets = pa.array(np.concatenate([[0], np.cumsum(end - begin)]), pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, chosen), pa.scalar("", flat.type)))
    return lines, parts


def fill_in_middle(documents: DataFrame, seed: int = SEED, percent: int = 100, suffix_first_percent: int = 50,
                   markers: Sequence[str] = MARKERS) -> DataFrame:
    """(doc_id, n_lines, form, prefix_chars, middle_chars, output) for every document.

    form is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or
    `plain`, where the output is the text as it was: `100 - percent` per cent
    of the documents, all empty or null texts, and texts that hold a marker and
    could not be told apart again. The lengths, in characters, are null then.
    Cuts and form depend on `seed` and doc_id alone; repeated rows come out
    equal, and rows without doc_id share their draws.
    """
    before_prefix, before_suffix, before_middle = markers
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains(text, F.lit(marker))
    first, second, third, fourth = draws(F.col("doc_id"), seed, 4)
    form = (F.when((text == "") | marked | (third % 100 >= percent), PLAIN)
            .when(fourth % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    drawn = documents.select("doc_id", text.alias("text"), form.alias("form"), first.alias("first"), second.alias("second"))

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces_of(whole)):
            texts, form = batch.column("text"), batch.column("form")
            lines, (prefix, middle, suffix) = cut_lines(texts, *[batch.column(c).to_numpy() for c in ("first", "second")])
            prefix_first = pc.binary_join_element_wise(before_prefix, prefix, before_suffix, suffix, before_middle, middle, "")
            suffix_first = pc.binary_join_element_wise(before_suffix, suffix, before_prefix, prefix, before_middle, middle, "")
            plain = pc.equal(form, PLAIN)
            output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, PREFIX_FIRST), prefix_first, suffix_first))
            chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lines), form, *chars, output],
                                             ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_lines long, form string, prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(rearrange, schema)


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that `fill_in_middle` rearranged."""
    parts = F.split(output, "|".join(rf"\Q{marker}\E" for marker in markers))
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(documents: DataFrame) -> DataFrame:
    """How each document was rearranged, with the digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(documents)
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
