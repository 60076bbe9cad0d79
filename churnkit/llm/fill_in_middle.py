"""Fill-in-the-middle: texts rearranged so that a model learns to fill a gap.

A text is cut twice, at places drawn from a hash of its key, and its pieces are
put out of order behind the marks ``<P>`` (prefix), ``<S>`` (suffix) and ``<M>``
(middle). Pieces move as blocks, so one array per batch says how far each byte
travels: the change of that distance is noted at every cut and summed up, and a
single scatter then builds all outputs of the batch. The way back reads the
marks, builds the same kind of array and gathers the bytes.

A null text counts as empty. Texts that are empty or already hold a mark stay
plain, as does a share of the others. A null key is drawn for like an empty one,
and rows with equal keys are cut by the same draws.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import text_slices
from churnkit.session import ensure_package_on_workers

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_MARKS = {"P": b"<P>", "S": b"<S>", "M": b"<M>"}
#: Pieces (0 prefix, 1 middle, 2 suffix) in the order of each form's output.
_ORDER = {PREFIX_FIRST: (0, 2, 1), SUFFIX_FIRST: (2, 0, 1)}
_NAMES = "PMS"


def _draws(key: str, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the hash of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _shifts(n: int, starts: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """For each of ``n`` bytes the shift of its block; blocks begin at ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts.ravel(), np.diff(shift.ravel(), prepend=0))
    return np.cumsum(change[:-1])


def _layout(lengths: np.ndarray, forms: np.ndarray, begin: np.ndarray):
    """Where each piece and each mark of the rows begins in the output.

    ``lengths`` has a row for each text with the bytes of prefix, middle and suffix.
    """
    pieces = begin[:, None] + np.cumsum(lengths, axis=1) - lengths
    marks = np.zeros_like(pieces)
    for form, order in _ORDER.items():
        rows = np.flatnonzero(forms == form)
        at = begin[rows]
        for piece in order:
            marks[rows, piece] = at
            pieces[rows, piece] = at + 3
            at = at + 3 + lengths[rows, piece]
    return pieces, marks


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _joined(parts: list[pa.Array]) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def rearrange(texts: pa.Array, forms: pa.Array, first_cut: pa.Array, second_cut: pa.Array) -> pa.Array:
    """The rearranged texts; cuts count code points."""
    all_forms = np.asarray(forms.to_pylist(), object)
    all_cuts = np.stack([first_cut.to_numpy(False), second_cut.to_numpy(False)], axis=1).astype(np.int64)
    out = []
    for piece in text_slices(texts):
        rows = slice(piece.first, piece.first + len(piece))
        forms, n = all_forms[rows], len(piece.data)
        characters = np.append(np.flatnonzero((piece.data & 0xC0) != 0x80), n)
        begin, end = piece.offsets[:-1], piece.offsets[1:]
        cuts = characters[np.searchsorted(characters, begin)[:, None] + all_cuts[rows]]
        bounds = np.column_stack([begin, cuts, end])
        lengths = np.diff(bounds, axis=1)
        offsets = np.concatenate([[0], np.cumsum(lengths.sum(axis=1) + 9 * (forms != PLAIN))])
        places, marks = _layout(lengths, forms, offsets[:-1])
        data = np.empty(offsets[-1], np.uint8)
        data[np.arange(n) + _shifts(n, bounds[:, :3], places - bounds[:, :3])] = piece.data
        for i, name in enumerate(_NAMES):
            at = marks[forms != PLAIN, i]
            data[at[:, None] + np.arange(3)] = np.frombuffer(_MARKS[name], np.uint8)
        out.append(_strings(data, offsets))
    return _joined(out)


def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that ``rearrange`` was given."""
    all_forms = np.asarray(forms.to_pylist(), object)
    out = []
    for piece in text_slices(outputs):
        data, forms = piece.data, all_forms[piece.first:piece.first + len(piece)]
        begin, end = piece.offsets[:-1], piece.offsets[1:]
        moved = np.flatnonzero(forms != PLAIN)
        at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], list(b"PSM")))
        row = np.searchsorted(piece.offsets, at, "right") - 1
        at = at[np.isin(row, moved) & (at + 3 <= end[row])]
        if len(at) != 3 * len(moved):
            raise ValueError("a rearranged text must hold each mark once")
        at = at.reshape(-1, 3)
        sources = np.repeat(begin[:, None], 3, axis=1)
        lengths = np.zeros((len(piece), 3), np.int64)
        lengths[:, 0] = end - begin
        stops = np.column_stack([at[:, 1:], end[moved]])
        for form, order in _ORDER.items():
            same = forms[moved] == form
            for place, part in enumerate(order):
                if (data[at[same, place] + 1] != ord(_NAMES[part])).any():
                    raise ValueError(f"the marks of a text are not in the order of {form}")
                sources[moved[same], part] = at[same, place] + 3
                lengths[moved[same], part] = stops[same, place] - at[same, place] - 3
        offsets = np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])
        places = offsets[:-1, None] + np.cumsum(lengths, axis=1) - lengths
        n = int(offsets[-1])
        out.append(_strings(data[np.arange(n) + _shifts(n, places, sources - places)], offsets))
    return _joined(out)


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Add n (code points), form, prefix_chars, middle_chars and output.

    Columns of these names are replaced, all others stay.
    """
    ensure_package_on_workers(df.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    n = F.char_length(whole).cast("long")
    one, two, moved, order = _draws(key, seed)
    cuts = [F.pmod(one, n + 1), F.pmod(two, n + 1)]
    marked = F.contains(whole, F.lit("<P>")) | F.contains(whole, F.lit("<S>")) | F.contains(whole, F.lit("<M>"))
    form = (F.when((n == 0) | marked | (moved % 100 >= moved_percent), PLAIN)
            .when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    output = F.arrow_udf(rearrange, "string")(whole, form, F.least(*cuts), F.greatest(*cuts))
    return df.withColumns({
        "n": n, "form": form, "output": output,
        "prefix_chars": F.when(form != PLAIN, F.least(*cuts)),
        "middle_chars": F.when(form != PLAIN, F.greatest(*cuts) - F.least(*cuts))})


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    return F.arrow_udf(restore, "string")(F.col(output), F.col(form))
