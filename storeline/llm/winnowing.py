"""Document fingerprints by winnowing.

Every run of 8 characters has a hash, and from each window of 4 such runs the
smallest hash is kept, the rightmost if there are several.  So any passage of
at least 11 characters that two texts share leaves a hash in both
fingerprints.  The positions of the kept hashes say where.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeline.llm.shingles import mix
from storeline.llm.tables import in_pieces, pass_few_texts

#: Characters in a run, and runs in a window.  Both are powers of two.  With runs of 4, long texts that have nothing to do with each other look alike.
RUN = 8
WINDOW = 4


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept 32-bit hashes in the order of the text, and their positions in code points.

    A text shorter than a run is hashed as a whole, one shorter than a window
    keeps one hash, and an empty text none.
    """
    h = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1))
    if not len(h):
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    width, factor = 1, 0x9E3779B97F4A7C15
    while width < RUN and len(h) > width:  # a run's hash comes from those of its halves
        h, width, factor = h[:-width] * np.uint64(factor) + h[width:], 2 * width, factor * factor % 2**64
    key = mix(h) >> np.uint64(32) << np.uint64(32) | np.uint64(0xFFFFFFFF) - np.arange(len(h), dtype=np.uint64)  # rightmost of equal hashes first
    if len(key) < WINDOW:
        key = key.min(keepdims=True)
    else:
        width = 1
        while width < WINDOW:
            key, width = np.minimum(key[:-width], key[width:]), 2 * width
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    return (key >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (key & np.uint64(0xFFFFFFFF))).astype(np.int32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of distinct hashes that two fingerprints have in common; 1 for two empty ones."""
    return _likeness(np.unique(a), np.unique(b))


def _likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The same for hashes that are distinct and in ascending order."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def fingerprint(hashes: np.ndarray) -> str:
    """Hashes in ascending order as text, about four characters for each.

    The text is base 64 of the steps from one hash to the next.  A step takes as
    many bytes as it needs, seven bits in each, the lowest first; all but its
    last byte have the eighth bit set.
    """
    steps = np.diff(hashes, prepend=np.uint32(0)).astype("<u8")
    data, used = steps & np.uint64(127), np.zeros((len(steps), 8), bool)
    used[:, 0] = True
    for k in range(1, 5):
        rest = steps >> np.uint64(7 * k)
        used[:, k] = more = rest > 0
        data |= (rest & np.uint64(127)) << np.uint64(8 * k) | more.astype(np.uint64) << np.uint64(8 * k - 1)
    return base64.b64encode(data.view(np.uint8).reshape(-1, 8)[used].tobytes()).decode()


def hashes_of(fingerprint: str) -> np.ndarray:
    """The hashes that a fingerprint holds, in ascending order."""
    data = np.frombuffer(base64.b64decode(fingerprint), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint32)
    starts = np.flatnonzero(np.concatenate([[True], data[:-1] < 128]))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    return np.cumsum(np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)).astype(np.uint32)


def compared_fingerprints(texts: DataFrame, base: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints of a text and of other texts in the same row, and how alike they are.

    ``others`` gives a name to each other text column.  Returns the columns of
    ``texts`` except the texts themselves, then fingerprint, positions, and for
    each name ``<name>_fingerprint`` and ``near_<name>``.  Positions are in the
    order of the fingerprint's hashes.  Null texts count as empty.
    """
    pass_few_texts(texts.sparkSession)
    columns = [base, *others.values()]
    kept = [f for f in texts.schema.fields if f.name not in columns]

    def hashed(text: str) -> tuple[str, np.ndarray, np.ndarray]:
        hashes, at = winnow(text)
        both = np.sort(hashes.astype(np.uint64) << np.uint64(32) | at.astype(np.uint64))
        hashes = (both >> np.uint64(32)).astype(np.uint32)
        return fingerprint(hashes), both.astype(np.uint32).astype(np.int32), hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, np.ndarray, np.ndarray]] = {}
        for batch in in_pieces(batches, base):
            prints, positions, rest = [], [], {name: ([], []) for name in others}
            for i in range(batch.num_rows):
                own, *compared = (batch[c][i].as_py() or "" for c in columns)
                # A text often comes again in the row that follows, so a row's hashes are kept until then.
                known = {t: known[t] if t in known else hashed(t) for t in {own, *compared}}
                text_print, at, distinct = known[own]
                prints.append(text_print)
                positions.append(at)
                for name, text in zip(others, compared):
                    rest[name][0].append(known[text][0])
                    rest[name][1].append(_likeness(distinct, known[text][2]))
            arrays = {f.name: batch[f.name] for f in kept} | {"fingerprint": pa.array(prints, pa.string()), "positions": pa.array(positions, pa.list_(pa.int32()))}
            for name, (other, near) in rest.items():
                arrays |= {f"{name}_fingerprint": pa.array(other, pa.string()), f"near_{name}": pa.array(near, pa.float64())}
            yield pa.RecordBatch.from_pydict(arrays)

    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "fingerprint string", "positions array<int>", *(f"{n}_fingerprint string, near_{n} double" for n in others)]
    return texts.mapInArrow(run, ", ".join(schema))
