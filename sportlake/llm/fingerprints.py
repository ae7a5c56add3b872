"""Document fingerprints: the shingle hashes below a fixed fraction of all hash values.

The rule looks at each hash alone, so the fingerprint of a union is the union of
fingerprints, and the share of a short text that lies in a long one can be read
from the two sketches however unequal they are. The size of a fingerprint follows
the size of its text.

A short text may have few hashes below the fraction, or none. Its fingerprint then
goes on to the LEAST smallest hashes, and says how far it reaches. Two fingerprints
are compared only as far as both reach.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sportlake.llm import text as words

#: One of so many shingle hashes is kept, but at least LEAST of a text.
SCALE, LEAST = 8, 8
_FRACTION, _EVERYTHING = 2**32 // SCALE - 1, 2**32 - 1


def sketch(hashes: np.ndarray, reach: int = _EVERYTHING) -> np.ndarray:
    """How far the sketch reaches, then all hashes up to there in ascending order.

    `hashes` are the distinct 32-bit hashes of a text up to `reach`. Nothing is left of no hashes.
    """
    kept = hashes[: np.searchsorted(hashes, _FRACTION, side="right")]
    if len(kept) >= LEAST:
        reach = _FRACTION
    elif len(hashes) > LEAST or reach < _EVERYTHING:
        kept = hashes[:LEAST]
        reach = kept[-1]
    else:
        kept = hashes
    return np.concatenate([[reach], kept]).astype(np.uint32) if len(kept) else kept.astype(np.uint32)


def encode(kept: np.ndarray) -> str:
    return base64.b64encode(kept.astype("<u4").tobytes()).decode()


def decode(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), dtype="<u4")


def merged(fingerprints: list[str | None]) -> str:
    """The fingerprint of all the texts' shingles together."""
    sketches = [x for x in map(decode, fingerprints) if len(x)]
    reach = min((int(x[0]) for x in sketches), default=_EVERYTHING)
    hashes = words.distinct(np.concatenate([x[1:] for x in sketches] or [decode("")]))
    return encode(sketch(hashes[: np.searchsorted(hashes, reach, side="right")], reach))


def fingerprints(texts: list[str | None]) -> list[str]:
    """Fingerprint of each whole text; a null, empty or blank text has the empty one."""
    found: list[str] = []
    for a, b in words.batches(texts):
        hashes, bounds, *_ = words.hashed_words(texts[a:b])
        sets = (words.distinct((words.shingle_hashes(hashes[i:j]) >> np.uint64(32)).astype(np.uint32)) for i, j in zip(bounds[:-1], bounds[1:], strict=True))
        found += [encode(sketch(x)) for x in sets]
    return found


def likeness(one: str | None, other: str | None) -> float | None:
    """Estimated share of the smaller text's shingles that the other also has, from 0 to 1.

    Two texts without words are alike; one without words is unlike any other. None
    if a text is so short that it has no hash as far as the other's fingerprint reaches.
    """
    if (one or "") == (other or ""):
        return 1.0
    if not one or not other:
        return 0.0
    a, b = decode(one), decode(other)
    reach = min(a[0], b[0])
    a, b = (x[1:][x[1:] <= reach] for x in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b)) if len(a) and len(b) else None


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """A column of fingerprints."""
    return pd.Series(fingerprints(texts.tolist()), dtype=object)
