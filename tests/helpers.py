import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows(iterable):
    """Rows as a sorted list of normalised tuples (a multiset compare)."""
    return sorted((tuple(norm(v) for v in r) for r in iterable), key=_key)
