import math
from datetime import datetime, timezone


def norm(v):
    if isinstance(v, float):
        return "inf" if math.isinf(v) else round(v, 9)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
