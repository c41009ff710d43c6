import math

import numpy as np


def f32_ratio(a: int, b: int) -> float:
    return float(np.float32(np.float32(a) / np.float32(b)))


def norm(v):
    """Comparable form of a value: floats rounded to 6 places, structs as pairs."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        import datetime

        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(df_rows):
    return sorted((tuple(norm(x) for x in r) for r in df_rows), key=repr)
