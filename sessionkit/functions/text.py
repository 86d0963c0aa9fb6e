"""Device text folding, for spotting spellings of one device.

Spark has no Unicode normalisation function, so folding runs as an
Arrow-batched pandas UDF. Callers apply it to distinct device texts only,
after a JVM-side aggregation, so it touches a handful of rows per variant,
not one per event.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The UDF runs in Python workers; ship its code with the task so the workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(text: str | None) -> str | None:
    """NFC, outer white space removed, inner runs to one space, then lower case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


@F.pandas_udf(T.StringType())
def fold_device(texts: pd.Series) -> pd.Series:
    """``fold_text`` over an Arrow batch of device texts."""
    return texts.map(fold_text, na_action="ignore")
