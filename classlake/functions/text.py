"""Small per-value Python helpers, run as Arrow-batched pandas UDFs.

Spark has no built-in Unicode normalisation.  Each helper works on one value at a time inside a vectorised
batch; the surrounding jobs stay Spark plans.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _squash_name(v):
    if v is None:
        return None
    return " ".join(unicodedata.normalize("NFC", v).split())


@F.pandas_udf(StringType())
def nfc_squash(names: pd.Series) -> pd.Series:
    """Unicode NFC, trimmed, inner white-space runs replaced by one space."""
    return names.map(_squash_name, na_action="ignore")


# Ship these helpers to the Python workers by value, so executors do not need
# this package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
