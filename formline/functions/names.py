"""Team-name keys that expose spelling variants.

The jobs compare team names exactly.  A name key folds the three ways one
club is commonly spelt differently -- Unicode composition, surrounding
white space and letter case -- so variants can be reported.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The functions here run inside Python tasks.  Ship this module's code with
# them, so executors need only PySpark, NumPy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _key(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_key)


def name_key(col: Column) -> Column:
    """NFC form, trimmed, lower-cased by full Unicode rules.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    helper; apply it to distinct names, not to every row.
    """
    return _name_key_udf(col)
