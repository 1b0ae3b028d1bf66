"""Arrow (pandas) UDFs over the special functions.

These finish test statistics on aggregated rows, or score rows in Arrow
batches where a query returns one value per row.  They never see raw rows
one at a time.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabsight.functions import special

# Ship the library's code inside pickled UDFs, so executors need no copy of
# the package on their path.
cloudpickle.register_pickle_by_value(sys.modules["tabsight"])


def _series(values, index) -> pd.Series:
    return pd.Series(values, index=index, dtype="float64")


@F.pandas_udf(DoubleType())
def _norm_cdf(x: pd.Series) -> pd.Series:
    return _series(special.norm_cdf(x.to_numpy(dtype=float, na_value=float("nan"))), x.index)


@F.pandas_udf(DoubleType())
def _norm_sf(x: pd.Series) -> pd.Series:
    return _series(special.norm_sf(x.to_numpy(dtype=float, na_value=float("nan"))), x.index)


@F.pandas_udf(DoubleType())
def _norm_ppf(p: pd.Series) -> pd.Series:
    return _series(special.norm_ppf(p.to_numpy(dtype=float, na_value=float("nan"))), p.index)


@F.pandas_udf(DoubleType())
def _t_sf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _series(special.t_sf(t.to_numpy(dtype=float, na_value=float("nan")),
                                df.to_numpy(dtype=float, na_value=float("nan"))), t.index)


@F.pandas_udf(DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return _series(special.t_two_sided(t.to_numpy(dtype=float, na_value=float("nan")),
                                       df.to_numpy(dtype=float, na_value=float("nan"))), t.index)


@F.pandas_udf(DoubleType())
def _t_ppf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _series(special.t_ppf(p.to_numpy(dtype=float, na_value=float("nan")),
                                 df.to_numpy(dtype=float, na_value=float("nan"))), p.index)


@F.pandas_udf(DoubleType())
def _f_sf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _series(special.f_sf(f.to_numpy(dtype=float, na_value=float("nan")),
                                d1.to_numpy(dtype=float, na_value=float("nan")),
                                d2.to_numpy(dtype=float, na_value=float("nan"))), f.index)


@F.pandas_udf(DoubleType())
def _chi2_sf(x: pd.Series, k: pd.Series) -> pd.Series:
    return _series(special.chi2_sf(x.to_numpy(dtype=float, na_value=float("nan")),
                                   k.to_numpy(dtype=float, na_value=float("nan"))), x.index)


@F.pandas_udf(DoubleType())
def _binom_pmf(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return _series(special.binom_pmf(k.to_numpy(dtype=float), n.to_numpy(dtype=float),
                                     p.to_numpy(dtype=float)), k.index)


@F.pandas_udf(DoubleType())
def _binom_cdf(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return _series(special.binom_cdf(k.to_numpy(dtype=float), n.to_numpy(dtype=float),
                                     p.to_numpy(dtype=float)), k.index)


@F.pandas_udf(DoubleType())
def _binom_sf(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return _series(special.binom_sf_inclusive(k.to_numpy(dtype=float), n.to_numpy(dtype=float),
                                              p.to_numpy(dtype=float)), k.index)


@F.pandas_udf(DoubleType())
def _sw_p(w: pd.Series, n: pd.Series) -> pd.Series:
    return _series(special.sw_p_value(w.to_numpy(dtype=float, na_value=float("nan")),
                                      n.to_numpy(dtype=float, na_value=float("nan"))), w.index)


@F.pandas_udf(StructType([StructField("a_n", DoubleType()), StructField("a_n1", DoubleType()),
                            StructField("phi", DoubleType())]))
def _sw_ends(n: pd.Series, m_n: pd.Series, m_n1: pd.Series, ssm: pd.Series) -> pd.DataFrame:
    a_n, a_n1, phi = special.sw_end_weights(n.to_numpy(dtype=float), m_n.to_numpy(dtype=float),
                                            m_n1.to_numpy(dtype=float), ssm.to_numpy(dtype=float))
    return pd.DataFrame({"a_n": a_n, "a_n1": a_n1, "phi": phi}, index=n.index)


def _d(c: Column) -> Column:
    return c.cast("double")


def norm_cdf(x: Column) -> Column:
    return _norm_cdf(_d(x))


def norm_sf(x: Column) -> Column:
    return _norm_sf(_d(x))


def norm_ppf(p: Column) -> Column:
    return _norm_ppf(_d(p))


def norm_pdf(x: Column) -> Column:
    """Standard normal density as a native expression."""
    return F.exp(-0.5 * _d(x) * _d(x)) / F.lit((2.0 * 3.141592653589793) ** 0.5)


def t_sf(t: Column, df: Column) -> Column:
    return _t_sf(_d(t), _d(df))


def t_cdf(t: Column, df: Column) -> Column:
    return _t_sf(-_d(t), _d(df))


def t_two_sided(t: Column, df: Column) -> Column:
    return _t_two_sided(_d(t), _d(df))


def t_ppf(p: Column, df: Column) -> Column:
    return _t_ppf(_d(p), _d(df))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    return _f_sf(_d(f), _d(d1), _d(d2))


def chi2_sf(x: Column, k: Column) -> Column:
    return _chi2_sf(_d(x), _d(k))


def binom_pmf(k: Column, n: Column, p: Column) -> Column:
    return _binom_pmf(_d(k), _d(n), _d(p))


def binom_cdf(k: Column, n: Column, p: Column) -> Column:
    return _binom_cdf(_d(k), _d(n), _d(p))


def binom_sf(k: Column, n: Column, p: Column) -> Column:
    """P(X >= k)."""
    return _binom_sf(_d(k), _d(n), _d(p))


def shapiro_p(w: Column, n: Column) -> Column:
    return _sw_p(_d(w), _d(n))


def shapiro_end_weights(n: Column, m_n: Column, m_n1: Column, ssm: Column) -> Column:
    """Struct (a_n, a_n1, phi) of Royston's extreme weights and middle scale."""
    return _sw_ends(_d(n), _d(m_n), _d(m_n1), _d(ssm))


Z_975 = 1.959963984540054
# Two-sided 95% standard normal critical value, used for Wald intervals.
