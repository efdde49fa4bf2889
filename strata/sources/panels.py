"""Wide monthly panels: one row per region, one column per month.

A column is a month when its name is ``m_YYYY_MM_DD`` (a configurable pattern) with
a valid calendar date; every other column describes the region. The melt is a
``DataFrame.unpivot`` (an ``Expand`` inside one stage, no shuffle) that keeps empty
cells, because later frames count rows.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import clean_number
from ..operators.joins import broadcast_if_small

MONTH_PATTERN = r"^m_(\d{4})_(\d{2})_(\d{2})$"
ISO_MONTHS = r"^(\d{4})-(\d{2})-(\d{2})$"  # headings like 2020-01-31
REGION_KEYS = ("region_id", "region_name", "state_name")


def month_columns(columns: Sequence[str], pattern: str = MONTH_PATTERN) -> list[tuple[str, dt.date]]:
    """(column, date) for every column whose name is a valid month, in date order."""
    found = []
    rx = re.compile(pattern)
    for c in columns:
        m = rx.match(c)
        if not m:
            continue
        try:
            found.append((c, dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))))
        except ValueError:
            continue
    return sorted(found, key=lambda t: t[1])


def require_months(df: DataFrame, pattern: str = MONTH_PATTERN) -> list[tuple[str, dt.date]]:
    months = month_columns(df.columns, pattern)
    if not months:
        raise ValueError("panel has no month column (expected names like m_2020_01_31)")
    return months


def id_columns(df: DataFrame, pattern: str = MONTH_PATTERN) -> list[str]:
    month_names = {c for c, _ in month_columns(df.columns, pattern)}
    return [c for c in df.columns if c not in month_names]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _dates_literal(dates: Sequence[dt.date]) -> str:
    """One SQL expression for an array of date literals; Catalyst folds it to a constant."""
    return "array(" + ",".join(f"DATE'{d.isoformat()}'" for d in dates) + ")"


def _value_type(df: DataFrame, names: Sequence[str]) -> T.DataType:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return T.StringType() if any(isinstance(types[c], T.StringType) for c in names) else T.DoubleType()


def _cells(names: Sequence[str | None], data_type: T.DataType) -> str:
    target = "STRING" if isinstance(data_type, T.StringType) else "DOUBLE"
    return "array(" + ",".join(f"CAST({_quote(c)} AS {target})" if c else f"CAST(NULL AS {target})"
                               for c in names) + ")"


def melt_panel(df: DataFrame, value_name: str = "value", pattern: str = MONTH_PATTERN) -> DataFrame:
    """Wide panel to ``(id columns…, date, value)``, one row per region and month.

    Empty cells stay as rows; NaN, infinite and non-numeric cells become NULL. The
    month cells are exploded from one array built as a single SQL expression, which
    keeps planning cheap for panels with hundreds of month columns.
    """
    months = require_months(df, pattern)
    ids = id_columns(df, pattern)
    names = [c for c, _ in months]
    vtype = _value_type(df, names)
    long = df.select(*ids, F.expr(f"posexplode({_cells(names, vtype)}) AS (_pos, _cell)"))
    dates = F.expr(_dates_literal([d for _, d in months]))
    return long.select(*ids, F.element_at(dates, F.col("_pos") + 1).alias("date"),
                       clean_number(F.col("_cell"), vtype).alias(value_name))


def panel_ingest(home: DataFrame, rent: DataFrame, pattern: str = MONTH_PATTERN) -> DataFrame:
    """Both panels melted into one long table tagged with ``source`` home/rent."""
    h = melt_panel(home, pattern=pattern)
    r = melt_panel(rent, pattern=pattern)
    ids = [c for c in h.columns if c not in ("date", "value")]
    return (h.select(F.lit("home").alias("source"), *ids, "date", "value")
            .unionByName(r.select(F.lit("rent").alias("source"), *ids, "date", "value")))


def _trim_history(cleaned: Column, n_months: int, keep_last: int, carry: bool) -> Column:
    """The last ``keep_last`` of the cleaned cells; with ``carry`` the first kept cell holds
    the last usable value at or before it (what a forward fill would see there)."""
    start = n_months - keep_last
    if carry:
        first = F.try_element_at(F.filter(F.slice(cleaned, 1, start + 1), lambda x: x.isNotNull()), F.lit(-1))
    else:
        first = F.element_at(cleaned, start + 1)
    return F.concat(F.array(first), F.slice(cleaned, start + 2, keep_last - 1))


def joined_panel(home: DataFrame, rent: DataFrame, keys: Sequence[str] = REGION_KEYS,
                 pattern: str = MONTH_PATTERN, keep_last: int | None = None,
                 carry: bool = True) -> DataFrame:
    """Home panel with the same region's rent for each home month, long form.

    The join runs on the wide rows (one per region, the smallest form of the data) with
    NULL keys matching each other, and the melt then pairs every home month with the
    rent column of the same date. Rent-only regions and months add nothing; rent cells
    are neither filled nor shifted. The rent side is broadcast only when Catalyst sizes
    it below the broadcast bound; otherwise this is a shuffle join.

    ``keep_last`` keeps only the last months of each region (for jobs that read just
    the latest rows): the cut is made on the wide row, before the melt and the shuffle.
    With ``carry`` the first kept month holds the last usable value at or before it, so
    a forward fill over the kept rows sees the same values as over the full history.
    """
    h_months = require_months(home, pattern)
    r_by_date = dict((d, c) for c, d in require_months(rent, pattern))
    keys = list(keys)
    missing = [k for k in keys if k not in home.columns or k not in rent.columns]
    if missing:
        raise ValueError(f"home and rent panels must share region columns {missing}")
    ids = id_columns(home, pattern)
    h_names = [c for c, _ in h_months]
    shared = [r_by_date[d] for _, d in h_months if d in r_by_date]
    h_type = _value_type(home, h_names)
    r_type = _value_type(rent, shared) if shared else T.DoubleType()
    h = home.select(*ids, F.expr(f"{_cells(h_names, h_type)} AS _home_cells"))
    r_cells = _cells([r_by_date.get(d) for _, d in h_months], r_type)
    r = rent.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.expr(f"{r_cells} AS _rent_cells"))
    cond = None
    for k in keys:
        c = h[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = h.join(broadcast_if_small(r), cond, "left")
    r_sql = "STRING" if isinstance(r_type, T.StringType) else "DOUBLE"
    joined = joined.select(*ids, "_home_cells", F.expr(
        f"coalesce(_rent_cells, array_repeat(CAST(NULL AS {r_sql}), {len(h_months)})) AS _rent_cells"))
    if keep_last is not None and 0 < keep_last < len(h_months):
        n = len(h_months)
        # Cells are cleaned in their own step, so each is parsed once though read twice.
        joined = joined.select(*ids, F.transform("_home_cells", lambda x: clean_number(x, h_type)).alias("_home_cells"),
                               F.transform("_rent_cells", lambda x: clean_number(x, r_type)).alias("_rent_cells"))
        joined = joined.select(*ids, _trim_history(F.col("_home_cells"), n, keep_last, carry).alias("_home_cells"),
                               _trim_history(F.col("_rent_cells"), n, keep_last, carry).alias("_rent_cells"))
        h_months = h_months[n - keep_last:]
        h_type = r_type = T.DoubleType()
    long = joined.select(*ids, F.expr("posexplode(arrays_zip(_home_cells, _rent_cells)) AS (_pos, _cell)"))
    dates = F.expr(_dates_literal([d for _, d in h_months]))
    return long.select(*ids, F.element_at(dates, F.col("_pos") + 1).alias("date"),
                       clean_number(F.col("_cell._home_cells"), h_type).alias("home_value"),
                       clean_number(F.col("_cell._rent_cells"), r_type).alias("rent_value"))


def last_month(df: DataFrame, pattern: str = MONTH_PATTERN) -> dt.date:
    """The latest month column of a wide panel."""
    return require_months(df, pattern)[-1][1]


def read_panel_csv(spark: SparkSession, path: str, id_types: dict[str, str] | None = None) -> DataFrame:
    """Read a headed wide panel CSV (file or folder).

    Headings in capitals such as ``RegionID`` or ``StateName`` become ``region_id`` and ``state_name``.
    Month cells stay text and are cleaned by the melt (a bad number becomes NULL);
    ``id_types`` casts region columns, by default ``region_id`` and ``size_rank`` to bigint.
    """
    from ..sinks import CSV_OPTIONS
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", False).csv(path)
    plain = [re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower() for name in df.columns]
    if len(set(plain)) == len(plain):
        df = df.toDF(*plain)
    types = id_types if id_types is not None else {"region_id": "bigint", "size_rank": "bigint"}
    for name, kind in types.items():
        if name in df.columns:
            df = df.withColumn(name, F.col(name).cast(kind))
    return df
