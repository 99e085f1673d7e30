"""Values derived from where an export file lies and what it is called."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shop_from_dir(source_dir: Column | str, root: str, depth: int = 2) -> Column:
    """The folder name ``depth`` levels below ``root``: for root/orders/X/batch001 it is X.

    Null when the folder is not under the root or has fewer levels.
    """
    d = _col(source_dir)
    prefix = root.rstrip("/") + "/"
    relative = F.when(d.startswith(prefix), F.substring(d, len(prefix) + 1, 1 << 30))
    return F.try_element_at(F.split(relative, "/"), F.lit(depth))


def download_time(source_file: Column | str, year: int | Column, strict: bool = True) -> Column:
    """Download time from characters 13-20 of the file name (MMddHHmm) in the given year.

    With ``strict`` a name that does not form a valid time raises an error; otherwise it
    gives null.
    """
    f = _col(source_file)
    year_col = year if isinstance(year, Column) else F.lit(year)
    stamp = F.substring(f, 13, 8)
    ok = stamp.rlike(r"^[0-9]{8}$")
    ts = F.try_make_timestamp_ntz(
        year_col,
        F.substring(stamp, 1, 2).cast("int"),
        F.substring(stamp, 3, 2).cast("int"),
        F.substring(stamp, 5, 2).cast("int"),
        F.substring(stamp, 7, 2).cast("int"),
        F.lit(0),
    )
    value = F.when(ok, ts)
    if not strict:
        return value
    return F.when(
        value.isNull(),
        F.raise_error(F.concat(F.lit("file name has no valid download time: "), f)),
    ).otherwise(value)
