"""Period arithmetic on MMYY strings.  Two-digit years are read as 20YY."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_sort_key(nsi_ot_per: Column) -> Column:
    """'YYYYMM' text that sorts chronologically (MMYY '0125' -> '202501')."""
    return F.concat(F.lit("20"), F.substring(nsi_ot_per, 3, 2), F.substring(nsi_ot_per, 1, 2))


def period_label(nsi_ot_per: Column) -> Column:
    """'YYYY-MM' of an MMYY period."""
    return F.concat(F.lit("20"), F.substring(nsi_ot_per, 3, 2), F.lit("-"), F.substring(nsi_ot_per, 1, 2))


def update_number(nsi_number: Column) -> Column:
    """Update number as an integer for ordering ('01' and '1' both give 1)."""
    return nsi_number.try_cast("int")


def stamp_columns(nsi_ot_per: Column, nsi_number: Column) -> dict[str, Column]:
    """The three period stamp columns every converted table carries after its data columns."""
    return {
        "ot_per_y": F.substring(nsi_ot_per, 3, 2),
        "ot_per_m": F.substring(nsi_ot_per, 1, 2),
        "ot_per_n": nsi_number,
    }
