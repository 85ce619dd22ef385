"""Predicates and labels over the place hierarchy of the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow import schema as S


def is_world_row(country: str = S.COUNTRY, marker: str = S.WORLD_TOTAL_MARKER) -> Column:
    """True on world-total rows. The comparison is exact, so 'worldwide' is a place."""
    return F.col(country) == F.lit(marker)


def is_part_row(
    country: str = S.COUNTRY,
    confirmed: str = S.CONFIRMED_CHANGE,
    deaths: str = S.DEATHS_CHANGE,
    marker: str = S.WORLD_TOTAL_MARKER,
) -> Column:
    """True on rows the cleaning keeps, whatever their date.

    A row is kept when it names a country that is not the world-total marker
    and both daily changes are present and not negative. A NULL or negative
    value in either change drops the whole row, its other measure included.
    """
    c, cc, dc = F.col(country), F.col(confirmed), F.col(deaths)
    return (
        c.isNotNull()
        & (c != F.lit(marker))
        & cc.isNotNull()
        & dc.isNotNull()
        & (cc >= 0)
        & (dc >= 0)
    )


def clean_report(updated: str = S.UPDATED, **names: str) -> Column:
    """True on dated rows the cleaning keeps (see :func:`is_part_row`)."""
    return F.col(updated).isNotNull() & is_part_row(**names)


def region_label(
    country: str = S.COUNTRY,
    admin1: str = S.ADMIN1,
    admin2: str = S.ADMIN2,
    separator: str = S.LABEL_SEPARATOR,
) -> Column:
    """The place label: the non-NULL levels joined by ', '.

    An empty string counts as a present level, so ``("X", "")`` gives
    ``"X, "``. A NULL country gives a NULL label, where a bare ``concat_ws``
    would silently start the label at the first subdivision.
    """
    return F.when(
        F.col(country).isNotNull(),
        F.concat_ws(separator, F.col(country), F.col(admin1), F.col(admin2)),
    )


def fill_coordinates(latitude: str = S.LATITUDE, longitude: str = S.LONGITUDE) -> dict[str, Column]:
    """NULL or NaN coordinates become 0, as the cleaning's numeric fill does."""
    return {
        latitude: F.coalesce(F.nanvl(F.col(latitude), F.lit(None).cast("double")), F.lit(0.0)),
        longitude: F.coalesce(F.nanvl(F.col(longitude), F.lit(None).cast("double")), F.lit(0.0)),
    }
