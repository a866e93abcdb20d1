"""Helpers for higher-order array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A column expression referenced inside a lambda is evaluated again for
    every element; binding it first keeps array code linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def posexplode_rows(df: DataFrame, keep: list, array: Column, pos: str, value: str) -> DataFrame:
    """``df.select(*keep, posexplode(array))`` that evaluates ``array`` once.

    For a plain ``posexplode`` the optimizer infers a ``size(array) > 0``
    filter and pushes it below the projection that computes the array, so an
    expensive array (a whole document's annotation) would be computed twice.
    The outer variant infers nothing; the empty rows it adds are dropped
    right after the generator.
    """
    return df.select(*keep, F.posexplode_outer(array).alias(pos, value)).filter(F.col(pos).isNotNull())


def explode_rows(df: DataFrame, keep: list, array: Column, value: str) -> DataFrame:
    """``df.select(*keep, explode(array))`` that evaluates ``array`` once (see ``posexplode_rows``)."""
    return posexplode_rows(df, keep, array, "_pos", value).drop("_pos")
