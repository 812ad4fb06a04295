"""Parsing of connector lists such as ``{DC, 50 kW, CHAdeMO, Status: Operative, Count:2},{AC, 22 kW, ...}``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeatlas.functions.parsing import to_decimal, to_whole_number
from chargeatlas.functions.text import canonical, clean, trimmed_upper, strip_label

OPERATIVE, INOPERATIVE, UNKNOWN = STATUSES = ("OPERATIVE", "INOPERATIVE", "UNKNOWN")
_GROUP_SEPARATOR = r"\},\{"


def split_connector_list(connector_list: Column | str) -> Column:
    """Split a connector list on ``},{``. The delimiter does not match if a space follows the comma."""
    return F.split(connector_list, _GROUP_SEPARATOR)


def strip_group_braces(raw_group: Column) -> Column:
    """Strip the surrounding spaces and braces from a connector group."""
    return F.btrim(F.trim(raw_group), F.lit("{}"))


def split_group_fields(text: Column) -> Column:
    """Split a connector group on commas. An embedded comma shifts all subsequent fields."""
    return F.split(text, ",")


@dataclass(frozen=True, eq=False)
class ConnectorGroup:
    """Typed accessors for the five comma-separated fields of a connector group. Missing fields are null."""

    fields: Column

    @property
    def current_type(self) -> Column:
        return clean(F.get(self.fields, 0))

    @property
    def power_kw(self) -> Column:
        """The power rating, rounded to the nearest kW."""
        return to_decimal(self.power_text, 19, 0).try_cast("long")

    @property
    def exact_power_kw(self) -> Column:
        return to_decimal(self.power_text, 21, 2)

    @property
    def connector_type(self) -> Column:
        return clean(F.get(self.fields, 2))

    @property
    def status(self) -> Column:
        return canonical(self.status_text)

    @property
    def is_operative(self) -> Column:
        """Whether the group is operative. Nearly all use the standard spelling, so a fast path skips normalisation."""
        return (F.get(self.fields, 3) == " Status: Operative") | (
            trimmed_upper(self.status_text) == OPERATIVE
        )

    @property
    def plug_count(self) -> Column:
        return to_whole_number(F.trim(self.count_text))

    @property
    def count_text(self) -> Column:
        return strip_label(F.get(self.fields, 4), "count:")

    @property
    def power_text(self) -> Column:
        return strip_label(F.get(self.fields, 1), "kw")

    @property
    def status_text(self) -> Column:
        return strip_label(F.get(self.fields, 3), "status:")


def parse_connector_groups(connector_list: Column | str) -> Column:
    """Parse a list into a non-null array of each group's fields, for per-station aggregation without exploding."""
    groups = F.transform(
        split_connector_list(connector_list),
        lambda raw_group: split_group_fields(strip_group_braces(raw_group)),
    )
    return F.coalesce(groups, F.array())


def filter_operative_groups(groups: Column) -> Column:
    """Filter the output of ``parse_connector_groups`` to operative groups."""
    return F.filter(groups, lambda fields: ConnectorGroup(fields).is_operative)


def array_sum(values: Column, sql_type: str = "long") -> Column:
    """Sum an array, skipping nulls. Return zero for an empty array and null on overflow."""
    zero = F.lit(0).cast(sql_type)
    return F.aggregate(
        values,
        zero,
        lambda total, value: F.try_add(total, F.coalesce(value, zero)).try_cast(
            sql_type
        ),
    )
