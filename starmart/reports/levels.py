"""The nine sales rollup levels: three geographic levels crossed with three time levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVEL_COLUMNS = (
    "geo_level",
    "time_level",
    "region_name",
    "nation_name",
    "period_start",
)


def finest_grain_cell() -> Column:
    """Return the (region, nation, quarter) struct that determines a row's rollup groups."""
    return F.struct("region_name", "nation_name", "order_quarter")


def subtotals_of(cell: Column) -> Column:
    """Return a cell's nine rollup groups as an array of ``LEVEL_COLUMNS`` structs."""
    null_name = F.lit(None).cast("string")
    null_date = F.lit(None).cast("date")
    geo_levels = {
        "nation": (cell["region_name"], cell["nation_name"]),
        "region": (cell["region_name"], null_name),
        "all": (null_name, null_name),
    }
    time_levels = {
        "quarter": cell["order_quarter"],
        "year": F.trunc(cell["order_quarter"], "year"),
        "all": null_date,
    }
    groups = (
        (F.lit(geo_level), F.lit(time_level), *geo_names, period_start)
        for geo_level, geo_names in geo_levels.items()
        for time_level, period_start in time_levels.items()
    )
    return F.array(
        *(
            F.struct(*(v.alias(name) for v, name in zip(group, LEVEL_COLUMNS)))
            for group in groups
        )
    )
