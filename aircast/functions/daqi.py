"""UK Daily Air Quality Index banding as plain column expressions.

A band is the first whose inclusive upper bound holds the value; lower bounds are
not consulted, so 11.5 is band 2 and any negative value is band 1. NULL is band 1
and NaN (which Spark orders above every number) falls through to band 10.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inclusive upper bounds in µg/m³ of PM2.5 DAQI bands 1 to 9; above 70 is band 10.
PM25_UPPER_BOUNDS = (11, 23, 35, 41, 47, 53, 58, 64, 70)

# DAQI label of each band: 1-3 Low, 4-6 Moderate, 7-9 High, 10 Very High.
DAQI_LABELS = {1: "Low", 2: "Low", 3: "Low", 4: "Moderate", 5: "Moderate", 6: "Moderate",
               7: "High", 8: "High", 9: "High", 10: "Very High"}


def daqi_band(value: Column, upper_bounds=PM25_UPPER_BOUNDS) -> Column:
    """Band index 1..len(upper_bounds)+1 as a chained CASE expression."""
    expr = F.when(value.isNull(), F.lit(1))
    for index, bound in enumerate(upper_bounds, start=1):
        expr = expr.when(value <= F.lit(float(bound)), F.lit(index))
    return expr.otherwise(F.lit(len(upper_bounds) + 1)).cast("int")


def daqi_label(band: Column) -> Column:
    """Label of a band index; NULL for anything outside 1..10."""
    expr = None
    for index, label in DAQI_LABELS.items():
        expr = (F.when(band == index, F.lit(label)) if expr is None
                else expr.when(band == index, F.lit(label)))
    return expr


def daqi_struct(value: Column, upper_bounds=PM25_UPPER_BOUNDS) -> Column:
    """``struct<band:int,label:string>`` for a forecast value."""
    band = daqi_band(value, upper_bounds)
    return F.struct(band.alias("band"), daqi_label(band).alias("label"))


def band_from_scale(df: DataFrame, value_col: str, pollutant: str | None, scale: DataFrame,
                    out_band: str, out_label: str | None = None,
                    pollutant_col: str | None = None) -> DataFrame:
    """Band ``value_col`` with the rows of a band table (``pollutant, band, upper_ugm3, label``).

    The pollutant is a fixed name (``pollutant``) or, for long frames holding several
    pollutants, a column (``pollutant_col``). The band is the smallest band whose
    ``upper_ugm3`` is at least the value, else the band whose ``upper_ugm3`` is NULL.
    The band table is a fixed-size configuration table (ten rows per pollutant), folded
    into one array row per pollutant and broadcast, so the lookup is a per-row array
    search with no shuffle of ``df``.
    """
    table = scale if pollutant is None else scale.filter(F.col("pollutant") == pollutant)
    bounds = (table.groupBy(F.col("pollutant").alias("_pollutant")).agg(F.array_sort(F.collect_list(
        F.struct(F.col("band").cast("int").alias("band"),
                 F.col("upper_ugm3").alias("upper"),
                 F.col("label").alias("label")))).alias("_bands")))
    v = F.col(value_col)
    hits = F.filter(F.col("_bands"), lambda b: b["upper"].isNotNull() & (b["upper"] >= v))
    open_band = F.filter(F.col("_bands"), lambda b: b["upper"].isNull())
    first = F.coalesce(F.try_element_at(hits, F.lit(1)), F.try_element_at(open_band, F.lit(1)))
    key = F.col(pollutant_col) if pollutant_col else F.lit(pollutant)
    out = (df.withColumn("_pollutant", key)
           .join(F.broadcast(bounds), "_pollutant", "left")
           .withColumn(out_band, F.when(v.isNotNull(), first["band"])))
    if out_label:
        out = out.withColumn(out_label, F.when(v.isNotNull(), first["label"]))
    return out.drop("_bands", "_pollutant")
