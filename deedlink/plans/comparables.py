"""Comparable sales: what similar properties nearby sold for in the year before.

Only sales that differ in district, type, area or day can differ in their
comparables, and of those alike in all four only the first few can be anyone's
comparables. So sales are first reduced to such points, of which a district has a
bounded number however often its flats are sold. Points are then searched in
stretches of a year, each beside the stretch before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import deedlink.plans.comparables as _this
from deedlink.domain import SALE_ID
from deedlink.plans.linking import AREA, ENRICHED_SALES_SQL, enrich_sales_job
from deedlink.sinks.intermediate import stored

# Worker functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(_this)

MOST = 5
DAYS = 365
MARKET = ["PARTIAL_POSTCODE", "PROPERTY_TYPE"]
FOUND_SCHEMA = ("PARTIAL_POSTCODE string, PROPERTY_TYPE string, area int, day int, rank int, comparable_id string, "
                "comparable_area int, comparable_price double")


def nearest_earlier(area: np.ndarray, day: np.ndarray, order: np.ndarray, asked: np.ndarray, most: int,
                    days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sales nearest in area to each asked one, among those 1 to ``days`` days older: (asked row, rank, found row).

    Equal distances go by the later day, then the smaller ``order`` (whole numbers
    from 0). From its own area, every search moves outwards to the next area that
    occurs, all searches at a time, until it has ``most`` sales.
    """
    latest, n = int(day.max()), len(order) + 1
    areas, place = np.unique(area, return_inverse=True)
    width = latest - int(day.min()) + days + 2
    key = place * width + (latest - day)
    rows = np.lexsort((order, key))
    key = key[rows]
    reach = np.arange(most)
    left, right = place[asked], place[asked] + 1
    open_, count = np.arange(len(asked)), np.zeros(len(asked), np.int64)
    out = []
    while len(open_):
        own, day_now = area[asked[open_]], day[asked[open_]]
        gaps = np.stack([np.where(left >= 0, own - areas[np.maximum(left, 0)], np.inf),
                         np.where(right < len(areas), areas[np.minimum(right, len(areas) - 1)] - own, np.inf)])
        nearest = gaps.min(axis=0)
        found, valid = [], []
        for side, at in ((0, left), (1, right)):
            first = at * width + latest - day_now
            spots = np.searchsorted(key, first + 1)[:, None] + reach
            inside = spots < len(key)
            spots = np.minimum(spots, len(key) - 1)
            inside &= (key[spots] <= (first + days)[:, None]) & ((gaps[side] == nearest) & (nearest < np.inf))[:, None]
            found.append(rows[spots])
            valid.append(inside)
        found, valid = np.concatenate(found, axis=1), np.concatenate(valid, axis=1)
        rank = np.where(valid, (latest - day[found]) * n + order[found], np.iinfo(np.int64).max)
        best = np.argsort(rank, axis=1, kind="stable")[:, :most]
        kept = np.take_along_axis(valid, best, axis=1) & (count[open_][:, None] + reach < most)
        who, nth = np.nonzero(kept)
        out.append(np.stack([asked[open_][who], count[open_][who] + nth + 1, found[who, best[who, nth]]]))
        count[open_] += kept.sum(axis=1)
        left, right = left - (gaps[0] == nearest), right + (gaps[1] == nearest)
        going = (count[open_] < most) & ((left >= 0) | (right < len(areas)))
        open_, left, right = open_[going], left[going], right[going]
    return tuple(np.concatenate(out, axis=1)) if out else (np.empty(0, np.int64),) * 3


def search_stretch(points: pa.Table) -> pa.Table:
    """Comparables for the points of one market whose sales fall into the stretch, one search for each area and day."""
    area, day = (points[c].to_numpy().astype(np.int64) for c in ("area", "day"))
    order = pc.rank(points["id"].combine_chunks(), tiebreaker="first").to_numpy().astype(np.int64) - 1
    own = np.nonzero(points["own"].to_numpy(zero_copy_only=False))[0]
    _, first = np.unique(np.stack([area[own], day[own]]), axis=1, return_index=True)
    asked, rank, found = nearest_earlier(area, day, order, own[first], MOST, DAYS)
    asked, found = points.take(pa.array(asked)), points.take(pa.array(found))
    columns = [asked[c] for c in (*MARKET, "area", "day")]
    columns += [pa.array(rank, pa.int32()), found["id"], found["area"], found["price"]]
    return pa.table(columns, names=[c.split()[0] for c in FOUND_SCHEMA.split(", ")])


def comparable_sales(sales: DataFrame) -> DataFrame:
    """For each sale the five of the year before that are nearest in floor area, in its district and of its type.

    ``sales`` are enriched sales; repeated ones count once, and those without
    district, type, date, price or area take no part. Equally near sales go by
    the later date, then the smaller id.
    """
    known = sales.select(SALE_ID, *MARKET, F.col(AREA).alias("area"), F.unix_date("DATE_OF_TRANSFER").alias("day"),
                         "PRICE").dropna().filter("area > 0").distinct()
    known = stored(known, "comparable-input")
    alike = Window.partitionBy(*MARKET, "area", "day").orderBy(SALE_ID)
    points = known.withColumn("nth", F.row_number().over(alike)).filter(F.col("nth") <= MOST)
    stretch = F.floor(F.col("day") / DAYS)
    copies = F.explode(F.array(*[F.struct((stretch + later).alias("stretch"), F.lit(later == 0).alias("own"))
                                 for later in (0, 1)]))
    points = points.select(*MARKET, "area", "day", F.col(SALE_ID).alias("id"), F.col("PRICE").alias("price"),
                           copies.alias("c")).select("*", "c.*").drop("c")
    found = points.groupBy(*MARKET, "stretch").applyInArrow(search_stretch, FOUND_SCHEMA)
    return known.join(stored(found, "comparables"), [*MARKET, "area", "day"]).select(
        SALE_ID, "rank", "comparable_id", (F.col("comparable_area") - F.col("area")).alias("area_difference"),
        (F.col("comparable_price") / F.col("comparable_area")).alias("price_per_sqm"))


def comparable_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar earlier sales nearby for every sale, with their price per square metre."""
    return comparable_sales(enrich_sales_job(spark, data_dir))


# Every earlier sale of the market within the year, ranked.
COMPARABLE_SALES_SQL = f"""
WITH s AS (SELECT DISTINCT TRANSACTION_UNIQUE_IDENTIFIER AS id, PARTIAL_POSTCODE AS district, PROPERTY_TYPE AS kind,
                  DATE_OF_TRANSFER AS day, PRICE AS price, TOTAL_FLOOR_AREA AS area FROM ({ENRICHED_SALES_SQL})
           WHERE PARTIAL_POSTCODE IS NOT NULL AND DATE_OF_TRANSFER IS NOT NULL AND PRICE IS NOT NULL
             AND TOTAL_FLOOR_AREA > 0),
p AS (SELECT a.id, b.id AS other, b.area - a.area AS difference, b.price / b.area AS price_per_sqm,
             row_number() OVER (PARTITION BY a.id ORDER BY abs(b.area - a.area), b.day DESC, b.id) AS rank
      FROM s a JOIN s b ON a.district = b.district AND a.kind = b.kind AND a.day - b.day BETWEEN 1 AND 365)
SELECT id AS TRANSACTION_UNIQUE_IDENTIFIER, CAST(rank AS INTEGER) AS rank, other AS comparable_id,
       difference AS area_difference, price_per_sqm FROM p WHERE rank <= 5
"""
