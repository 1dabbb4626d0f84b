"""Stored tables as Parquet folders that loads append to, and declared catalog tables.

A loadable table is a base location plus a folder of loads, one partition
``load_id=<id>`` per load. Appending writes a new partition under a fresh id,
so readers never see a half-merged file and the rows a load added can be read
back by pruning to that partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroclimate.operators.ordering import range_count

LOAD_COLUMN = "load_id"

# Folders of the layout for lookups by station.
STATION_GROUPS = 64


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_path(loads_dir: str, load_id: str) -> str:
    return f"{loads_dir.rstrip('/')}/{LOAD_COLUMN}={load_id}"


def read_loadable(spark: SparkSession, base: DataFrame, loads_dir: str | None,
                  exclude_load: str | None = None) -> DataFrame:
    """The base rows plus every load appended under ``loads_dir``.

    ``exclude_load`` leaves out one load by id.
    """
    if not loads_dir or not path_exists(spark, loads_dir):
        return base
    loads = spark.read.parquet(loads_dir)
    if exclude_load is not None:
        loads = loads.where(F.col(LOAD_COLUMN) != F.lit(exclude_load))
    return base.unionByName(loads.select(*base.columns))


def append_load(df: DataFrame, loads_dir: str, load_id: str) -> tuple[DataFrame, int]:
    """Write ``df`` as load ``load_id``; return the rows as stored and the count the write saw."""
    obs = Observation(f"append_{load_id}")
    path = load_path(loads_dir, load_id)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), int(obs.get["rows"])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, key: Sequence[str],
                 location: str | None = None) -> bool:
    """Create ``name`` with its declared schema and key if absent; True when this call created it."""
    if spark.catalog.tableExists(name):
        return False
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{loc} "
              f"TBLPROPERTIES ('primary_key' = '{','.join(key)}')")
    return True


def table_key(spark: SparkSession, name: str) -> list[str]:
    """The key recorded with a table."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return [k for k in props.get("primary_key", "").split(",") if k]


def replace_rows(df: DataFrame, name: str) -> None:
    """Replace every row of a catalog table, keeping its definition (columns, key, location)."""
    table_cols = df.sparkSession.table(name).columns
    df.select(*table_cols).write.insertInto(name, overwrite=True)


def write_weather_layout(df: DataFrame, path: str, ranges: int | None = None) -> DataFrame:
    """Write daily weather rows partitioned by year and sorted by key within each file.

    Lookups by date or station-year then read one year's folder, and the
    Parquet min/max statistics of the sorted files let a station filter skip
    row groups. Rows are range-partitioned on (year, station_id, date) before
    the write, so a busy year or station is split over several files rather
    than landing in one task; ``ranges`` defaults to one for each advisory
    partition size. Returns the table as stored (with ``year``).
    """
    return _write_sorted(df.withColumn("year", F.year("date")), path, "year", ranges)


def station_group(station_id: Column) -> Column:
    """The folder of a station in the layout for lookups by station."""
    return F.pmod(F.xxhash64(station_id), F.lit(STATION_GROUPS)).cast("int")


def write_station_layout(df: DataFrame, path: str, ranges: int | None = None) -> DataFrame:
    """Write daily weather rows in folders of stations, sorted by station and date within each file.

    A lookup of one station reads one folder, and of that only the row groups that can hold its
    days. A busy station is split over several files. Returns the table as stored (with ``station_group``).
    """
    return _write_sorted(df.withColumn("station_group", station_group(F.col("station_id"))), path, "station_group", ranges)


def _write_sorted(df: DataFrame, path: str, folder: str, ranges: int | None) -> DataFrame:
    order = [folder, "station_id", "date"]
    (df.repartitionByRange(ranges or range_count(df), *order).sortWithinPartitions(*order)
       .write.mode("errorifexists").partitionBy(folder).parquet(path))
    return df.sparkSession.read.parquet(path)
