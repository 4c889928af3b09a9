"""Readers for the study's inputs and a distributed schema report.

The raw tables arrive as Parquet (one folder or file per table); the CSV
readers cover the published extract format, including listings whose free
text spans lines and holds doubled quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockwise.operators.cleaning import normalize_column_names
from blockwise.sources.split_csv import csv_scan_split

# Input table names.
COMPLAINTS = "complaints"
LISTINGS = "listings"
PRECINCT_AREAS = "precinct_areas"
ZONES = "zones"
ZONE_POPULATION = "zone_population"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps column pruning and predicate pushdown at the scan, so
    callers should select only the columns they need.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPLAINTS)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS)


def read_precinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRECINCT_AREAS)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONES)


def read_zone_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONE_POPULATION)


# --------------------------------------------------------------------------
# CSV scans


def csv_scan_infer(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """CSV with a header; types inferred in a distributed pass unless given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_scan_quoted(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """CSV with a header, quoted commas and doubled quotes (``""``) inside quotes."""
    reader = (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_scan_multiline(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Quoted CSV whose fields may hold newlines.

    Each file is read by one task; ``partitions`` spreads the rows out again for
    the stages that follow.  With a known schema, ``csv_scan_split`` reads large
    files in parallel.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.repartition(partitions) if partitions else df


def csv_scan_dates(
    spark: SparkSession,
    path: str,
    date_cols: Sequence[str],
    fmt: str = "MM/dd/yyyy",
) -> DataFrame:
    """Quoted CSV with the named text columns parsed to dates (bad text gives null)."""
    df = csv_scan_quoted(spark, path)
    return df.withColumns({c: F.try_to_date(F.col(c).cast("string"), fmt) for c in date_cols})


def csv_scan_headerless(
    spark: SparkSession, path: str, names: Sequence[str], column_type: str | None = None
) -> DataFrame:
    """CSV without a header; columns are named by position.

    Types are inferred unless ``column_type`` gives the one type of all columns.
    """
    if column_type:
        return spark.read.schema(", ".join(f"`{n}` {column_type}" for n in names)).csv(path)
    return spark.read.option("inferSchema", True).csv(path).toDF(*names)


# The complaint extract as published: its column names, which hold spaces, with their types.
PUBLISHED_COMPLAINTS = """
    CMPLNT_NUM bigint, ADDR_PCT_CD int, BORO_NM string, CMPLNT_FR_DT string, CMPLNT_FR_TM string,
    CMPLNT_TO_DT string, CMPLNT_TO_TM string, CRM_ATPT_CPTD_CD string, HADEVELOPT string, HOUSING_PSA string,
    JURISDICTION_CODE int, JURIS_DESC string, KY_CD int, LAW_CAT_CD string, LOC_OF_OCCUR_DESC string,
    OFNS_DESC string, PARKS_NM string, PATROL_BORO string, PD_CD int, PD_DESC string, PREM_TYP_DESC string,
    RPT_DT string, STATION_NAME string, SUSP_AGE_GROUP string, SUSP_RACE string, SUSP_SEX string,
    TRANSIT_DISTRICT int, VIC_AGE_GROUP string, VIC_RACE string, VIC_SEX string, X_COORD_CD int, Y_COORD_CD int,
    Latitude double, Longitude double, Lat_Lon string, `New Georeferenced Column` string, `Zip Codes` int,
    `Community Districts` int, `Borough Boundaries` int, `City Council Districts` int, `Police Precincts` int
"""


def read_published_complaints(spark: SparkSession, path: str) -> DataFrame:
    """The published complaint CSV with its types; spaces in column names become ``_``.

    Empty fields are null, quoted or not.  Fields may hold line breaks; large files
    are read by many tasks.
    """
    named = normalize_column_names(csv_scan_split(spark, path, PUBLISHED_COMPLAINTS))
    texts = [f.name for f in named.schema.fields if isinstance(f.dataType, T.StringType)]
    return named.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})


# --------------------------------------------------------------------------
# Schema report


def simple_type_name(dt: T.DataType) -> str:
    """Lower-case SQL name of a type: string, int, bigint, double, ..."""
    return dt.simpleString()


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position, name and type name.

    Only the schema is read; no job runs over the rows.
    """
    spark = df.sparkSession
    rows = [(i + 1, f.name, simple_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------
# Boundaries

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))
ZONE_PROPERTIES = "zone_id: int, ntaname: string, nta_code: string, boro_name: string"


def boundary_scan(spark: SparkSession, path: str, properties: str = ZONE_PROPERTIES) -> DataFrame:
    """Named polygons from GeoJSON: one row per feature with its ``properties`` and ``rings``.

    ``path`` holds FeatureCollections of Polygon and MultiPolygon features in WGS84.  All rings
    of a feature, outer ones and holes, come in file order; a point lies in the zone when
    it is inside an odd number of them.  Heights are left out; a feature without a geometry
    has no rings.
    """
    # coordinates are nested one level deeper in a MultiPolygon, so they are first read as text
    feature = f"struct<properties: struct<{properties}>, geometry: struct<type: string, coordinates: string>>"
    found = spark.read.schema(f"features array<{feature}>").option("multiLine", True).option("mode", "FAILFAST").json(path)
    of = found.select(F.explode("features").alias("f")).select("f.properties.*", "f.geometry")
    text, ring = F.col("geometry.coordinates"), "array<array<array<double>>>"
    polygons = F.when(F.col("geometry.type") == "MultiPolygon", F.from_json(text, f"array<{ring}>")).when(
        F.col("geometry.type") == "Polygon", F.array(F.from_json(text, ring))
    )
    rings = F.transform(F.flatten(polygons), lambda r: F.transform(r, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))
    return of.withColumn("rings", F.coalesce(rings, F.array().cast(RINGS))).drop("geometry")


def with_bounds(zones: DataFrame, rings_col: str = "rings") -> DataFrame:
    """Add ring and vertex counts and a bounding box computed from the rings."""
    pts = F.flatten(F.col(rings_col))
    return zones.withColumns(
        {
            "ring_count": F.size(rings_col).cast("int"),
            "vertex_count": F.size(pts).cast("int"),
            "xmin": F.array_min(F.transform(pts, lambda p: p["x"])),
            "xmax": F.array_max(F.transform(pts, lambda p: p["x"])),
            "ymin": F.array_min(F.transform(pts, lambda p: p["y"])),
            "ymax": F.array_max(F.transform(pts, lambda p: p["y"])),
        }
    )
