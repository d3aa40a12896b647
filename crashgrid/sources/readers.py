"""Readers.

* The crash export arrives as CSV text or as a Parquet copy of it; either
  way every field stays text, blanks stay ``''`` and each line carries its
  delivery position ``src_pos``.
* The camera export is a series of pages, each a JSON envelope whose
  ``data`` field is an array of positional arrays.  A page is parsed by one
  task; pages are spread over tasks, and :func:`unwrap_pages` explodes them
  into named rows that carry ``(page_id, item)`` as their delivery order.
* The area layer is a small table of named (multi)polygons in file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Names of the 17 positions of a camera-export row, in position order.
VIOLATION_FIELDS = (
    "row_id", "guid", "meta1", "created_at", "meta2", "updated_at", "meta3", "meta4",
    "address", "camera_id", "violation_date", "violations", "x_coordinate",
    "y_coordinate", "latitude", "longitude", "location",
)

GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True, first: int = 0) -> DataFrame:
    """Read CSV files with headers, every value as text, blanks as ``''``.

    ``src_pos`` numbers the lines ``first``, ``first + 1``, ... by file name, then by place in the
    file.  ``multi_line`` allows line breaks within quotes, at the price of one task per file.
    """
    df = (
        spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
        .option("multiLine", multi_line).csv(path)
    )
    text = df.columns
    lines = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_id")).fillna("", subset=text)
    # Ids run without gaps through a block of a file; a block's first position is the number of
    # lines before it.  This window has one short row per block.
    blocks = lines.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + first)
    position = F.col("_before") + F.col("_id") - F.col("_first")
    return lines.join(blocks, ["_file", "_start"]).select(*text, position.alias("src_pos"))


def read_crash_export(spark: SparkSession, path: str, first: int = 0, multi_line: bool = True) -> DataFrame:
    """The crash export: a CSV file or folder numbered from ``first``, or a Parquet copy with ``src_pos``."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv_text(spark, path, multi_line, first)
    return spark.read.parquet(path)


def read_violation_pages(spark: SparkSession, path: str, first: int = 0) -> DataFrame:
    """Camera export pages: JSON envelopes numbered from ``first``, or a Parquet copy with ``page_id``.

    JSON is told by the name of the path or of the files in it.
    """
    if path.rstrip("/").lower().endswith(".json") or _holds_json(spark, path):
        return read_positional_json(spark, path, first=first)
    return spark.read.parquet(path)


def _holds_json(spark: SparkSession, path: str) -> bool:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/*.json")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def read_positional_json(spark: SparkSession, path: str, field: str = "data", first: int = 0) -> DataFrame:
    """Read JSON envelopes ``{field: [[...], ...]}`` as pages ``(page_id, data)``.

    Each file is one page; pages are numbered from ``first`` by file name, so that the order of the
    files is the order of delivery.
    """
    schema = T.StructType([T.StructField(field, T.ArrayType(T.ArrayType(T.StringType())))])
    pages = spark.read.schema(schema).option("multiLine", True).json(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col(field).alias("data"))
    # One short row per file.
    files = pages.select("_file").distinct().withColumn(
        "page_id", F.row_number().over(Window.orderBy("_file")).cast("bigint") - 1 + first)
    return pages.join(files, "_file").select("page_id", "data")


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a top-level JSON array of objects, one row per object."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def name_positions(array_col, names: Sequence[str]) -> list[Column]:
    """Name the items of an array by position; missing items are NULL, extras ignored."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]


def unwrap_pages(pages: DataFrame, names: Sequence[str] = VIOLATION_FIELDS) -> DataFrame:
    """One row per inner array: ``page_id``, its position ``item`` and the named fields.

    Columns of the page other than ``data`` (such as ``fetched_at``) are kept.
    """
    keep = [c for c in pages.columns if c != "data"]
    exploded = pages.select(*keep, F.posexplode("data").alias("item", "_row"))
    return exploded.select(
        *keep, F.col("item").cast("int").alias("item"), *name_positions("_row", names)
    )


def read_areas(spark: SparkSession, path: str, name_field: str = "community") -> DataFrame:
    """The area layer as ``(area_pos, community, geometry)`` in file order.

    A Parquet layer is read as stored.  A GeoJSON FeatureCollection is
    exploded feature by feature; a Polygon becomes a one-part MultiPolygon.
    """
    if not path.rstrip("/").lower().endswith((".json", ".geojson")):
        df = spark.read.parquet(path)
        if name_field != "community":
            df = df.withColumnRenamed(name_field, "community")
        return df
    schema = T.StructType(
        [
            T.StructField(
                "features",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                            T.StructField(
                                "geometry",
                                T.StructType(
                                    [
                                        T.StructField("type", T.StringType()),
                                        T.StructField("coordinates", T.StringType()),
                                    ]
                                ),
                            ),
                        ]
                    )
                ),
            )
        ]
    )
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    feats = raw.select(F.posexplode("features").alias("area_pos", "f"))
    coords = F.col("f.geometry.coordinates")
    polygon = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    geometry = F.when(F.col("f.geometry.type") == "Polygon", F.array(polygon)).otherwise(multi)
    return feats.select(
        F.col("area_pos").cast("int").alias("area_pos"),
        F.col("f.properties").getItem(name_field).alias("community"),
        geometry.alias("geometry"),
    )
