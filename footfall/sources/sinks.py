"""Writers: CSV downloads and GeoJSON site features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.sources.storage import reliable_checkpoint

_CSV_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> int:
    """Write ``df`` as one CSV text with a header line and no row numbers; return the rows written.

    The part files, joined in order, are the text, sorted by ``order_by``;
    only the first begins with the header.  A small result is a single file.
    ``path`` must not exist yet: nothing already there is replaced.
    Timestamps without a zone are written ``yyyy-MM-dd HH:mm:ss``.
    """
    # Without an order, rows keep the one they have, which still deals them out over many tasks.
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(order_by)] or [F.monotonically_increasing_id().alias("_key0")]
    lines = df.select(F.lit(1).alias("_part"), F.to_csv(F.struct(*df.columns), _CSV_FORMATS).alias("value"), *keys)
    header = df.sparkSession.range(1).select(F.lit(0).alias("_part"), F.to_csv(F.struct(*[F.lit(c) for c in df.columns])).alias("value"))
    written = Observation()
    (header.unionByName(lines, allowMissingColumns=True)
     .orderBy("_part", *[f"_key{i}" for i in range(len(keys))])
     .observe(written, F.count(F.lit(1)).alias("lines"))
     .select("value").write.mode("errorifexists").text(path))
    return written.get["lines"] - 1


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a CSV download (see :func:`write_csv`) and return it read back as text."""
    write_csv(df, path, order_by)
    return read_csv_download(df.sparkSession, path, df.columns)


def read_csv_download(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written download back, every column as text; the header line is left out in whichever file it is."""
    text = spark.read.schema(StructType([StructField(c, StringType()) for c in columns])).csv(path)
    header = F.struct(*[F.lit(c) for c in columns])
    return text.where(~F.struct(*columns).eqNullSafe(header))


def site_features(sites: DataFrame) -> DataFrame:
    """Each catalog row as a GeoJSON Point feature with an ``address`` property.

    One feature per row (repeated rows give repeated features); coordinates
    are ``[lon, lat]`` with JSON null for a missing value.
    """
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("lon"), F.col("lat")).alias("coordinates"),
        ).alias("geometry"),
        F.struct(F.col("address")).alias("properties"),
    )
    return sites.select(
        "address",
        F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"),
    )


def write_feature_collection(features: DataFrame, path: str) -> None:
    """Write features as one GeoJSON FeatureCollection, a feature a line.

    The part files, joined in order, are the document; a small catalog is a
    single file.  ``path`` must not exist yet.
    """
    placed = reliable_checkpoint(features.select(F.monotonically_increasing_id().alias("at"), "feature"))
    first = placed.agg(F.min("at")).first()[0]
    comma = F.when(F.col("at") == F.lit(first), F.lit("")).otherwise(F.lit(","))
    lines = placed.select("at", F.concat(comma, "feature").alias("value"))
    frame = features.sparkSession.createDataFrame(
        [(-1, '{"type":"FeatureCollection","features":['), (2**63 - 1, "]}")], "at bigint, value string"
    )
    frame.unionByName(lines).orderBy("at").select("value").write.mode("errorifexists").text(path)
