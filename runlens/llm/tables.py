"""Reading the corpus tables, and tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import new_output_dir

#: A word is a run of characters other than blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes the rows to a fresh shared folder and reads them back.

    What follows then starts from files that outlive any executor, and reads
    only the columns it needs.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once even where it is used for every item of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
