"""Document lengths from flat token files that have no index.

A token file is nothing but ids of a fixed width, little-endian, with a separator id
after every document. Files are cut into blocks by their lengths alone. Each block is read
by itself, wherever its file lies, and searched for separators at once. A prefix scan over one small row per
block, its last separator and their number, then joins documents that cross from one block to the next.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.tables import written

BLOCK_IDS = 1 << 20
#: Stores that Spark and Arrow know by different names. Databricks mounts its own as a folder.
STORE_NAMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_uri(path: str) -> str:
    """The address of a file for Arrow, from the path that Spark lists.

    Spark's paths have no escapes, as in file:/a b and s3a://bucket/a b; file:///a%20b, as addresses are written, will do too.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        scheme, rest = "file", path
    if path.startswith("file:///"):
        return path
    if scheme in ("file", "dbfs"):
        rest, scheme = "//" + ("/dbfs" if scheme == "dbfs" else "") + "/" + rest.lstrip("/"), "file"
    return f"{STORE_NAMES.get(scheme, scheme)}:{quote(rest, safe='/@:')}"


def token_counts(files: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Every document of the token files with its number of tokens.

    ``files`` has path and length in bytes, as Spark's binaryFile source lists them; other columns
    are ignored, so files of any size will do. Returns path, document (counted from 0 in its file), first_token (where it
    starts) and tokens, separators not counted. Two separators in a row enclose an empty
    document. Ids after the last separator are an unfinished document, which counts as one.
    A file whose length is zero or NULL has no documents, and a last id that is cut short is ignored.
    """
    dtype, size = f"<u{width}", BLOCK_IDS * width

    def searched(batches):
        for pdf in batches:
            for path, ids, block in pdf.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(arrow_uri(path))
                with store.open_input_file(name) as f:
                    part = f.read_at(min(size, ids * width - block * size), block * size)
                found = np.flatnonzero(np.frombuffer(part, dtype) == separator)
                yield pd.DataFrame({"path": [path], "ids": [ids], "block": [block], "found": [found]})

    ids = F.floor(F.col("length") / width)
    blocks = (files.select("path", ids.alias("ids")).where("ids > 0")
              .select("path", "ids", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("ids") - 1) / BLOCK_IDS))).alias("block"))
              .repartition("path", "block").mapInPandas(searched, "path string, ids long, block long, found array<long>"))
    blocks = written(blocks, "separators")
    at = F.transform("found", lambda e: e + F.col("block") * BLOCK_IDS)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.select("path", "block", F.size("found").alias("n"), F.try_element_at(at, F.lit(-1)).alias("last"))
              .select("path", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents")))
    # An unfinished document ends with its file.
    final = F.col("block") == F.floor((F.col("ids") - 1) / BLOCK_IDS)
    unfinished = F.coalesce(F.try_element_at("at", F.lit(-1)), F.col("before")) < F.col("ids") - 1
    scanned = (blocks.withColumn("at", at).drop("found").join(before, ["path", "block"])
               .withColumn("at", F.when(final & unfinished, F.concat("at", F.array("ids"))).otherwise(F.col("at"))))
    begins = F.concat(F.array(F.col("before") + 1), F.transform("at", lambda e: e + 1))  # the last begins after the block
    begin, end = F.col("document.begin"), F.col("document.end")
    return (scanned.select("path", "documents", F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("at").alias("end"))).alias("k", "document"))
            .where(end.isNotNull())
            .select("path", (F.col("documents") + F.col("k")).alias("document"), begin.alias("first_token"), (end - begin).alias("tokens")))
