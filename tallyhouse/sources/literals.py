"""Small DataFrames built from Python values, such as job summaries and model weights."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame via Arrow, which embeds the rows in the plan and avoids Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
